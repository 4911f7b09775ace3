"""Save, validate and load models, using either a two-table catalog or a model folder.

A model folder holds ``weights`` (Parquet) and ``metadata.json``. The metadata is written last and acts as a commit
marker. It also records the stop words, because a model only works with the features it was trained on.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, posexplode, when

from moodwire.files import Folder
from moodwire.operators import naive_bayes
from moodwire.operators.features import NUM_BUCKETS, Featurizer
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.negation_model import NegationModel
from moodwire.operators.scoring import LinearModel
from moodwire.operators.thresholds import Calibration
from moodwire.sources.tables import SCHEMAS

MODEL_KIND = "linear_svm"
NEGATION_MODEL_KIND = "negation_naive_bayes"
FORMAT_VERSION = "1.0"
NUM_CLASSES = 2
METADATA_FILE = "metadata.json"

# Class name and metadata schema of a linear SVM saved by MLlib.
MLLIB_SVM_CLASS = "org.apache.spark.mllib.classification.SVMModel"
_MLLIB_METADATA = "class string, version string, numFeatures int, numClasses int"


class UnusableModelError(ValueError):
    """Raised when a model cannot be used for scoring; ``status`` gives the reason."""

    def __init__(self, name: str, status: str):
        super().__init__(f"model {name!r} cannot be used: {status}")
        self.status = status


def audit_models(metadata_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return one row per model in either table, with ``status`` set to its first failed validation check or 'ok'."""
    weight = col("weight")
    is_invalid = (
        ~col("bucket").between(0, NUM_BUCKETS - 1)
        | isnan(weight)
        | (F.abs(weight) == float("inf"))
    )
    counts_df = weights_df.groupBy("model_name").agg(
        count("*").alias("n_weights"),
        count_if(~is_invalid.eqNullSafe(False)).alias("n_bad_weights"),
    )
    is_known_format = col("model_kind").eqNullSafe(MODEL_KIND) & col(
        "format_version"
    ).eqNullSafe(FORMAT_VERSION)
    has_expected_shape = col("num_features").eqNullSafe(NUM_BUCKETS) & col(
        "num_classes"
    ).eqNullSafe(NUM_CLASSES)
    status = (
        when(col("model_kind").isNull(), "no_metadata")
        .when(~is_known_format, "unknown_format")
        .when(~has_expected_shape, "wrong_shape")
        .when(col("n_weights") == 0, "no_weights")
        .when(col("n_bad_weights") > 0, "bad_weights")
        .otherwise("ok")
    )
    joined_df = metadata_df.join(counts_df, "model_name", "full").fillna(
        0, ["n_weights", "n_bad_weights"]
    )
    return joined_df.select(
        "model_name", status.alias("status"), "n_weights", "n_bad_weights"
    )


@dataclass(frozen=True)
class ModelCatalog:
    """A collection of models stored in a metadata table and a weights table keyed by model and bucket."""

    metadata: DataFrame
    weights: DataFrame
    featurizer: Featurizer

    def load(self, name: str) -> LinearModel:
        """Load the named model after validating that it can be used for scoring."""
        matches_name = col("model_name") == name
        audit_row = audit_models(
            self.metadata.filter(matches_name), self.weights.filter(matches_name)
        ).first()
        if audit_row is None:
            raise UnusableModelError(name, "no_metadata")
        if audit_row.status != "ok":
            raise UnusableModelError(name, audit_row.status)
        if audit_row.n_weights > NUM_BUCKETS:
            raise UnusableModelError(name, "bad_weights")
        return select_model(self.weights, name, self.featurizer)


def select_model(
    weights_df: DataFrame, name: str, featurizer: Featurizer
) -> LinearModel:
    """Select a previously validated model from a weights table."""
    is_model_weight = (col("model_name") == name) & col("bucket").between(
        0, NUM_BUCKETS - 1
    )
    return LinearModel(
        name, weights_df.filter(is_model_weight).select("bucket", "weight"), featurizer
    )


def save_model(model: LinearModel, output_dir: str) -> str:
    """Save a model to ``<output_dir>/<model name>`` and return that path. An existing model is never overwritten."""
    if model.featurizer != Featurizer(model.featurizer.stop_words):
        raise ValueError(
            f"format {FORMAT_VERSION} can describe only the standard features"
        )
    folder = Folder(
        model.weights.sparkSession, f"{output_dir.rstrip('/')}/{model.name}"
    )
    weights_df = model.weights.select(
        lit(model.name).alias("model_name"), "bucket", "weight"
    )
    weights_df.write.parquet(f"{folder.location}/weights")
    metadata = {
        "model_name": model.name,
        "model_kind": MODEL_KIND,
        "format_version": FORMAT_VERSION,
        "num_features": model.featurizer.num_buckets,
        "num_classes": NUM_CLASSES,
        "stop_words": model.featurizer.stop_words,
    }
    folder.create_text(METADATA_FILE, json.dumps(metadata))
    return folder.location


def read_model_folder(spark: SparkSession, path: str) -> ModelCatalog:
    """Read a model folder as a single-model catalog without validating the model."""
    return _open_folder(spark, path)[1]


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load and validate a model folder."""
    name, catalog = _open_folder(spark, path)
    return catalog.load(name)


def _read_metadata(folder: Folder) -> dict:
    if not folder.exists(METADATA_FILE):
        raise UnusableModelError(folder.location, "no_metadata")
    return json.loads(folder.read_text(METADATA_FILE))


def _open_folder(spark: SparkSession, path: str) -> tuple[str, ModelCatalog]:
    if not path:
        raise ValueError("a model path is required")
    folder = Folder(spark, path)
    metadata = _read_metadata(folder)
    if not folder.exists("weights"):
        raise UnusableModelError(path, "no_weights")
    return metadata["model_name"], ModelCatalog(
        spark.read.schema(SCHEMAS["saved_models"]).json(
            f"{folder.location}/{METADATA_FILE}"
        ),
        spark.read.schema(SCHEMAS["model_weights"]).parquet(
            f"{folder.location}/weights"
        ),
        Featurizer(tuple(metadata["stop_words"])),
    )


def import_mllib_model(
    spark: SparkSession, path: str, name: str, featurizer: Featurizer
) -> LinearModel:
    """Load and validate an MLlib ``SVMModel``. It must have been trained on matching features with no intercept."""
    mllib_metadata_df = spark.read.schema(_MLLIB_METADATA).json(f"{path}/metadata")
    model_df = spark.read.parquet(f"{path}/data")
    is_supported_svm = (col("class") == MLLIB_SVM_CLASS) & lit(
        model_df.filter(col("intercept") != 0).isEmpty()
    )
    metadata_df = mllib_metadata_df.select(
        lit(name).alias("model_name"),
        when(is_supported_svm, MODEL_KIND).otherwise("other").alias("model_kind"),
        col("version").alias("format_version"),
        col("numFeatures").alias("num_features"),
        col("numClasses").alias("num_classes"),
    )
    exploded_weights = posexplode(vector_to_array("weights")).alias("bucket", "weight")
    weights_df = model_df.select(
        lit(name).alias("model_name"), exploded_weights
    ).filter(col("weight") != 0)
    return ModelCatalog(metadata_df, weights_df, featurizer).load(name)


def save_idf(frozen_idf: FrozenIdf, model_path: str) -> None:
    """Save a fitted IDF alongside its model."""
    frozen_idf.frequencies.write.parquet(f"{model_path}/idf")


def load_idf(spark: SparkSession, model_path: str) -> FrozenIdf:
    return FrozenIdf(
        spark.read.schema("bucket int, df bigint").parquet(f"{model_path}/idf")
    )


def save_negation_model(model: NegationModel, path: str) -> None:
    model.bayes.counts.write.parquet(f"{path}/counts")
    metadata = {
        "model_kind": NEGATION_MODEL_KIND,
        "format_version": FORMAT_VERSION,
        "prior": model.bayes.prior,
        "calibration": asdict(model.calibration),
    }
    Folder(model.bayes.counts.sparkSession, path).create_text(
        METADATA_FILE, json.dumps(metadata)
    )


def load_negation_model(spark: SparkSession, path: str) -> NegationModel:
    metadata = _read_metadata(Folder(spark, path))
    if (metadata["model_kind"], metadata["format_version"]) != (
        NEGATION_MODEL_KIND,
        FORMAT_VERSION,
    ):
        raise UnusableModelError(path, "unknown_format")
    counts_df = spark.read.schema(naive_bayes.COUNTS_SCHEMA).parquet(f"{path}/counts")
    return NegationModel(
        naive_bayes.NaiveBayes(metadata["prior"], counts_df),
        Calibration(**metadata["calibration"]),
    )
