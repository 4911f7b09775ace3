"""Jobs that train a model on labelled posts, save it and write an evaluation report."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodwire.files import Folder
from moodwire.functions.sentiment import snap_to_zero
from moodwire.operators import evaluation, idf, svm
from moodwire.operators.features import Featurizer
from moodwire.operators.occurrences import materialize_hashed_rows
from moodwire.operators.scoring import LinearModel, compute_margins
from moodwire.operators.selection import TEST, TRAIN, in_subset
from moodwire.sources import corpus_csv, models

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainerSettings:
    """Training job settings. All fields are required. The model is saved to ``<output_folder>/<model_name>``."""

    iterations: int
    output_folder: str
    model_name: str

    def __post_init__(self):
        missing = [name for name, value in vars(self).items() if not value]
        if missing:
            raise ValueError(f"missing trainer settings: {', '.join(missing)}")

    @property
    def model_path(self) -> str:
        return f"{self.output_folder.rstrip('/')}/{self.model_name}"


def train_and_evaluate(
    examples: DataFrame, featurizer: Featurizer, settings: TrainerSettings
) -> DataFrame:
    """Train on the training subset, save the model, and evaluate it on the training and test subsets.

    Evaluation uses the reloaded model, and the results are written to the ``report`` table in the model directory.
    """
    spark = examples.sparkSession
    _check_model_does_not_exist(spark, settings)
    hashed = materialize_hashed_rows(examples, featurizer, ["subset", "label"])
    weights = svm.train(
        hashed.filter(in_subset(TRAIN)), svm.SvmSettings(settings.iterations)
    )
    if weights.isEmpty():
        _log.warning(
            "no training example has a term, so model %r scores everything zero",
            settings.model_name,
        )
        # Add a placeholder weight, since a model directory with no weights would look like an incomplete save.
        weights = spark.range(1).select(
            lit(0).alias("bucket"), lit(0.0).alias("weight")
        )
    path = models.save_model(
        LinearModel(settings.model_name, weights, featurizer), settings.output_folder
    )

    scored = compute_margins(
        idf.attach_subset_idf(hashed), {"score": models.load_model(spark, path)}
    )
    report = evaluation.build_quality_report(
        scored.withColumn("score", snap_to_zero(col("score"))), "subset"
    )
    report.write.parquet(f"{path}/report")
    return spark.read.schema(report.schema).parquet(f"{path}/report")


def train_from_files(
    spark: SparkSession,
    training_files: str | Sequence[str],
    test_files: str | Sequence[str],
    featurizer: Featurizer,
    settings: TrainerSettings,
) -> DataFrame:
    """Train and evaluate on plain or gzipped CSVs with headers. All lines are saved by status in ``<model>/corpus``."""
    _check_model_does_not_exist(spark, settings)
    lines = corpus_csv.read_lines(spark, {TRAIN: training_files, TEST: test_files})
    examples, rejected = corpus_csv.ingest_lines(lines, f"{settings.model_path}/corpus")
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "lines set aside: %s",
            dict(rejected.groupBy("status").count().collect()) or "none",
        )
    return train_and_evaluate(examples, featurizer, settings)


def continue_training(
    model: LinearModel, examples: DataFrame, settings: TrainerSettings
) -> LinearModel:
    """Warm-start training from a model's weights and save the result as a new model. The original is unchanged."""
    spark = examples.sparkSession
    _check_model_does_not_exist(spark, settings)
    hashed = materialize_hashed_rows(examples, model.featurizer, ["label"])
    weights = svm.train(
        hashed, svm.SvmSettings(settings.iterations), start=model.weights
    )
    new_model = LinearModel(settings.model_name, weights, model.featurizer)
    return models.load_model(
        spark, models.save_model(new_model, settings.output_folder)
    )


def _check_model_does_not_exist(spark: SparkSession, settings: TrainerSettings) -> None:
    """Fail fast, before training starts, if a model already exists at the output path."""
    if Folder(spark, settings.model_path).exists("weights"):
        raise FileExistsError(f"a model already exists at {settings.model_path}")
