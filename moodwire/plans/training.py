"""SVM training, hyperparameter tuning and comparison models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from moodwire.jobs import trainer
from moodwire.operators import idf, svm, tuning
from moodwire.operators.features import Featurizer
from moodwire.operators.naive_bayes import NaiveBayes
from moodwire.operators.negation_model import NegationModel
from moodwire.operators.scoring import LinearModel, compute_margins
from moodwire.operators.selection import TEST, TRAIN, in_subset
from moodwire.operators.svm import SvmSettings
from moodwire.plans.inputs import Inputs
from moodwire.sources import corpus_csv, models

PENALTIES = (0.001, 0.01, 0.1)
NARROW_BUCKETS = 4_096
DRAFT_ITERATIONS = 3


def _train_and_save(
    inputs: Inputs, name: str, settings: SvmSettings
) -> models.ModelCatalog:
    model = LinearModel(
        name, svm.train(inputs.hashed_examples(TRAIN), settings), inputs.featurizer
    )
    return models.read_model_folder(
        inputs.spark, models.save_model(model, inputs.scratch("models"))
    )


def svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full training set, save the model and return the reloaded weights."""
    return _train_and_save(
        Inputs(spark, data_dir), "trained", SvmSettings()
    ).weights.select("bucket", "weight")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a draft model for a few iterations, save it, and return the saved metadata and weight statistics."""
    catalog = _train_and_save(
        Inputs(spark, data_dir), "draft", SvmSettings(DRAFT_ITERATIONS)
    )
    weight_stats = catalog.weights.groupBy("model_name").agg(
        count("*").alias("n_weights"),
        sqrt(F.sum(F.pow("weight", 2))).alias("weight_norm"),
    )
    return catalog.metadata.join(weight_stats, "model_name")


def svm_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy after each of 100 iterations to help tune the iteration count."""
    return tuning.compute_training_curve(Inputs(spark, data_dir).hashed_examples())


def svm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the regularization strength by three-fold cross-validation on the training set."""
    return tuning.cross_validate(
        Inputs(spark, data_dir).hashed_examples(TRAIN), "row_id", PENALTIES
    )


def svm_feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy after retraining with stop words retained, with bigrams, and with fewer hash buckets."""
    inputs = Inputs(spark, data_dir)
    variants = {
        "base": inputs.featurizer,
        "keep_stop_words": Featurizer(stop_words=()),
        "pairs": Featurizer(stop_words=(), add_pairs=True),
        "narrow": replace(inputs.featurizer, num_buckets=NARROW_BUCKETS),
    }
    return tuning.compare_featurizers(inputs.examples(), variants)


def svm_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the live model, train on the CSV corpus, and return the old and new weights."""
    inputs = Inputs(spark, data_dir)
    live_model = inputs.validated_model()
    model_dir = inputs.scratch("models")
    examples, _ = corpus_csv.ingest_lines(
        inputs.table("corpus_lines"), f"{model_dir}/corpus"
    )
    settings = trainer.TrainerSettings(svm.DEFAULT_ITERATIONS, model_dir, "continued")
    updated_model = trainer.continue_training(
        live_model, examples.filter(in_subset(TRAIN)), settings
    )
    old_weights = live_model.weights.withColumnRenamed("weight", "old_weight")
    return (
        updated_model.weights.join(old_weights, "bucket", "left")
        .fillna(0.0)
        .select("bucket", "old_weight", "weight")
    )


def svm_minibatch_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with mini-batch SGD, sampling 10% of the examples per iteration, and predict on the test set."""
    inputs = Inputs(spark, data_dir)
    hashed = inputs.hashed_examples()
    weights = svm.train(
        hashed.filter(in_subset(TRAIN)),
        SvmSettings(tolerance=0, sample_fraction=0.1),
        key="row_id",
    )
    model = LinearModel("minibatch", weights, inputs.featurizer)
    scored = compute_margins(
        idf.attach_subset_idf(hashed.filter(in_subset(TEST))), {"score": model}
    )
    return scored.select(
        "row_id", "label", "score", (col("score") > 0).cast("int").alias("predicted")
    )


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on the test set with a single-pass Naive Bayes baseline to check whether the SVM's cost is justified."""
    hashed = Inputs(spark, data_dir).hashed_examples()
    model = NaiveBayes.fit(hashed.filter(in_subset(TRAIN)))
    predictions = model.predict(hashed.filter(in_subset(TEST)))
    return predictions.select("row_id", "label", "log_odds", "predicted")


def improved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the negation-aware model, then predict on the test set."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.scratch('models')}/negation"
    models.save_negation_model(NegationModel.fit(inputs.examples(TRAIN)), path)
    return models.load_negation_model(spark, path).predict(
        inputs.examples(TEST), ["row_id", "label"]
    )
