"""Plans that evaluate the saved models on the labelled corpus and tune their decision thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from moodwire import runtime
from moodwire.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from moodwire.functions.text import null_to_empty
from moodwire.operators import evaluation, thresholds
from moodwire.operators.scoring import Classifier, attach_scores, score_examples
from moodwire.operators.selection import (
    NEGATIVE_CODE,
    NEUTRAL_CODE,
    POSITIVE_CODE,
    TEST,
    TRAIN,
    in_subset,
)
from moodwire.plans.inputs import CANDIDATE, LIVE, Inputs

PRECISION_TARGETS = (80, 85, 90)
LISTED_ERRORS = 50


def _aggregate_by_subset(
    spark: SparkSession, data_dir: str, *figures: Column
) -> DataFrame:
    return Inputs(spark, data_dir).scored_examples().groupBy("subset").agg(*figures)


def _unpivot_model_scores(scored: DataFrame) -> DataFrame:
    return scored.unpivot(["subset", "label"], [LIVE, CANDIDATE], "model_name", "score")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full quality report for the live and candidate models, without retraining."""
    inputs = Inputs(spark, data_dir)
    scored = score_examples(
        inputs.examples(),
        {name: inputs.validated_model(name) for name in (LIVE, CANDIDATE)},
    )
    return evaluation.build_quality_report(
        _unpivot_model_scores(scored), "model_name", "subset"
    )


def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's minimum and maximum score per subset."""
    return _aggregate_by_subset(spark, data_dir, *evaluation.score_range())


def score_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples with positive and negative scores per subset."""
    return _aggregate_by_subset(spark, data_dir, *evaluation.sign_counts())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's binary confusion matrix per subset."""
    return _aggregate_by_subset(spark, data_dir, *evaluation.confusion_counts())


def accuracy_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's accuracy per subset."""
    return _aggregate_by_subset(
        spark, data_dir, evaluation.example_count(), evaluation.accuracy()
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of each subset."""
    return (
        Inputs(spark, data_dir)
        .examples()
        .groupBy("subset")
        .agg(*evaluation.label_counts())
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics (ROC AUC and average precision) for both models."""
    inputs = Inputs(spark, data_dir)
    scored = score_examples(
        inputs.examples(), {name: inputs.model(name) for name in (LIVE, CANDIDATE)}
    )
    return evaluation.compute_ranking_metrics(
        _unpivot_model_scores(scored), "model_name", "subset"
    )


def model_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the candidate's test accuracy gain over the live model."""
    inputs = Inputs(spark, data_dir)
    scored = score_examples(
        inputs.examples(TEST), {name: inputs.model(name) for name in (LIVE, CANDIDATE)}
    )
    return evaluation.bootstrap_accuracy_gain(scored, old=LIVE, new=CANDIDATE)


def accuracy_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's test metrics per topic to show where it underperforms."""
    by_topic = (
        Inputs(spark, data_dir)
        .scored_examples("topic", subset=TEST)
        .groupBy(null_to_empty("topic").alias("topic"))
    )
    return by_topic.agg(
        evaluation.example_count(),
        *evaluation.confusion_counts(),
        evaluation.accuracy(),
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most confident misclassifications per error type and subset, with their text."""
    inputs = Inputs(spark, data_dir)
    top_errors = evaluation.worst_errors(
        inputs.scored_examples("row_id"), "row_id", ["subset"], LISTED_ERRORS
    )
    top_errors = runtime.broadcast_if_small(top_errors, max_rows=4 * LISTED_ERRORS)
    with_text = attach_scores(
        inputs.table("corpus").select("row_id", "content"), top_errors, "row_id"
    )
    return with_text.select(
        "row_id", "subset", "error_kind", "place", "score", "content"
    )


def three_way_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test confusion matrix for the three user-facing labels, including neutral."""
    inputs = Inputs(spark, data_dir)
    label_by_code = {
        NEGATIVE_CODE: NEGATIVE,
        NEUTRAL_CODE: NEUTRAL,
        POSITIVE_CODE: POSITIVE,
    }
    corpus = inputs.table("corpus").withColumnRenamed("sentiment", "code")
    corpus = corpus.filter(in_subset(TEST) & col("code").isin(*label_by_code))
    classified = Classifier(inputs.model()).classify_table(corpus, ["code"])
    actual = map_from_arrays(
        lit(list(label_by_code)), lit(list(label_by_code.values()))
    )[col("code")]
    return evaluation.three_way_confusion(
        classified.withColumns({"actual": actual, "predicted": col("sentiment")})
    )


def neutral_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the coverage/accuracy trade-off of 121 neutral bands on the test subset."""
    return thresholds.sweep_bands(Inputs(spark, data_dir).scored_examples(subset=TEST))


def neutral_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the narrowest bands that reach 80%, 85% and 90% training precision, and evaluate them on the test subset."""
    return thresholds.tune_band(
        Inputs(spark, data_dir).scored_examples(), PRECISION_TARGETS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the live model's test scores to positive-class probabilities, calibrated on the training subset."""
    scored = runtime.materialize(Inputs(spark, data_dir).scored_examples("row_id"))
    probability = thresholds.Calibration.fit(
        scored.filter(in_subset(TRAIN))
    ).probability()
    return scored.filter(in_subset(TEST)).select(
        "row_id", "label", "score", probability.alias("p_positive")
    )
