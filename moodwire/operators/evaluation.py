"""Model evaluation metrics for scored examples: rows with a ``score`` and a ``label`` of 0 or 1.

A positive score predicts label 1. Any other score, including zero, predicts label 0. The neutral band is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, try_divide, when

from moodwire import runtime
from moodwire.functions.sentiment import SENTIMENTS, score_magnitude
from moodwire.operators.ordering import with_running_sums, top_k_per_group


def is_correct(score_col: str = "score") -> Column:
    return (col(score_col) > 0) == (col("label") == 1)


def example_count() -> Column:
    return count("*").alias("n_examples")


def label_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("n_label_positive"),
        count_if(label == 0).alias("n_label_negative"),
    ]


def score_range() -> list[Column]:
    return [F.min("score").alias("min_score"), F.max("score").alias("max_score")]


def sign_counts() -> list[Column]:
    """Count positive and negative scores. Zero scores are excluded from both counts."""
    score = col("score")
    return [
        count_if(score > 0).alias("n_score_positive"),
        count_if(score < 0).alias("n_score_negative"),
    ]


def confusion_counts() -> list[Column]:
    predicted = col("score") > 0
    actual = col("label") == 1
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "tn": ~predicted & ~actual,
        "fn": ~predicted & actual,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def accuracy() -> Column:
    return try_divide(100.0 * count_if(is_correct()), count("*")).alias("accuracy_pct")


def build_quality_report(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute label counts, score range, sign counts, confusion matrix and accuracy per group in a single pass."""
    metrics = (
        example_count(),
        *label_counts(),
        *score_range(),
        *sign_counts(),
        *confusion_counts(),
        accuracy(),
    )
    return scored.groupBy(*group_cols).agg(*metrics)


def compute_ranking_metrics(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per group, with scores rounded to nine decimal places.

    Tied scores are aggregated before sorting. Each running-sum block spans a score range of 0.001, so it holds at most
    a million distinct scores.
    """
    threshold_counts = runtime.materialize(
        scored.groupBy(*group_cols, (-F.round("score", 9)).alias("level")).agg(
            count_if(col("label") == 1).cast("double").alias("positives"),
            count("*").alias("examples"),
        )
    )
    running_sum_cols = {"positives_so_far": "positives", "examples_so_far": "examples"}
    cumulative_counts = with_running_sums(
        threshold_counts,
        "level",
        floor(col("level") * 1000),
        running_sum_cols,
        group_cols,
    )
    positives = col("positives")
    cumulative_positives = col("positives_so_far")
    negatives = col("examples") - positives
    concordant_pairs = F.sum(negatives * (cumulative_positives - positives / 2))
    precision_sum = F.sum(positives * cumulative_positives / col("examples_so_far"))
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("examples").alias("n_examples"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def worst_errors(
    scored: DataFrame, key_col: str, group_cols: Sequence[str], n_errors: int
) -> DataFrame:
    """Return the most confident misclassifications per group and ``error_kind``, breaking ties by ascending key."""
    error_kind = when(col("label") == 0, "false_positive").otherwise("false_negative")
    errors = scored.filter(~is_correct()).withColumn("error_kind", error_kind)
    return top_k_per_group(
        errors,
        [*group_cols, "error_kind"],
        [score_magnitude("score").desc(), key_col],
        n_errors,
    )


def build_sentiment_pairs(
    spark: SparkSession, first_col: str, second_col: str
) -> DataFrame:
    """Return all nine sentiment pairs, so that a cross-tabulation can include its empty cells."""
    pairs = [(a, b) for a in SENTIMENTS for b in SENTIMENTS]
    return runtime.create_small_dataframe(
        spark, pairs, f"{first_col} string, {second_col} string"
    )


def three_way_confusion(labelled: DataFrame) -> DataFrame:
    """Count rows by ``actual`` and ``predicted`` sentiment, with each count's share of its actual class."""
    key_cols = ["actual", "predicted"]
    pair_counts = labelled.groupBy(*key_cols).agg(count("*").alias("n_rows"))
    confusion_matrix = (
        build_sentiment_pairs(labelled.sparkSession, *key_cols)
        .join(pair_counts, key_cols, "left")
        .fillna(0)
    )
    n_actual = F.sum("n_rows").over(Window.partitionBy("actual"))
    return confusion_matrix.withColumn(
        "share_of_actual", try_divide("n_rows", n_actual)
    )


def bootstrap_accuracy_gain(
    scored: DataFrame, old: str, new: str, n_resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate the accuracy gain of score column ``new`` over ``old``, with a 95% paired bootstrap interval.

    The gain is in percentage points. Each example is a win, a loss or a tie, so resampling the examples is equivalent
    to one multinomial draw over those three counts.
    """
    outcome = is_correct(new).cast("int") - is_correct(old).cast("int")
    n, wins, losses = scored.agg(
        count("*"), count_if(outcome > 0), count_if(outcome < 0)
    ).first()
    gain = ci_lower = ci_upper = None
    if n:
        probabilities = np.array([wins, losses, n - wins - losses]) / n
        resamples = np.random.default_rng(seed).multinomial(
            n, probabilities, n_resamples
        )
        ci_lower, ci_upper = np.percentile(
            100 * (resamples[:, 0] - resamples[:, 1]) / n, [2.5, 97.5]
        ).tolist()
        gain = 100 * (wins - losses) / n
    schema = "n_examples bigint, gain_pct double, low_pct double, high_pct double"
    return runtime.create_small_dataframe(
        scored.sparkSession, [(n, gain, ci_lower, ci_upper)], schema
    )
