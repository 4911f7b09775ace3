"""Multinomial naive Bayes on hashed term counts: a one-pass baseline for the SVM."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from moodwire import runtime
from moodwire.functions.sentiment import snap_to_zero, sum_counts
from moodwire.operators.bucket_sums import collect_bucket_vector, sum_over_buckets
from moodwire.operators.occurrences import Occurrences

COUNTS_SCHEMA = "bucket int, in_negative bigint, in_positive bigint"


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the prior log odds of label 1, and per-label occurrence counts for each training bucket.

    Add-one smoothing is over the buckets seen in training. MLlib's estimator would smooth over the whole hash space.
    """

    prior: float
    counts: DataFrame

    @classmethod
    def fit(cls, hashed: DataFrame) -> NaiveBayes:
        label = col("label")
        label_counts = count_if(label == 0).alias("in_negative"), count_if(
            label == 1
        ).alias("in_positive")
        n_negative, n_positive = hashed.agg(*label_counts).first()
        counts = (
            hashed.select(label, explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .agg(*label_counts)
        )
        return cls(
            math.log((n_positive + 1) / (n_negative + 1)), runtime.materialize(counts)
        )

    def predict(self, hashed: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``predicted`` to each text. Buckets not seen in training are ignored."""
        log_ratios = collect_bucket_vector(
            self.counts, self._log_ratio(col("in_negative"), col("in_positive"))
        )
        scored = hashed.withColumn(
            "log_odds", sum_over_buckets(hashed.sparkSession, log_ratios)
        )
        return self._with_prior(scored.drop("buckets", "row_no"))

    def leave_one_out(self, occurrences: Occurrences) -> DataFrame:
        """Predict each training example with its own terms excluded from the counts. Its terms must be distinct."""
        label = col("label")
        log_ratio_sum = F.sum(
            self._log_ratio(
                col("in_negative") - (1 - label), col("in_positive") - label
            )
        )
        scored = occurrences.look_up(self.counts).per_text(
            coalesce(log_ratio_sum, lit(0.0)).alias("log_odds")
        )
        return self._with_prior(scored)

    def _log_ratio(self, negative_count: Column, positive_count: Column) -> Column:
        n_buckets, *n_terms = self.counts.agg(
            count("*"), *sum_counts("in_negative", "in_positive")
        ).first()
        p_negative = try_divide(negative_count + 1, lit(n_terms[0] + n_buckets))
        p_positive = try_divide(positive_count + 1, lit(n_terms[1] + n_buckets))
        return when(negative_count + positive_count > 0, log(p_positive / p_negative))

    def _with_prior(self, scored: DataFrame) -> DataFrame:
        posterior = scored.withColumn(
            "log_odds", snap_to_zero(col("log_odds") + self.prior)
        )
        return posterior.withColumn("predicted", (col("log_odds") > 0).cast("int"))
