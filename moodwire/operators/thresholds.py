"""Neutral band tuning and probability calibration. Both operate on scored, labelled examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from moodwire import runtime
from moodwire.functions.sentiment import NEGATIVE, POSITIVE
from moodwire.operators.evaluation import is_correct
from moodwire.operators.selection import TEST, TRAIN, in_subset

_MAX_NEWTON_PASSES = 100
_NEWTON_TOLERANCE = 1e-10


def sweep_bands(scored: DataFrame, max_tenths: int = 10) -> DataFrame:
    """Compute coverage and accuracy for every band whose thresholds are multiples of 0.1.

    The two thresholds are independent, so counts are aggregated per threshold in one pass and then combined into bands.
    """
    score, correct = col("score"), is_correct()

    def count_at_threshold(tenths: int, is_selected: Column) -> Column:
        counts = count_if(is_selected).alias("selected"), count_if(
            is_selected & correct
        ).alias("right")
        return struct(lit(tenths).alias("tenths"), *counts)

    threshold_counts = scored.agg(
        count("*").alias("n_examples"),
        array(
            *[count_at_threshold(k, score < k / 10) for k in range(-max_tenths, 1)]
        ).alias("lows"),
        array(
            *[count_at_threshold(k, score > k / 10) for k in range(max_tenths + 1)]
        ).alias("highs"),
    )
    n_polar = col("high.selected") + col("low.selected")
    n_correct = col("high.right") + col("low.right")
    bands = threshold_counts.withColumn("low", explode("lows")).withColumn(
        "high", explode("highs")
    )
    return bands.select(
        col("low.tenths").alias("low_tenths"),
        col("high.tenths").alias("high_tenths"),
        col("high.selected").alias("n_positive"),
        col("low.selected").alias("n_negative"),
        (col("n_examples") - n_polar).alias("n_neutral"),
        n_correct.alias("n_correct"),
        try_divide(n_polar, "n_examples").alias("coverage"),
        try_divide(n_correct, n_polar).alias("polar_accuracy"),
    )


def tune_band(
    scored: DataFrame, target_percents: Sequence[int], max_hundredths: int = 500
) -> DataFrame:
    """Find the lowest threshold that reaches each target precision on the training subset, per side of the band.

    Thresholds are multiples of 0.01, and the result includes test subset counts. Examples are first aggregated into a
    histogram by the highest threshold they exceed. If no threshold qualifies, the threshold and counts are null.
    """
    abs_score = F.abs("score")
    rounded = rint(abs_score * 100)
    threshold_bin = least(
        when(abs_score > rounded / 100, rounded).otherwise(rounded - 1),
        lit(max_hundredths),
    )
    side = when(col("score") > 0, POSITIVE).otherwise(NEGATIVE)
    count_conditions = {}
    for subset in (TRAIN, TEST):
        count_conditions[f"n_{subset}_selected"] = in_subset(subset)
        count_conditions[f"n_{subset}_right"] = in_subset(subset) & is_correct()
    histogram = scored.groupBy(
        side.alias("side"), threshold_bin.cast("int").alias("hundredths")
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )

    thresholds = [
        (name, k) for name in (POSITIVE, NEGATIVE) for k in range(max_hundredths + 1)
    ]
    grid = runtime.create_small_dataframe(
        scored.sparkSession, thresholds, "side string, hundredths int"
    )
    cumulative_window = Window.partitionBy("side").orderBy(desc("hundredths"))
    counts = grid.join(histogram, ["side", "hundredths"], "left").fillna(0)
    counts = counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_conditions}
    )

    n_selected = col("n_train_selected")
    meets_target = (n_selected > 0) & (
        100 * col("n_train_right") >= col("target_pct") * n_selected
    )
    return (
        counts.withColumn("target_pct", explode(lit(list(target_percents))))
        .groupBy("side", "target_pct")
        .agg(
            F.min(when(meets_target, struct("hundredths", *count_conditions))).alias(
                "lowest"
            )
        )
        .select("side", "target_pct", "lowest.*")
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the probability of label 1 is the logistic function of ``slope * score + intercept``."""

    slope: float = 0.0
    intercept: float = 0.0

    def _log_odds(self) -> Column:
        return col("score") * self.slope + self.intercept

    def probability(self) -> Column:
        return 1 / (1 + exp(-self._log_odds()))

    @classmethod
    def fit(cls, scored: DataFrame, penalty: float = 0.0001) -> Calibration:
        """Minimise mean log loss plus ``penalty * (slope^2 + intercept^2)`` over materialized examples.

        Newton's method needs one aggregation per step and converges quickly. A step that increases the loss is halved.
        """
        best_params = np.zeros(2)
        best_loss = np.inf
        step = np.zeros(2)
        for _ in range(_MAX_NEWTON_PASSES):
            params = best_params + step
            means = cls(*params.tolist())._loss_and_derivatives(scored)
            if means.loss is None:
                break
            loss = means.loss + penalty * params @ params
            if loss > best_loss + _NEWTON_TOLERANCE:
                step /= 2
                continue
            gradient = (
                np.array([means.d_slope, means.d_intercept]) + 2 * penalty * params
            )
            hessian = np.array(
                [[means.dd_slope, means.dd_mixed], [means.dd_mixed, means.dd_intercept]]
            )
            best_params = params
            best_loss = loss
            step = -np.linalg.solve(hessian + 2 * penalty * np.eye(2), gradient)
            if np.abs(step).max() < _NEWTON_TOLERANCE:
                return cls(*(best_params + step).tolist())
        return cls(*best_params.tolist())

    def _loss_and_derivatives(self, scored: DataFrame):
        score = col("score")
        label = col("label")
        z = self._log_odds()
        p = self.probability()
        terms = {
            "loss": greatest(z, lit(0.0)) + log1p(exp(-F.abs(z))) - label * z,
            "d_slope": (p - label) * score,
            "d_intercept": p - label,
            "dd_slope": p * (1 - p) * score * score,
            "dd_mixed": p * (1 - p) * score,
            "dd_intercept": p * (1 - p),
        }
        return scored.agg(
            *[avg(term).alias(name) for name, term in terms.items()]
        ).first()
