"""Expressions that map scores to sentiment labels and aggregate label counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit, when

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL)

COUNT_COLUMN_BY_SENTIMENT = {
    POSITIVE: "n_positive",
    NEGATIVE: "n_negative",
    NEUTRAL: "n_neutral",
}
COUNT_COLUMNS = ("n_total", *COUNT_COLUMN_BY_SENTIMENT.values())
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)

# Learned weights can cancel exactly; floating-point error in such a sum must not determine the label.
ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeutralBand:
    """The inclusive range of scores near the decision boundary that are classified as neutral."""

    negative_threshold: float
    positive_threshold: float

    def __post_init__(self):
        if self.negative_threshold is None or self.positive_threshold is None:
            raise ValueError(
                "both the negative and the positive threshold are required"
            )
        if not self.negative_threshold <= self.positive_threshold:
            raise ValueError("the negative threshold must not exceed the positive one")

    def label(self, score: Column) -> Column:
        """Return Neutral inside the band, Positive above it, and Negative otherwise.

        NaN needs an explicit check because Spark orders it above all numbers.
        """
        return (
            when(isnan(score) | (score < self.negative_threshold), NEGATIVE)
            .when(score > self.positive_threshold, POSITIVE)
            .otherwise(NEUTRAL)
        )


DEFAULT_BAND = NeutralBand(negative_threshold=-0.2, positive_threshold=0.3)


def is_polar(sentiment_col: str = "sentiment") -> Column:
    return col(sentiment_col) != NEUTRAL


def count_sentiments(sentiment_col: str = "sentiment") -> list[Column]:
    """Return aggregate expressions for the total and per-sentiment counts of classified rows."""
    label_counts = [
        count_if(col(sentiment_col) == label).alias(name)
        for label, name in COUNT_COLUMN_BY_SENTIMENT.items()
    ]
    return [count(sentiment_col).alias("n_total"), *label_counts]


def sum_counts(*count_cols: str) -> list[Column]:
    """Sum the partial counts in each column (``COUNT_COLUMNS`` by default), coalescing null sums to zero."""
    return [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in count_cols or COUNT_COLUMNS
    ]


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def score_magnitude(score: Column | str) -> Column:
    """Return the absolute score for ranking, rounded to nine decimals so that summation order cannot break a tie."""
    return F.round(F.abs(score), 9)
