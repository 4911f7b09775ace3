"""Sentiment counts and the hourly timeline. Counts are additive, so they can be merged in any order and grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_sub,
    explode,
    lit,
    weekday,
    when,
)

from moodwire.functions import clock
from moodwire.functions.sentiment import (
    COUNT_COLUMN_BY_SENTIMENT,
    COUNT_COLUMNS,
    count_sentiments,
    sum_counts,
)


def count_by_batch(classified: DataFrame) -> DataFrame:
    return classified.groupBy("batch_no").agg(*count_sentiments())


def count_by_hour(classified: DataFrame) -> DataFrame:
    """Return the total and per-sentiment counts for each arrival hour. Hours without posts are omitted."""
    return classified.groupBy(clock.hour_of_batch()).agg(*count_sentiments())


def totals(partial_counts: DataFrame) -> DataFrame:
    """Sum the four count columns into a single row."""
    return partial_counts.agg(*sum_counts())


def add_counts(
    stored: DataFrame, increments: DataFrame, key: Sequence[str] = ("epoch_hour",)
) -> DataFrame:
    """Apply an additive upsert: sum each non-key column of ``stored`` by key. New keys start from zero."""
    measures = [name for name in stored.columns if name not in key]
    return (
        stored.unionByName(increments.select(*stored.columns))
        .groupBy(*key)
        .agg(*sum_counts(*measures))
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Drop empty count updates, deduplicate retries and derive each update's ``epoch_hour``."""
    return (
        updates.filter(col("n_total") > 0)
        .select("update_id", clock.epoch_hour("sent_at"), *COUNT_COLUMNS)
        .distinct()
    )


def look_up_hours(timeline: DataFrame, requested_hours: DataFrame) -> DataFrame:
    """Return the counts for each requested ``epoch_hour``. Missing hours get zeros and ``is_stored`` set to false."""
    joined = (
        requested_hours.select("epoch_hour")
        .dropna()
        .distinct()
        .join(timeline, "epoch_hour", "left")
    )
    return joined.select(
        "epoch_hour", col("n_total").isNotNull().alias("is_stored"), *COUNT_COLUMNS
    ).fillna(0, [*COUNT_COLUMNS])


def roll_up(timeline: DataFrame) -> DataFrame:
    """Aggregate hourly counts by UTC day, by week (identified by its Monday) and over all time."""
    day = clock.date_of_hour(col("epoch_hour"))
    periods = create_map(lit("day"), day, lit("week"), date_sub(day, weekday(day)))
    aggregations = count("*").alias("n_hours"), *sum_counts()
    period_counts = (
        timeline.select(explode(periods).alias("grain", "start"), *COUNT_COLUMNS)
        .groupBy("grain", col("start").cast("string").alias("period"))
        .agg(*aggregations)
    )
    return period_counts.unionByName(
        timeline.agg(
            lit("all").alias("grain"), lit("all").alias("period"), *aggregations
        )
    )


def count_hourly_transitions(relabelled: DataFrame) -> DataFrame:
    """Count posts by hour, ``old_sentiment`` and ``new_sentiment``, enough to adjust counts after a model change."""
    return relabelled.groupBy(
        clock.hour_of_batch(), "old_sentiment", "new_sentiment"
    ).agg(count("*").alias("n_posts"))


def counts_from_transitions(
    transitions: DataFrame, sentiment_col: str, sign: int = 1
) -> DataFrame:
    """Convert ``count_hourly_transitions`` output to hourly counts for ``sentiment_col``, negated if ``sign`` is -1."""
    n_posts = col("n_posts") * sign
    sentiment_counts = [
        when(col(sentiment_col) == label, n_posts).otherwise(0).alias(name)
        for label, name in COUNT_COLUMN_BY_SENTIMENT.items()
    ]
    return transitions.select("epoch_hour", n_posts.alias("n_total"), *sentiment_counts)
