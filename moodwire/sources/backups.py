"""Parse JSON backups of result stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    map_keys,
    map_values,
    size,
    try_subtract,
    when,
)
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from moodwire.functions.sentiment import COUNT_COLUMNS
from moodwire.functions.strict_json import parse_fields, cast_fields
from moodwire.operators.dashboard import with_post_defaults

# JSON field names in the backup format: the three sections, then the four counts.
POSTS_SECTION = "classifiedTweets"
TOTALS_SECTION = "classifiedTweetsStats"
TIMELINE_SECTION = "classifiedTweetsTimelineStats"
COUNT_FIELDS = {
    "n_total": "numberOfClassifiedTweets",
    "n_positive": "numberOfPositiveTweets",
    "n_negative": "numberOfNegativeTweets",
    "n_neutral": "numberOfNeutralTweets",
}

POST_TYPE = (
    StructType()
    .add("content", "string")
    .add("score", "double")
    .add("sentiment", "string")
)
COUNTS_TYPE = StructType(
    [StructField(name, LongType()) for name in COUNT_FIELDS.values()]
)
HOUR_TYPE = StructType().add("hour", "long").add("stats", COUNTS_TYPE)
BACKUP_TYPE = (
    StructType()
    .add(POSTS_SECTION, MapType(StringType(), POST_TYPE))
    .add(TOTALS_SECTION, COUNTS_TYPE)
    .add(TIMELINE_SECTION, MapType(StringType(), HOUR_TYPE))
)


def parse_backups(exports_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into a typed ``backup`` struct, keeping the raw payload only if it is unreadable.

    A payload is readable if it is one complete JSON object whose known fields and hour keys have the expected
    types. Materialize the result before filtering it, or Catalyst repeats the parse inside the filter.
    """
    backup = col("backup")
    has_invalid_hour = exists(
        map_keys(backup[TIMELINE_SECTION]),
        lambda key: ~key.try_cast("bigint").cast("string").eqNullSafe(key),
    )
    return (
        exports_df.withColumn("_members", parse_fields(col("payload"), BACKUP_TYPE))
        .withColumn("backup", cast_fields(col("_members"), BACKUP_TYPE))
        .withColumn("backup", when(~has_invalid_hour.eqNullSafe(True), backup))
        .withColumn("payload", when(backup.isNull(), col("payload")))
        .drop("_members")
    )


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("backup").isNotNull()).drop("payload")


def unreadable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("backup").isNull()).drop("backup")


def _extract_count(counts: Column, name: str) -> Column:
    return coalesce(counts[COUNT_FIELDS[name]], lit(0))


def count_columns(counts: Column) -> list[Column]:
    """Flatten a backup's counts struct into the four count columns, defaulting missing values to zero."""
    return [_extract_count(counts, name).alias(name) for name in COUNT_COLUMNS]


def extract_posts(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    entries_df = parsed_df.select(
        *keep_cols, explode(col("backup")[POSTS_SECTION]).alias("post_key", "post")
    )
    return with_post_defaults(
        entries_df.select(
            *keep_cols, "post_key", "post.content", "post.sentiment", "post.score"
        )
    )


def extract_totals(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    return filter_readable(parsed_df).select(
        *keep_cols, *count_columns(col("backup")[TOTALS_SECTION])
    )


def extract_timeline(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    df = parsed_df.select(
        *keep_cols, explode(col("backup")[TIMELINE_SECTION]).alias("key", "entry")
    )
    return df.select(
        *keep_cols,
        col("key").cast("bigint").alias("epoch_hour"),
        *count_columns(col("entry.stats")),
    )


def audit_totals(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Reconcile each backup's totals against its summed hourly counts. A gap indicates a lost counter update."""
    backup = col("backup")
    hours = coalesce(map_values(backup[TIMELINE_SECTION]), array())

    def compute_gap(name: str) -> Column:
        total = _extract_count(backup[TOTALS_SECTION], name)
        return aggregate(
            hours,
            total,
            lambda acc, hour: try_subtract(acc, _extract_count(hour["stats"], name)),
        )

    gaps = {
        f"gap_{name.removeprefix('n_')}": compute_gap(name) for name in COUNT_COLUMNS
    }
    metrics = {"n_hours": size(hours).cast("bigint"), **gaps}
    status = (
        when(backup.isNull(), "unreadable")
        .when(forall(array(*gaps), lambda gap: gap == 0), "consistent")
        .otherwise("drifted")
    )
    audited_df = parsed_df.withColumns(
        {name: when(backup.isNotNull(), value) for name, value in metrics.items()}
    )
    return audited_df.select(*keep_cols, status.alias("status"), *metrics)
