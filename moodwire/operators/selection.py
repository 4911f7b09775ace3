"""Row filters that select original English posts from the feed and polar examples from the labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from moodwire.functions import clock
from moodwire.functions.text import null_to_empty

# The language tag to filter on, and the prefix that marks a manual retweet.
LANGUAGE = "en"
RETWEET_PREFIX = "RT"

# The corpus's sentiment codes.
NEGATIVE_CODE = 0
NEUTRAL_CODE = 2
POSITIVE_CODE = 4

TRAIN = "train"
TEST = "test"


def is_english() -> Column:
    return col("lang") == LANGUAGE


def is_flagged_retweet() -> Column:
    return col("is_retweet").eqNullSafe(True)


def has_retweet_prefix() -> Column:
    """Detect manual retweets, which are not flagged. The match is case-sensitive and requires no word boundary."""
    return null_to_empty("text").startswith(RETWEET_PREFIX)


def is_original() -> Column:
    return is_english() & ~is_flagged_retweet() & ~has_retweet_prefix()


def original_posts(posts: DataFrame) -> DataFrame:
    """Filter a table or stream to original English posts, with ``text`` as ``content`` and ``batch_no`` added.

    Redelivered posts are not deduplicated.
    """
    derived_cols = {
        "content": null_to_empty("text"),
        "batch_no": clock.batch_no("received_at"),
    }
    return (
        posts.filter(is_original())
        .withColumns(derived_cols)
        .drop("text", "lang", "is_retweet")
    )


def with_row_no(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` without a shuffle. Materialize the result before reusing it."""
    return df.withColumn("row_no", monotonically_increasing_id())


def filter_funnel(posts: DataFrame) -> DataFrame:
    """Count the posts received, dropped by each filter (first match wins) and kept, per hour."""
    outcome = (
        when(~is_english().eqNullSafe(True), "n_other_language")
        .when(is_flagged_retweet(), "n_flagged")
        .when(has_retweet_prefix(), "n_prefixed")
        .otherwise("n_kept")
    )
    outcomes = ("n_other_language", "n_flagged", "n_prefixed", "n_kept")
    return (
        posts.select(clock.epoch_hour("received_at"), outcome.alias("fate"))
        .groupBy("epoch_hour")
        .agg(
            count("*").alias("n_received"),
            *[count_if(col("fate") == name).alias(name) for name in outcomes],
        )
    )


def filter_polar_rows(corpus: DataFrame) -> DataFrame:
    return corpus.filter(col("sentiment").isin(NEGATIVE_CODE, POSITIVE_CODE))


def build_labelled_examples(corpus: DataFrame) -> DataFrame:
    """Return the polar corpus rows for binary classification, with ``label`` 1 for positive and 0 for negative."""
    return (
        filter_polar_rows(corpus)
        .withColumn("label", (col("sentiment") == POSITIVE_CODE).cast("int"))
        .drop("sentiment")
    )


def in_subset(name: str) -> Column:
    return col("subset") == name
