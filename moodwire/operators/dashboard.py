"""Queries over the result tables for the four dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from moodwire.functions import clock
from moodwire.functions.sentiment import (
    COUNT_COLUMN_BY_SENTIMENT,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SENTIMENTS,
)
from moodwire.operators import counts
from moodwire.operators.ordering import get_last_rows

# Dashboard display settings, and defaults for null fields in stored posts.
MAX_TIMELINE_BARS = 12
MAX_LISTED_POSTS = 5
CHARTS = {"polar": (POSITIVE, NEGATIVE), "all": SENTIMENTS}
POST_DEFAULTS = {"content": "", "sentiment": NEUTRAL, "score": 0.0}


def with_post_defaults(posts: DataFrame) -> DataFrame:
    """Replace null post fields with their defaults. Unlike ``fillna``, this preserves NaN scores."""
    return posts.withColumns(
        {name: coalesce(name, lit(value)) for name, value in POST_DEFAULTS.items()}
    )


def sentiment_shares(partial_counts: DataFrame) -> DataFrame:
    """Compute sentiment shares for both charts from total or partial counts. Shares are null for an empty chart."""
    slices = [
        struct(
            lit(chart).alias("chart"),
            lit(sentiment).alias("sentiment"),
            col(COUNT_COLUMN_BY_SENTIMENT[sentiment]).alias("n_posts"),
            try_divide(
                COUNT_COLUMN_BY_SENTIMENT[sentiment],
                sum(
                    col(COUNT_COLUMN_BY_SENTIMENT[label]) for label in chart_sentiments
                ),
            ).alias("share"),
        )
        for chart, chart_sentiments in CHARTS.items()
        for sentiment in chart_sentiments
    ]
    return counts.totals(partial_counts).select(inline(array(*slices)))


def get_latest_hours(
    timeline: DataFrame, n_hours: int = MAX_TIMELINE_BARS, zone: str = "UTC"
) -> DataFrame:
    """Return the latest ``n_hours`` stored hours, oldest first. Gaps in the timeline are skipped, not filled."""
    label = clock.hour_label(col("epoch_hour"), zone)
    return get_last_rows(timeline, "epoch_hour", n_hours).select(
        "epoch_hour", "place", label, "n_positive", "n_negative"
    )


def get_latest_posts(posts: DataFrame, n_posts: int = MAX_LISTED_POSTS) -> DataFrame:
    """Return the latest ``n_posts`` stored posts by ``post_key``, oldest first."""
    latest_posts = with_post_defaults(get_last_rows(posts, "post_key", n_posts))
    return latest_posts.select("post_key", "place", "content", "sentiment", "score")


def build_panels(
    posts: DataFrame, totals: DataFrame, timeline: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return the data for all panels as rows of ``panel``, ``place``, ``sentiment``, ``caption`` and ``amount``."""
    bars = explode(create_map(lit(POSITIVE), "n_positive", lit(NEGATIVE), "n_negative"))
    share_panels = sentiment_shares(totals).select(
        col("chart").alias("panel"),
        lit(1).alias("place"),
        "sentiment",
        lit("").alias("caption"),
        col("n_posts").cast("double").alias("amount"),
    )
    timeline_panel = get_latest_hours(timeline, zone=zone).select(
        lit("timeline").alias("panel"),
        "place",
        col("hour_label").alias("caption"),
        bars.alias("sentiment", "amount"),
    )
    posts_panel = get_latest_posts(posts).select(
        lit("posts").alias("panel"),
        "place",
        "sentiment",
        col("content").alias("caption"),
        col("score").alias("amount"),
    )
    return share_panels.unionByName(timeline_panel).unionByName(posts_panel)
