"""Traffic reports: feed outages, sentiment spikes, and breakdowns by tag, author and post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from moodwire.functions import clock, text
from moodwire.functions.sentiment import (
    COUNT_COLUMN_BY_SENTIMENT,
    count_sentiments,
    is_polar,
    score_magnitude,
    sum_counts,
)
from moodwire.operators.ordering import top_k_per_group
from moodwire.operators.selection import is_flagged_retweet

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def feed_outages(posts: DataFrame, min_batches: int = 4) -> DataFrame:
    """Find gaps of at least ``min_batches`` consecutive empty batches.

    Intraday gaps use a window partitioned by day. The unpartitioned window for gaps between days only processes
    each day's first and last batch.
    """
    batches = posts.groupBy(clock.batch_no("received_at")).agg(
        count("*").alias("n_rows_after")
    )
    batches = batches.withColumn("day", clock.day_of_batch())
    within_days = batches.withColumn(
        "previous", lag("batch_no").over(Window.partitionBy("day").orderBy("batch_no"))
    )
    between_days = (
        batches.groupBy("day")
        .agg(
            F.min(struct("batch_no", "n_rows_after")).alias("first"),
            F.max("batch_no").alias("last"),
        )
        .select(
            "day", "first.*", lag("last").over(Window.orderBy("day")).alias("previous")
        )
    )
    n_empty_batches = col("batch_no") - col("previous") - 1
    gaps = within_days.unionByName(between_days).filter(n_empty_batches >= min_batches)
    return gaps.select(
        (col("previous") + 1).alias("first_batch_no"),
        (col("batch_no") - 1).alias("last_batch_no"),
        (n_empty_batches * clock.BATCH_SECONDS).alias("silent_seconds"),
        "n_rows_after",
    )


def sentiment_spikes(
    timeline: DataFrame, baseline_hours: int = 24, min_z_score: float = 3.0
) -> DataFrame:
    """Flag spikes by z-testing each hour's negative share against the pooled preceding ``baseline_hours``."""

    def sum_if(condition, col_name):
        return F.sum(when(condition, col(col_name)))

    is_current = col("age") == 0
    hourly = (
        timeline.withColumn("age", explode(sequence(lit(0), lit(baseline_hours))))
        .groupBy((col("epoch_hour") + col("age")).alias("epoch_hour"))
        .agg(
            sum_if(is_current, "n_total").alias("n_total"),
            try_divide(
                sum_if(is_current, "n_negative"), sum_if(is_current, "n_total")
            ).alias("negative_share"),
            try_divide(
                sum_if(~is_current, "n_negative"), sum_if(~is_current, "n_total")
            ).alias("baseline_share"),
        )
        .filter(col("n_total") > 0)
    )
    expected = col("baseline_share")
    z_score = try_divide(
        col("negative_share") - expected,
        sqrt(expected * (1 - expected) / col("n_total")),
    )
    return hourly.withColumns(
        {
            "z_score": z_score,
            "is_spike": (score_magnitude(z_score) >= min_z_score).eqNullSafe(True),
        }
    )


def tag_sentiment(classified: DataFrame) -> DataFrame:
    """Aggregate sentiment counts and mean score per hashtag and mention in ``content``. A post counts once per tag."""
    tagged = classified.select(
        "sentiment", "score", explode(text.tags("content")).alias("tag")
    )
    return tagged.groupBy("tag").agg(
        *count_sentiments(), avg("score").alias("mean_score")
    )


def author_sentiment(classified: DataFrame, total_posts: int) -> DataFrame:
    """Aggregate sentiment counts, mean score, active hours and share of ``total_posts`` per non-null author."""
    return (
        classified.filter(col("author_id").isNotNull())
        .groupBy("author_id", clock.hour_of_batch())
        .agg(*count_sentiments(), F.sum("score").alias("score_sum"))
        .groupBy("author_id")
        .agg(
            *sum_counts(),
            (F.sum("score_sum") / F.sum("n_total")).alias("mean_score"),
            count("*").alias("n_hours"),
            try_divide(F.sum("n_total"), lit(total_posts)).alias("share_of_feed"),
        )
    )


def strongest_posts(classified: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` most positive and most negative posts per hour."""
    polar = classified.filter(is_polar()).withColumn(
        "epoch_hour", clock.hour_of_batch()
    )
    order_by = [score_magnitude("score").desc(), "post_id", "received_at"]
    top_posts = top_k_per_group(polar, ["epoch_hour", "sentiment"], order_by, top_k)
    return top_posts.select(
        "epoch_hour", "sentiment", "place", "post_id", "score", "content"
    )


def retweet_reach(classified: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate retweet counts by the original post's sentiment. Both sides are deduplicated by ``post_id``."""
    originals = top_k_per_group(classified, ["post_id"], ["received_at"], 1).select(
        "post_id", "sentiment"
    )
    retweet_counts = (
        posts.filter(is_flagged_retweet() & col("retweet_of").isNotNull())
        .groupBy("retweet_of")
        .agg(count_distinct("post_id").alias("reach"))
    )
    reach = coalesce("reach", lit(0))
    return (
        originals.join(retweet_counts, col("post_id") == col("retweet_of"), "left")
        .groupBy("sentiment")
        .agg(
            count("*").alias("n_originals"),
            count("reach").alias("n_retweeted"),
            F.sum(reach).alias("n_retweets"),
            F.max(reach).alias("max_retweets"),
        )
    )


def estimate_daily_score_quantiles(
    classified: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate score percentiles per UTC day, using mergeable sketches to avoid a sort."""
    estimates = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    score_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        classified.groupBy(clock.day_of_batch().alias("day"))
        .agg(count("*").alias("n_posts"), estimates.alias("estimates"))
        .select(
            clock.utc_day(col("day")),
            "n_posts",
            explode(score_by_percentile).alias("pct", "score_at"),
        )
        .select("utc_day", "pct", "n_posts", "score_at")
    )


def estimate_sentiment_shares(
    classified_sample: DataFrame, population_size: int
) -> DataFrame:
    """Estimate each sentiment's share from a random sample drawn from ``population_size`` posts."""
    by_sentiment = map_from_arrays(
        lit(list(COUNT_COLUMN_BY_SENTIMENT)), array(*COUNT_COLUMN_BY_SENTIMENT.values())
    )
    counts = classified_sample.agg(*count_sentiments())
    return counts.select(
        "n_total", explode(by_sentiment).alias("sentiment", "n_posts")
    ).select(
        "sentiment",
        lit(population_size).cast("bigint").alias("n_kept"),
        col("n_total").alias("n_sampled"),
        try_divide("n_posts", "n_total").alias("share_estimate"),
    )
