"""Dashboard panel queries and supporting analytics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.functions import clock
from moodwire.operators import counts, dashboard, traffic, vocabulary
from moodwire.operators.scoring import Classifier
from moodwire.plans.inputs import Inputs

SCORE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20_250_310


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral original English posts by arrival hour."""
    return counts.count_by_hour(Inputs(spark, data_dir).classified_posts())


def batch_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, positive, negative and neutral post counts for each 15-second batch."""
    return counts.count_by_batch(Inputs(spark, data_dir).classified_posts())


def combine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-batch counts into all-time totals."""
    return counts.totals(batch_sentiment_counts(spark, data_dir))


def stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored counts for each hour in which a post was created, defaulting to zero for missing hours."""
    inputs = Inputs(spark, data_dir)
    return counts.look_up_hours(
        inputs.merged_timeline(),
        inputs.table("posts").select(clock.epoch_hour("created_at")),
    )


def counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the timeline into daily, weekly and all-time totals."""
    return counts.roll_up(Inputs(spark, data_dir).merged_timeline())


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both share charts from the stored timeline: positive vs. negative, and all three sentiments."""
    return dashboard.sentiment_shares(Inputs(spark, data_dir).merged_timeline())


def _build_archive_chart(spark: SparkSession, data_dir: str, chart: str) -> DataFrame:
    shares = dashboard.sentiment_shares(batch_sentiment_counts(spark, data_dir))
    return shares.filter(col("chart") == chart).drop("chart")


def archive_polar_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive vs. negative shares from the post archive rather than the result store."""
    return _build_archive_chart(spark, data_dir, "polar")


def archive_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of all three sentiments from the post archive rather than the result store."""
    return _build_archive_chart(spark, data_dir, "all")


def hour_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label for each hour in the timeline."""
    return (
        Inputs(spark, data_dir)
        .merged_timeline()
        .select("epoch_hour", clock.hour_label(col("epoch_hour")))
    )


def latest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twelve stored hours, with labels and positive and negative counts, for the timeline panel."""
    return dashboard.get_latest_hours(Inputs(spark, data_dir).merged_timeline())


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five stored posts in key order for the table panel."""
    return dashboard.get_latest_posts(Inputs(spark, data_dir).table("stored_posts"))


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose share of negative posts deviates from the trailing 24-hour baseline."""
    return traffic.sentiment_spikes(hourly_timeline(spark, data_dir))


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hashtag and by mentioned account."""
    return traffic.tag_sentiment(Inputs(spark, data_dir).classified_posts("content"))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's sentiment and share of all original posts to help identify automated accounts."""
    inputs = Inputs(spark, data_dir)
    return traffic.author_sentiment(
        inputs.classified_posts("author_id"), inputs.original_posts().count()
    )


def strongest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative posts per hour."""
    return traffic.strongest_posts(
        Inputs(spark, data_dir).classified_posts("post_id", "received_at", "content")
    )


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retweets, which the monitor filters out, by the sentiment of the original post."""
    inputs = Inputs(spark, data_dir)
    return traffic.retweet_reach(
        inputs.classified_posts("post_id", "received_at"), inputs.table("posts")
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by hour-over-hour increase in post count, per hour and non-neutral sentiment."""
    return vocabulary.trending_terms(Inputs(spark, data_dir).classified_posts("terms"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per sentiment without counting every term."""
    return vocabulary.find_frequent_terms(
        Inputs(spark, data_dir).classified_posts("terms")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily score percentiles to show where the neutral band falls in the live score distribution."""
    return traffic.estimate_daily_score_quantiles(
        Inputs(spark, data_dir).classified_posts(), SCORE_PERCENTS
    )


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment shares from a 10% random sample, using frozen IDF so sampling does not affect scores."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.original_posts()
    sample = posts.sample(SAMPLE_FRACTION, SAMPLE_SEED)
    classified = Classifier(inputs.model()).classify_frozen(
        sample, inputs.training_idf()
    )
    return traffic.estimate_sentiment_shares(classified, posts.count())
