"""Plans for ingesting raw data and filtering the ingested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.text import null_to_empty
from moodwire.operators import selection, traffic
from moodwire.plans.inputs import Inputs
from moodwire.sources import corpus_csv, streams
from moodwire.sources.tables import read_table
from moodwire.streaming.feed import FeedIngest


def corpus_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus CSV into a typed table and a quarantine table, then read back each line's status."""
    lines = read_table(spark, data_dir, "corpus_lines")
    accepted, rejected = corpus_csv.ingest_lines(
        lines, f"{runtime.create_scratch_dir(spark, 'corpus')}/lines"
    )
    result = accepted.withColumn("status", lit(corpus_csv.ACCEPTED)).unionByName(
        rejected, allowMissingColumns=True
    )
    return result.select("line_id", "subset", "status", "label", "content")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into typed tables, then read back each line's record type and parsed fields."""
    deliveries = streams.replay(
        read_table(spark, data_dir, "feed_lines"), "received_at"
    )
    lines = (
        FeedIngest(spark, runtime.create_scratch_dir(spark, "feed"))
        .run(deliveries)
        .all_lines()
    )
    return lines.select(
        "line_id",
        "kind",
        "post_id",
        "created_unix",
        "author_id",
        "lang",
        "is_retweet",
        "text",
    )


def post_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the post stream to a file sink, restarting for each delivery. Each row must be written exactly once."""
    base_dir = runtime.create_scratch_dir(spark, "copy")
    for delivery in Inputs(spark, data_dir).replayed_posts():
        posts = delivery.inbox.stream().select(
            "post_id", clock.batch_no("received_at"), "lang", "is_retweet", "text"
        )
        writer = posts.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{base_dir}/progress"
        )
        writer.start(f"{base_dir}/posts", "parquet").awaitTermination()
    return spark.read.schema(posts.schema).parquet(f"{base_dir}/posts")


def select_original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original English posts with a unique row number, batch number, epoch hour and text."""
    posts = selection.with_row_no(Inputs(spark, data_dir).original_posts())
    return posts.select(
        "row_no", "post_id", "batch_no", clock.epoch_hour("received_at"), "content"
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts dropped by each of the three filters, per hour."""
    return selection.filter_funnel(read_table(spark, data_dir, "posts"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least one minute in which no posts were received."""
    return traffic.feed_outages(read_table(spark, data_dir, "posts"))


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English posts, applying only the language filter."""
    return (
        read_table(spark, data_dir, "posts")
        .filter(selection.is_english())
        .select("post_id", "lang")
    )


def filter_retweet_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that are not flagged as retweets."""
    return (
        read_table(spark, data_dir, "posts")
        .filter(~selection.is_flagged_retweet())
        .select("post_id", "is_retweet")
    )


def filter_retweet_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose text does not start with the retweet prefix."""
    return (
        read_table(spark, data_dir, "posts")
        .filter(~selection.has_retweet_prefix())
        .select("post_id", "text")
    )


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each post's ID and classifier input text, replacing null text with an empty string."""
    return read_table(spark, data_dir, "posts").select(
        "post_id", null_to_empty("text").alias("content")
    )


def epoch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch hour in which each post was received."""
    return read_table(spark, data_dir, "posts").select(
        "post_id", clock.epoch_hour("received_at")
    )


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and distinct counts showing that row numbers are unique even when post IDs are duplicated."""
    return selection.with_row_no(read_table(spark, data_dir, "posts")).agg(
        count("*").alias("n_rows"),
        count_distinct("row_no").alias("n_row_numbers"),
        count_distinct("post_id").alias("n_post_ids"),
    )


def filter_polar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus rows labelled negative or positive."""
    return selection.filter_polar_rows(read_table(spark, data_dir, "corpus")).select(
        "row_id", "subset", "sentiment"
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples in the trainer's input format: a binary label (0 or 1) and text."""
    return Inputs(spark, data_dir).examples().select("row_id", "label", "content")
