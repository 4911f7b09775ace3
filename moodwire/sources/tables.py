"""Input tables and their declared schemas. Each table is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.sentiment import COUNTS_SCHEMA
from moodwire.sources.streams import Inbox

SCHEMAS = {
    "posts": (
        "post_id bigint, received_at timestamp, created_at timestamp, author_id bigint, lang string, "
        "is_retweet boolean, retweet_of bigint, text string"
    ),
    "relayed_posts": (
        "delivery_id bigint, post_id bigint, receiver_id bigint, received_at timestamp, landed_at timestamp, "
        "lang string, is_retweet boolean, text string"
    ),
    "feed_lines": "line_id bigint, received_at timestamp, payload string",
    "corpus": (
        "row_id bigint, subset string, sentiment int, post_id bigint, posted_at timestamp, topic string, "
        "author string, content string"
    ),
    "corpus_lines": "line_id bigint, file_name string, subset string, line_no bigint, raw_line string",
    "documents": "doc_id bigint, text string",
    "stop_words": "word string",
    "saved_models": "model_name string, model_kind string, format_version string, num_features int, num_classes int",
    "model_weights": "model_name string, bucket int, weight double",
    "stored_hours": f"epoch_hour bigint, {COUNTS_SCHEMA}",
    "count_updates": f"update_id bigint, sent_at timestamp, {COUNTS_SCHEMA}",
    "stored_posts": "post_key string, saved_at timestamp, content string, sentiment string, score double",
    "store_exports": "export_id bigint, store_id bigint, exported_at timestamp, payload string",
    "backup_chunks": "chunk_id bigint, store_id bigint, chunk_no bigint, chunk string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_inbox(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> Inbox:
    """Return an unordered file source for a table. Uses a glob, which unlike a plain path may match a single file."""
    return Inbox(
        spark,
        f"{data_dir}/{{{name}}}.parquet",
        SCHEMAS[name],
        max_bytes_per_trigger=max_bytes_per_trigger,
    )


def stop_word_list(words_df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct words of a one-column table. They are a model parameter, embedded in its query plans."""
    return tuple(sorted({word for (word,) in words_df.dropna().collect()}))


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
