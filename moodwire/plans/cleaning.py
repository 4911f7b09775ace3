"""Plans that run the full tokenizer, or a single cleaning step to inspect its effect on real posts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, length, size, transform

from moodwire import runtime
from moodwire.functions import text
from moodwire.plans.inputs import Inputs
from moodwire.sources.tables import read_table


def _clean_posts(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    return read_table(spark, data_dir, "posts").select(
        "post_id", step(text.null_to_empty("text")).alias("cleaned")
    )


def _select_token_lists(rows: DataFrame, key: str, tokens: Column) -> DataFrame:
    token_cols = array_join("tokens", " ").alias("tokens"), size("tokens").alias(
        "n_tokens"
    )
    return rows.select(key, tokens.alias("tokens")).select(key, *token_cols)


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize each post."""
    return _select_token_lists(
        runtime.spread(read_table(spark, data_dir, "posts")),
        "post_id",
        text.tokenize("text"),
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize each document in the labelled corpus."""
    return _select_token_lists(
        runtime.spread(read_table(spark, data_dir, "corpus")),
        "row_id",
        text.tokenize("content"),
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each corpus document and count the tokens removed."""
    terms = Inputs(spark, data_dir).corpus_terms()
    return terms.select(
        "row_id",
        array_join("terms", " ").alias("terms"),
        size("terms").alias("n_terms"),
        (size("tokens") - size("terms")).alias("n_removed"),
    )


def lower_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim each post."""
    return _clean_posts(spark, data_dir, text.lower_trim)


def drop_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions from each post."""
    return _clean_posts(
        spark, data_dir, lambda raw: text.drop_tokens(raw, text.MENTION_PREFIX)
    )


def drop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links from each post, matching case-insensitively."""
    return _clean_posts(
        spark,
        data_dir,
        lambda raw: text.drop_tokens(raw, text.LINK_PREFIX, ignore_case=True),
    )


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji from each post."""
    return _clean_posts(spark, data_dir, text.strip_emoji)


def strip_hash_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``#`` characters from each post, keeping the hashtag text."""
    return _clean_posts(spark, data_dir, text.strip_hash_marks)


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse runs of a repeated character to a single character in each post."""
    return _clean_posts(spark, data_dir, text.collapse_repeats)


def strip_trailing_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one trailing punctuation mark from every token in each post."""
    return _clean_posts(spark, data_dir, text.strip_trailing_punctuation)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw token count and maximum token length for each post."""
    posts = read_table(spark, data_dir, "posts").withColumn(
        "pieces", text.split_tokens(text.null_to_empty("text"))
    )
    max_length = array_max(transform("pieces", lambda token: length(token)))
    return posts.select(
        "post_id", size("pieces").alias("n_pieces"), max_length.alias("longest_piece")
    )


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into tokens and drop the empty ones."""
    tokens = text.drop_empty_tokens(text.split_tokens(text.null_to_empty("text")))
    return _select_token_lists(read_table(spark, data_dir, "posts"), "post_id", tokens)
