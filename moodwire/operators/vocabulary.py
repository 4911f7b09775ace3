"""Vocabulary reports: the terms in each hash bucket, and term frequency, polarity and trends.

Every function takes rows with a ``terms`` array and pre-aggregates before shuffling to avoid skew on frequent terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    log,
    map_from_arrays,
    pmod,
    struct,
    when,
)

from moodwire.functions import clock
from moodwire.functions.sentiment import NEGATIVE, POSITIVE, is_polar
from moodwire.operators.features import hash_term, explode_terms
from moodwire.operators.ordering import top_k_per_group

# HyperLogLog sketches with 2^14 registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a maximum error of 0.025% of all occurrences.
_MAX_TRACKED_TERMS = 10_000


def summarize_buckets(df: DataFrame) -> DataFrame:
    """Return each bucket's distinct term count, total occurrences and most frequent term.

    Ties go to the lexicographically smallest term.
    """
    count = col("count")
    most_frequent = F.min(struct((-count).alias("negated_count"), "term"))
    return (
        explode_terms(df)
        .groupBy("term")
        .count()
        .groupBy(hash_term("term").alias("bucket"))
        .agg(
            F.count("*").alias("n_terms"),
            F.sum(count).alias("n_occurrences"),
            most_frequent["term"].alias("top_term"),
            F.max(count).alias("top_occurrences"),
        )
    )


def hash_collisions(df: DataFrame) -> DataFrame:
    """Return the buckets that more than one distinct term hashes to."""
    return summarize_buckets(df).filter(col("n_terms") > 1)


def get_top_weighted_terms(
    weights: DataFrame, df: DataFrame, top_k: int = 50
) -> DataFrame:
    """Return the ``top_k`` weights of each sign by magnitude, with each bucket's most frequent term, if any."""
    polarity = when(col("weight") > 0, POSITIVE).otherwise(NEGATIVE)
    nonzero_weights = weights.filter(col("weight") != 0).withColumn("side", polarity)
    top_weights = top_k_per_group(
        nonzero_weights, ["side"], [F.abs("weight").desc(), "bucket"], top_k
    )
    term_cols = col("top_term").alias("term"), coalesce(
        "top_occurrences", lit(0)
    ).alias("n_occurrences")
    return top_weights.join(summarize_buckets(df), "bucket", "left").select(
        "side", "place", "bucket", "weight", *term_cols
    )


def term_polarity(examples: DataFrame) -> DataFrame:
    """Compute each term's positive and negative document frequencies and their smoothed log odds ratio."""
    label_counts = count_if(col("label") == 1).alias("n_positive"), count_if(
        col("label") == 0
    ).alias("n_negative")
    label_totals = examples.agg(*label_counts).first()

    def log_odds(count_col: str) -> Column:
        return log(
            (col(count_col) + 1) / (label_totals[count_col] - col(count_col) + 1)
        )

    term_counts = (
        explode_terms(examples, "label", once_per_row=True)
        .groupBy("term")
        .agg(*label_counts)
    )
    return term_counts.withColumn(
        "log_odds", log_odds("n_positive") - log_odds("n_negative")
    )


def trending_terms(classified: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` terms by hour-over-hour increase in post count, per hour and non-neutral sentiment."""
    hour = col("epoch_hour")
    term_counts = (
        explode_terms(
            classified.filter(is_polar()),
            clock.hour_of_batch(),
            "sentiment",
            once_per_row=True,
        )
        .groupBy("epoch_hour", "sentiment", "term")
        .agg(F.count("*").alias("n_posts"))
    )
    window = Window.partitionBy("sentiment", "term").orderBy(hour)
    previous_count = when(
        lag(hour).over(window) == hour - 1, lag("n_posts").over(window)
    ).otherwise(0)
    increase = col("n_posts") - col("n_before")
    trending = term_counts.withColumn("n_before", previous_count).filter(increase > 0)
    top_terms = top_k_per_group(
        trending, ["epoch_hour", "sentiment"], [increase.desc(), "term"], top_k
    )
    return top_terms.select(
        "epoch_hour", "sentiment", "place", "term", "n_posts", "n_before"
    )


def find_frequent_terms(classified: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find terms with an estimated ``min_share`` or more of a sentiment's occurrences. Only sketches are shuffled."""
    sketch = expr(
        f"approx_top_k(term, {math.ceil(1 / min_share)}, {_MAX_TRACKED_TERMS})"
    )
    return (
        explode_terms(classified, "sentiment")
        .groupBy("sentiment")
        .agg(F.count("*").alias("n_all_terms"), sketch.alias("top"))
        .select("sentiment", "n_all_terms", inline("top").alias("term", "n_estimate"))
        .filter(col("n_estimate") >= col("n_all_terms") * min_share)
        .select("sentiment", "term", "n_all_terms", "n_estimate")
    )


def estimate_vocabulary_size(posts: DataFrame) -> DataFrame:
    """Count term occurrences and estimate distinct terms per hour, per day and overall from hourly HLL sketches."""
    hour = col("epoch_hour")
    hourly = (
        explode_terms(posts, clock.hour_of_batch())
        .groupBy(hour)
        .agg(
            F.count("*").alias("n_occurrences"),
            hll_sketch_agg("term", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    day = clock.date_of_hour(hour).cast("string")
    periods = {
        "hour": format_string("%s %02d", day, pmod(hour, lit(24))),
        "day": day,
        "all": lit("all"),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        hourly.select(
            "n_occurrences", "sketch", explode(period_by_grain).alias("grain", "period")
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            estimate.alias("n_terms_estimate"),
        )
    )
