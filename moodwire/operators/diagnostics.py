"""Model monitoring on unlabelled traffic: vocabulary coverage, score drift and the impact of a model change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    size,
    try_divide,
)

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import NEUTRAL, NeutralBand, sum_counts
from moodwire.operators import idf
from moodwire.operators.bucket_sums import collect_bucket_vector, sum_over_buckets
from moodwire.operators.evaluation import build_sentiment_pairs
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.occurrences import Occurrences
from moodwire.operators.scoring import Classifier, LinearModel, margin, score_batches

# Score bins are 0.25 wide, and the outermost bins are open-ended.
_BINS_PER_UNIT = 4
_BINS = range(-4, 4)


def relabel_batches(
    posts: DataFrame, old_model: LinearModel, new_model: LinearModel, band: NeutralBand
) -> DataFrame:
    """Score and label each post with both models in a single pass over its text."""
    scored = score_batches(posts, {"old_score": old_model, "new_score": new_model})
    return scored.withColumns(
        {
            f"{version}_sentiment": band.label(col(f"{version}_score"))
            for version in ("old", "new")
        }
    )


def summarize_label_transitions(relabelled: DataFrame) -> DataFrame:
    """Return the post count and mean score change for every pair of old and new sentiment."""
    key_cols = ["old_sentiment", "new_sentiment"]
    mean_shift = avg(col("new_score") - col("old_score"))
    transition_stats = relabelled.groupBy(*key_cols).agg(
        count("*").alias("n_posts"), mean_shift.alias("mean_shift")
    )
    return (
        build_sentiment_pairs(relabelled.sparkSession, *key_cols)
        .join(transition_stats, key_cols, "left")
        .fillna(0, ["n_posts"])
    )


def compute_idf_disagreement(
    posts: DataFrame, classifier: Classifier, frozen_idf: FrozenIdf
) -> DataFrame:
    """Compare predictions under per-batch and frozen IDF, grouped by batch size rounded down to a power of two."""
    model, band = classifier.model, classifier.band

    def score_with_both_idfs(occurrences: Occurrences) -> DataFrame:
        weighted = frozen_idf.attach(occurrences, "frozen_idf").look_up(model.weights)
        return weighted.per_text(
            margin("weight", "idf").alias("own"),
            margin("weight", "frozen_idf").alias("frozen"),
        )

    batch_label = band.label(col("own"))
    frozen_label = band.label(col("frozen"))
    labels_differ = batch_label != frozen_label
    batch_stats = (
        idf.map_batches(posts, model.featurizer, [], score_with_both_idfs)
        .groupBy("batch_no")
        .agg(
            count("*").alias("n_posts"),
            count_if(labels_differ).alias("n_changed"),
            count_if(
                labels_differ & (batch_label != NEUTRAL) & (frozen_label != NEUTRAL)
            ).alias("n_opposite"),
            F.sum(F.abs(col("own") - col("frozen"))).alias("gap"),
        )
    )
    size_class = (
        F.pow(2, length(F.bin("n_posts")) - 1).cast("bigint").alias("size_class")
    )
    return batch_stats.groupBy(size_class).agg(
        count("*").alias("n_batches"),
        *sum_counts("n_posts", "n_changed", "n_opposite"),
        (F.sum("gap") / F.sum("n_posts")).alias("mean_abs_gap"),
    )


def model_coverage(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Return hourly counts of the term occurrences and entire posts that have no nonzero model weight."""
    hashed = model.featurizer.hashed(runtime.spread(posts), ["batch_no"])
    known_count_expr = sum_over_buckets(
        posts.sparkSession, collect_bucket_vector(model.weights, "weight") != 0
    ).cast("bigint")
    n_terms = col("n_own")
    n_known = col("n_known")
    return (
        hashed.withColumns({"n_own": size("buckets"), "n_known": known_count_expr})
        .groupBy(clock.hour_of_batch())
        .agg(
            count("*").alias("n_posts"),
            F.sum(n_terms).alias("n_terms"),
            F.sum(n_terms - n_known).alias("n_unknown_terms"),
            count_if(n_terms == 0).alias("n_without_terms"),
            count_if((n_terms > 0) & (n_known == 0)).alias("n_all_unknown"),
        )
        .withColumn("unknown_share", try_divide("n_unknown_terms", "n_terms"))
    )


def score_drift(live_scores: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of live scores against the baseline for each UTC day."""
    score_bin = greatest(
        least(floor(col("score") * _BINS_PER_UNIT), lit(_BINS[-1])), lit(_BINS[0])
    )
    bin_shares = [
        (count_if(score_bin == k) + 1) / (count("*") + len(_BINS)) for k in _BINS
    ]
    baseline_shares = baseline.agg(*bin_shares).first()
    psi = sum((p - q) * log(p / q) for p, q in zip(bin_shares, baseline_shares))
    daily_stats = live_scores.groupBy(clock.day_of_batch().alias("day")).agg(
        count("*").alias("n_posts"),
        avg("score").alias("mean_score"),
        psi.alias("drift"),
    )
    return daily_stats.select(
        clock.utc_day(col("day")), "n_posts", "mean_score", "drift"
    )
