"""Batch jobs that correct or rebuild a result store. Each is idempotent and runs in a single transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import NeutralBand, is_polar, sum_counts
from moodwire.operators import counts, diagnostics
from moodwire.operators.scoring import Classifier, LinearModel
from moodwire.operators.selection import original_posts
from moodwire.sources.results import ResultStore


def apply_updates(store: ResultStore, updates: DataFrame) -> None:
    """Apply count updates from monitors to the timeline and totals, skipping any that were already applied."""
    unapplied = store.without_known(updates, "applied_updates", "update_id")
    new_updates = runtime.materialize(counts.deduplicate_updates(unapplied))
    if new_updates.isEmpty():
        return
    with store.transaction() as txn:
        store.add_counts(txn, new_updates)
        txn.append("applied_updates", new_updates, key="update_id")


def rebuild_timeline(
    store: ResultStore, posts: DataFrame, classifier: Classifier
) -> DataFrame:
    """Overwrite the timeline and totals with counts from archived posts. Return the timeline with ``n_batches``."""
    batch_counts = counts.count_by_batch(
        classifier.classify_batches(original_posts(posts))
    )
    hourly_counts = batch_counts.groupBy(clock.hour_of_batch()).agg(
        count("*").alias("n_batches"), *sum_counts()
    )
    hourly_counts = runtime.materialize(hourly_counts)
    with store.transaction() as txn:
        store.set_counts(txn, hourly_counts)
        txn.replace(
            "hour_models",
            hourly_counts.withColumn("model_name", lit(classifier.model.name)),
        )
    return hourly_counts.select("epoch_hour", "n_batches").join(
        store.read("timeline"), "epoch_hour"
    )


def count_sentiment_transitions(
    posts: DataFrame, old_model: LinearModel, new_classifier: Classifier
) -> DataFrame:
    """Label archived posts with both models in one pass and count them by hour, old sentiment and new sentiment."""
    relabelled = diagnostics.relabel_batches(
        original_posts(posts), old_model, new_classifier.model, new_classifier.band
    )
    return runtime.materialize(counts.count_hourly_transitions(relabelled))


def backfill(store: ResultStore, transitions: DataFrame, model_name: str) -> None:
    """Move post counts from their old sentiment to the one assigned by the named model.

    ``transitions`` comes from ``count_sentiment_transitions`` and must cover whole hours. The store tracks the model
    last applied to each hour, and hours that are already on ``model_name`` are skipped.
    """
    hour_models = store.read("hour_models")
    up_to_date = hour_models.filter(col("model_name") == model_name)
    pending = runtime.materialize(
        transitions.join(up_to_date, "epoch_hour", "left_anti")
    )
    if pending.isEmpty():
        return
    with store.transaction() as txn:
        retractions = counts.counts_from_transitions(pending, "old_sentiment", sign=-1)
        store.add_counts(
            txn,
            retractions.unionByName(
                counts.counts_from_transitions(pending, "new_sentiment")
            ),
        )
        updated_hours = pending.select(
            "epoch_hour", lit(model_name).alias("model_name")
        ).distinct()
        txn.replace(
            "hour_models",
            hour_models.join(updated_hours, "epoch_hour", "left_anti").unionByName(
                updated_hours
            ),
        )


def relabel_posts(store: ResultStore, band: NeutralBand) -> DataFrame:
    """Relabel stored posts from their scores and delete those that are now neutral. Null scores are treated as zero.

    Returns each post's old and new sentiment and whether it was removed.
    """
    posts = store.read("posts").withColumn(
        "new_sentiment", band.label(coalesce("score", lit(0.0)))
    )
    is_retained = is_polar("new_sentiment")
    with store.transaction() as txn:
        txn.replace(
            "posts",
            posts.filter(is_retained).withColumn("sentiment", col("new_sentiment")),
        )
    old_sentiment = col("sentiment").alias("old_sentiment")
    return posts.select(
        "post_key", old_sentiment, "new_sentiment", (~is_retained).alias("is_removed")
    )


def table_sizes(store: ResultStore) -> DataFrame:
    """Return each result table's row count and the number of posts those rows represent."""
    post_count_exprs = {
        "posts": count("*"),
        "timeline": F.sum("n_total"),
        "totals": F.sum("n_total"),
    }
    posts, timeline, totals = (
        store.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            coalesce(expr, lit(0)).alias("n_posts"),
        )
        for table, expr in post_count_exprs.items()
    )
    return posts.union(timeline).union(totals)
