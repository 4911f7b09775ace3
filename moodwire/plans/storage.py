"""Plans that populate, backfill, back up and restore result stores."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moodwire import runtime
from moodwire.functions.sentiment import COUNT_COLUMNS, COUNTS_SCHEMA, DEFAULT_BAND
from moodwire.jobs import maintenance, recovery
from moodwire.operators import counts
from moodwire.operators.scoring import Classifier
from moodwire.plans.inputs import CANDIDATE, LIVE, Inputs
from moodwire.sources import backups, export
from moodwire.sources.archive import PostArchive
from moodwire.sources.results import (
    STORED_POST_FIELDS,
    ResultStore,
    prepare_imported_posts,
)

_STORE_ROW = (
    "store_id bigint, table_name string, entry_key string, content string, sentiment string, score double, "
    f"{COUNTS_SCHEMA}"
)


def _create_populated_store(inputs: Inputs) -> ResultStore:
    store = inputs.new_store()
    store.seed(inputs.table("stored_hours"), inputs.table("stored_posts"))
    return store


def _union_sizes_by_phase(**sizes_by_phase: DataFrame) -> DataFrame:
    phase_dfs = (
        df.withColumn("phase", lit(phase)) for phase, df in sizes_by_phase.items()
    )
    return reduce(DataFrame.union, phase_dfs).select(
        "table_name", "phase", "n_rows", "n_posts"
    )


def merge_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending count updates into the stored timeline, applying each exactly once even if redelivered."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    updates = inputs.table("count_updates")
    store.seed(inputs.table("stored_hours"))
    maintenance.apply_updates(store, updates)
    return store.read("timeline")


def rebuild_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a missing or inconsistent timeline and its totals from the post archive."""
    inputs = Inputs(spark, data_dir)
    return maintenance.rebuild_timeline(
        inputs.new_store(), inputs.table("posts"), Classifier(inputs.validated_model())
    )


def rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timeline using the live model, then backfill it using the candidate. The backfill is idempotent."""
    inputs = Inputs(spark, data_dir)
    candidate = Classifier(inputs.model(CANDIDATE))
    transitions = maintenance.count_sentiment_transitions(
        inputs.table("posts"), inputs.model(LIVE), candidate
    )

    store = inputs.new_store()
    store.seed(
        counts.add_counts(
            inputs.table("stored_hours"),
            counts.counts_from_transitions(transitions, "old_sentiment"),
        )
    )
    maintenance.backfill(store, transitions, CANDIDATE)
    maintenance.backfill(store, transitions, CANDIDATE)

    label_changes = transitions.filter(col("old_sentiment") != col("new_sentiment"))
    relabelled_counts = label_changes.groupBy("epoch_hour").agg(
        F.sum("n_posts").alias("n_relabelled")
    )
    return (
        store.read("timeline")
        .join(relabelled_counts, "epoch_hour", "left")
        .fillna(0, ["n_relabelled"])
    )


def relabel_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current neutral band to a stored copy of older posts, removing those that are now neutral."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    store.seed(posts=inputs.table("stored_posts"))
    return maintenance.relabel_posts(store, DEFAULT_BAND)


def polar_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all non-neutral posts, rewrite the latest batch to simulate a retry, and read the archive back."""
    inputs = Inputs(spark, data_dir)
    classified = runtime.materialize(inputs.classified_posts(*STORED_POST_FIELDS))
    archive = PostArchive(spark, inputs.scratch("archive"))
    archive.write(classified)
    archive.write(classified.filter(col("batch_no") == lit(archive.newest_batch())))
    return archive.read().select(
        "post_key", "post_id", "batch_no", "content", "sentiment", "score"
    )


def reset_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each result table before and after a reset."""
    store = _create_populated_store(Inputs(spark, data_dir))
    initial_sizes = maintenance.table_sizes(store)
    store.reset()
    return _union_sizes_by_phase(
        before=initial_sizes, reset=maintenance.table_sizes(store)
    )


def store_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated store twice, apply the count updates, and return the table sizes at each phase."""
    inputs = Inputs(spark, data_dir)
    store = _create_populated_store(inputs)
    initial_sizes = maintenance.table_sizes(store)
    store.reset()
    store.reset()
    reset_sizes = maintenance.table_sizes(store)
    maintenance.apply_updates(store, inputs.table("count_updates"))
    return _union_sizes_by_phase(
        before=initial_sizes, reset=reset_sizes, refilled=maintenance.table_sizes(store)
    )


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to a single JSON file, read it back and return the flattened values."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.scratch('export')}/backup.json"
    timeline = inputs.table("stored_hours")
    recovery.export_results(
        prepare_imported_posts(inputs.table("stored_posts")),
        counts.totals(timeline),
        timeline,
        path,
    )
    return export.flatten_export(export.read_export(spark, path))


def store_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each chunked JSON backup into its own store. Return all rows, plus a status row per unreadable backup."""
    inputs = Inputs(spark, data_dir)
    stores = recovery.import_chunked_backups(
        inputs.table("backup_chunks"), inputs.scratch("stores")
    )
    key_columns = {
        "posts": col("post_key"),
        "totals": lit(""),
        "timeline": col("epoch_hour").cast("string"),
    }
    tables = (
        store.read(table).withColumns(
            {"store_id": lit(store_id), "table_name": lit(table), "entry_key": key}
        )
        for store_id, store in stores.items()
        for table, key in key_columns.items()
        if store is not None
    )
    unreadable_rows = [
        (store_id, "unreadable", "")
        for store_id, store in stores.items()
        if store is None
    ]
    errors = runtime.create_small_dataframe(spark, unreadable_rows, _STORE_ROW)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables, errors
    ).select(*errors.columns)


def restore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each store from its latest readable backup and return the restored timelines."""
    inputs = Inputs(spark, data_dir)
    restored_store = recovery.open_restored_store(spark, inputs.scratch("restored"))
    recovery.restore_latest_backups(restored_store, inputs.table("store_exports"))
    return restored_store.read("timeline").select(
        "store_id", "epoch_hour", "export_id", *COUNT_COLUMNS
    )


def _readable_backups(inputs: Inputs) -> DataFrame:
    return recovery.scan_backups(
        inputs.table("store_exports"), f"{inputs.scratch('backups')}/quarantine"
    )


def scan_export_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the classified posts from all readable backups into one DataFrame."""
    posts = backups.extract_posts(
        _readable_backups(Inputs(spark, data_dir)), "export_id", "store_id"
    )
    return posts.select(
        "export_id", "post_key", "store_id", "content", "sentiment", "score"
    )


def scan_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hourly counts and totals from all readable backups. Totals rows have a null ``epoch_hour``."""
    parsed = _readable_backups(Inputs(spark, data_dir))
    totals = backups.extract_totals(parsed, "export_id")
    return backups.extract_timeline(parsed, "export_id").unionByName(
        totals, allowMissingColumns=True
    )


def audit_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each backup's all-time totals against its timeline and flag mismatches."""
    exports = runtime.spread(Inputs(spark, data_dir).table("store_exports"))
    return backups.audit_totals(backups.parse_backups(exports), "export_id", "store_id")
