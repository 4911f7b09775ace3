"""Jobs that back up a result store and restore the stores of multiple installations from their backups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, lit, struct, when

from moodwire import runtime
from moodwire.functions.sentiment import COUNTS_SCHEMA
from moodwire.operators import counts
from moodwire.operators.ordering import top_k_per_group
from moodwire.sources import backups, export, json_fragments
from moodwire.sources.results import TIMELINE_SCHEMA, ResultStore
from moodwire.sources.store import TableStore
from moodwire.sources.tables import SCHEMAS

_SOURCE_ID_SCHEMA = "store_id bigint, export_id bigint"
RESTORED_TABLE_SCHEMAS = {
    "posts": f"{_SOURCE_ID_SCHEMA}, post_key string, content string, sentiment string, score double",
    "totals": f"{_SOURCE_ID_SCHEMA}, {COUNTS_SCHEMA}",
    "timeline": f"{_SOURCE_ID_SCHEMA}, {TIMELINE_SCHEMA}",
    "quarantine": SCHEMAS["store_exports"],
}


def export_results(
    posts: DataFrame, totals: DataFrame, timeline: DataFrame, path: str
) -> None:
    """Write the posts of the latest ``batch_no``, the totals and the full timeline to a single JSON file."""
    latest_posts = posts.filter(
        col("batch_no").eqNullSafe(posts.agg(F.max("batch_no")).first()[0])
    )
    export.write_export(latest_posts, counts.totals(totals), timeline, path)


def export_store(store: ResultStore, path: str) -> None:
    export_results(
        store.read("posts"), store.read("totals"), store.read("timeline"), path
    )


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file of any size or formatting as parsed fragments. Raise ``ValueError`` if any part is corrupt."""
    parsed = _parse_fragments(json_fragments.read_file_pieces(spark, path))
    if _check_readability(parsed) != {0: True}:
        raise ValueError(f"{path} is not a readable backup")
    return parsed


def import_backup(store: ResultStore, path: str) -> None:
    """Overwrite a store's results with a JSON backup, as is. An unreadable file leaves the store unchanged."""
    _restore(store, read_backup(store.spark, path))


def import_chunked_backups(
    chunks: DataFrame, output_dir: str
) -> dict[int, ResultStore | None]:
    """Import each ``store_id``'s backup into ``<output_dir>/<store_id>``. Unreadable backups map to ``None``."""
    parsed = _parse_fragments(
        json_fragments.merge_chunks_into_pieces(
            chunks.withColumnRenamed("store_id", "document")
        )
    )

    def import_store(store_id: int) -> ResultStore:
        store = ResultStore(chunks.sparkSession, f"{output_dir}/{store_id}")
        _restore(store, parsed.filter(col("document") == store_id))
        return store

    readability = _check_readability(parsed)
    readable_ids = [
        store_id for store_id, is_readable in readability.items() if is_readable
    ]
    stores = runtime.run_concurrently(
        chunks.sparkSession,
        [partial(import_store, store_id) for store_id in readable_ids],
    )
    return dict.fromkeys(readability) | dict(zip(readable_ids, stores))


def take_over(store: ResultStore, backup: DataFrame) -> None:
    """Bootstrap a new store from a parsed backup. No-op if the store exists, so a restart does not restore again."""
    if store.version == 0:
        _restore(store, backup)


def find_latest_inconsistent_backup(exports: DataFrame) -> DataFrame:
    """Return the latest parsed backup whose totals differ from its summed hourly counts, or an empty DataFrame."""
    audit = backups.audit_totals(
        backups.parse_backups(runtime.spread(exports)), "exported_at", "export_id"
    )
    latest_drifted = F.max(
        when(col("status") == "drifted", struct("exported_at", "export_id"))
    )
    selected_export = exports.filter(
        col("export_id") == lit(audit.agg(latest_drifted["export_id"]).first()[0])
    )
    return runtime.materialize(backups.parse_backups(selected_export))


def _parse_fragments(pieces: DataFrame) -> DataFrame:
    """Parse fragments into a scratch table, so reads of one ``document`` or section can skip the others."""
    parsed = backups.parse_backups(json_fragments.split_into_fragments(pieces)).drop(
        "payload"
    )
    path = f"{runtime.create_scratch_dir(pieces.sparkSession, 'backups')}/fragments"
    parsed.withColumn("is_readable", col("backup").isNotNull()).write.partitionBy(
        "document"
    ).parquet(path)
    return pieces.sparkSession.read.schema(
        parsed.schema.add("is_readable", "boolean")
    ).parquet(path)


def _check_readability(parsed: DataFrame) -> dict[int, bool]:
    return dict(parsed.groupBy("document").agg(bool_and("is_readable")).collect())


def _restore(store: ResultStore, parsed: DataFrame) -> None:
    totals = counts.totals(backups.extract_totals(parsed))
    store.restore(
        backups.extract_posts(parsed), totals, backups.extract_timeline(parsed)
    )


def open_restored_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, RESTORED_TABLE_SCHEMAS)


def restore_latest_backups(target: TableStore, exports: DataFrame) -> None:
    """Load each installation's latest readable backup, as is, into a store from ``open_restored_store``.

    Unreadable backups are written to ``quarantine``. All tables are overwritten, so the restore is idempotent.
    """
    parsed = runtime.materialize(backups.parse_backups(runtime.spread(exports)))
    newest_first = [desc("exported_at"), desc("export_id")]
    latest_backups = runtime.materialize(
        top_k_per_group(backups.filter_readable(parsed), ["store_id"], newest_first, 1)
    )
    with target.transaction() as txn:
        txn.replace(
            "posts", backups.extract_posts(latest_backups, "store_id", "export_id")
        )
        txn.replace(
            "totals", backups.extract_totals(latest_backups, "store_id", "export_id")
        )
        txn.replace(
            "timeline",
            backups.extract_timeline(latest_backups, "store_id", "export_id"),
        )
        txn.replace("quarantine", backups.unreadable(parsed))


def scan_backups(exports: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the parsed readable backups. Write unreadable ones, with their payloads, to a new quarantine table."""
    parsed = runtime.materialize(backups.parse_backups(runtime.spread(exports)))
    backups.unreadable(parsed).write.parquet(quarantine_path)
    return backups.filter_readable(parsed)
