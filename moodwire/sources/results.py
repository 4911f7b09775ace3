"""The result store that the dashboard reads: the latest polar posts, the all-time totals and the hourly timeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    monotonically_increasing_id,
    unix_micros,
)

from moodwire.functions import clock
from moodwire.functions.sentiment import COUNTS_SCHEMA, is_polar
from moodwire.operators import counts
from moodwire.sources.store import ChangeSet, TableStore

POSTS_SCHEMA = (
    "post_key string, post_id bigint, batch_no bigint, saved_at timestamp, content string, sentiment string, "
    "score double"
)
TIMELINE_SCHEMA = f"epoch_hour bigint, {COUNTS_SCHEMA}"
RESULT_TABLES = {
    "posts": POSTS_SCHEMA,
    "totals": COUNTS_SCHEMA,
    "timeline": TIMELINE_SCHEMA,
}

# Track what has already been applied to the counts, so that updates are idempotent.
LEDGER_TABLES = {
    "applied_updates": "update_id bigint",
    "hour_models": "epoch_hour bigint, model_name string",
}

# Post columns that ``build_keyed_polar_posts`` requires in addition to the classification.
STORED_POST_FIELDS = ("post_id", "received_at", "content")


def _to_sortable_hex(number: Column) -> Column:
    return lpad(F.hex(number.bitwiseXOR(lit(-(1 << 63)))), 16, "0")


def build_keyed_polar_posts(classified_df: DataFrame) -> DataFrame:
    """Return positive and negative posts with new surrogate keys that sort by batch, arrival time, then post ID."""
    sort_cols = col("batch_no"), unix_micros("received_at"), col("post_id")
    post_key = concat_ws(
        "-", *map(_to_sortable_hex, sort_cols), F.hex(monotonically_increasing_id())
    )
    return classified_df.filter(is_polar()).withColumns(
        {"post_key": post_key, "saved_at": col("received_at")}
    )


def prepare_imported_posts(posts_df: DataFrame) -> DataFrame:
    """Add ``batch_no`` and a null (unknown) ``post_id`` to imported posts that already have a key and ``saved_at``."""
    return posts_df.withColumns(
        {"post_id": lit(None), "batch_no": clock.batch_no("saved_at")}
    )


class ResultStore(TableStore):
    """Store for the posts, totals and timeline tables.

    The totals are stored separately from the timeline. Both are updated together with the same deltas, so any
    discrepancy between them is inherited from a restored backup.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extra_tables: Mapping[str, str] | None = None,
    ):
        super().__init__(
            spark, root, {**RESULT_TABLES, **LEDGER_TABLES, **(extra_tables or {})}
        )

    def set_counts(self, txn: ChangeSet, timeline_df: DataFrame) -> None:
        """Overwrite the timeline and recompute the totals from it."""
        txn.replace("timeline", timeline_df)
        txn.replace("totals", counts.totals(timeline_df))

    def add_counts(self, txn: ChangeSet, hourly_df: DataFrame) -> None:
        """Upsert counts per ``epoch_hour`` into the timeline and the totals."""
        txn.replace("timeline", counts.add_counts(self.read("timeline"), hourly_df))
        txn.replace("totals", counts.add_counts(self.read("totals"), hourly_df, key=[]))

    def restore(
        self, posts_df: DataFrame, totals_df: DataFrame, timeline_df: DataFrame
    ) -> None:
        """Overwrite all three tables with backup data as is. ``saved_at`` is null because backups do not record it."""
        with self.transaction() as txn:
            txn.replace(
                "posts",
                prepare_imported_posts(
                    posts_df.withColumn("saved_at", lit(None).cast("timestamp"))
                ),
            )
            txn.replace("totals", totals_df)
            txn.replace("timeline", timeline_df)
            txn.clear("hour_models")

    def seed(
        self, timeline: DataFrame | None = None, posts: DataFrame | None = None
    ) -> None:
        """Seed the store with the timeline, the posts or both from a previous installation."""
        with self.transaction() as txn:
            if timeline is not None:
                self.set_counts(txn, timeline)
                txn.clear("hour_models")
            if posts is not None:
                txn.replace("posts", prepare_imported_posts(posts))

    def reset(self) -> None:
        """Clear the result and ledger tables so counts restart from zero. Streaming progress is preserved."""
        with self.transaction() as txn:
            for table in (*RESULT_TABLES, *LEDGER_TABLES):
                txn.clear(table)
