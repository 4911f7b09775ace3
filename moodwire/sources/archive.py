"""A durable archive of all positive and negative posts, with idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moodwire.sources.results import POSTS_SCHEMA, build_keyed_polar_posts
from moodwire.sources.store import TableStore

_WRITE_SCHEMA = "batch_no bigint, write_no bigint"


class PostArchive:
    """Append-only storage. Rewriting a batch tombstones its previous version without modifying existing data files.

    Partitioning by batch would achieve the same, but would create 5,760 small directories a day.
    """

    def __init__(self, spark: SparkSession, root: str):
        schemas = {
            "posts": f"{POSTS_SCHEMA}, write_no bigint",
            "written": _WRITE_SCHEMA,
            "withdrawn": _WRITE_SCHEMA,
        }
        self._store = TableStore(spark, root, schemas)

    def write(self, classified_df: DataFrame) -> None:
        """Write the polar posts of complete classified batches, superseding any previous writes of those batches.

        ``classified_df`` is read more than once, so it should be materialized.
        """
        store = self._store
        classified_df = classified_df.withColumn("write_no", lit(store.version + 1))
        batches_df = classified_df.select("batch_no", "write_no").distinct()
        with store.transaction() as txn:
            txn.append("posts", build_keyed_polar_posts(classified_df))
            txn.append("written", batches_df)
            if store.has_files("written"):
                txn.append(
                    "withdrawn",
                    store.read("written").join(batches_df, "batch_no", "left_semi"),
                )

    def newest_batch(self) -> int | None:
        """Return the highest batch number written so far, for resuming an interrupted backfill."""
        return self._store.read("written").agg(F.max("batch_no")).first()[0]

    def read(self) -> DataFrame:
        tombstones_df = self._store.read("withdrawn")
        return (
            self._store.read("posts")
            .join(tombstones_df, ["batch_no", "write_no"], "left_anti")
            .drop("write_no")
        )
