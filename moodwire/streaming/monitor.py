"""The streaming job that keeps the result store up to date, and its variants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import COUNTS_SCHEMA, count_sentiments, is_polar
from moodwire.functions.text import null_to_empty
from moodwire.operators import counts
from moodwire.operators.changes import CHANGES_SCHEMA, compute_dashboard_changes
from moodwire.operators.idf import BatchSizes
from moodwire.operators.ordering import top_k_per_group
from moodwire.operators.scoring import Classifier, LinearModel, score_batches
from moodwire.operators.selection import is_original
from moodwire.sources.results import (
    STORED_POST_FIELDS,
    ResultStore,
    build_keyed_polar_posts,
)
from moodwire.sources.store import ChangeSet
from moodwire.sources.streams import Inbox
from moodwire.streaming.job import PostJob, CompletedSlots


class SentimentMonitor(PostJob):
    """Classifies each batch, updates the totals and timeline, and stores its non-neutral posts for display.

    A batch without original posts is a no-op. An all-neutral batch is counted and clears the stored posts. A post is
    counted in the hour of its ``received_at``, even if it arrived too late for its own batch. With ``log_changes``, the
    same pass appends incremental updates for subscribed dashboards to ``changes``.
    """

    store_class = ResultStore
    tables = {**PostJob.tables, "changes": CHANGES_SCHEMA}
    # Grouping columns that ``record`` uses in addition to batch and hour.
    counted_by: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        classifier: Classifier,
        grace_slots: int = 0,
        log_changes: bool = False,
    ):
        super().__init__(spark, root, classifier, grace_slots)
        self.log_changes = log_changes

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        self.record(self.classify_for_store(slots), change, slots.last)

    def classify_for_store(
        self, slots: CompletedSlots, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Classify posts, retaining the text through scoring only for those that may be displayed."""
        posts_df = slots.rows.withColumn(
            "shown", when(self._is_shown(slots.last), col("content"))
        )
        classified_df = self.classify(
            replace(slots, rows=posts_df),
            ["post_id", "received_at", "shown", *keep_cols],
        )
        return classified_df.withColumnRenamed("shown", "content")

    def record(
        self, classified_df: DataFrame, change: ChangeSet, last_batch: int
    ) -> DataFrame:
        """Update the tables in a single pass over the classified posts and return their counts.

        Each displayed post forms its own group. All other posts are aggregated to counts before materialization.
        """
        post = when(
            self._is_shown(last_batch) & is_polar(),
            struct(*STORED_POST_FIELDS, "sentiment", "score"),
        )
        grouped = classified_df.groupBy(
            "batch_no",
            clock.epoch_hour("received_at"),
            *self.counted_by,
            post.alias("post"),
        )
        counts_df = runtime.materialize(grouped.agg(*count_sentiments()))
        exploded_posts = inline(array_repeat("post", col("n_total").cast("int")))
        display_df = counts_df.filter(col("post").isNotNull()).select(
            "batch_no", exploded_posts
        )

        change.replace(
            "posts",
            build_keyed_polar_posts(display_df.filter(col("batch_no") == last_batch)),
        )
        self.store.add_counts(change, counts_df)
        if self.log_changes:
            previous_state = self.store.read("totals"), self.store.read("timeline")
            change.append(
                "changes",
                compute_dashboard_changes(counts_df, display_df, *previous_state),
                key="batch_no",
            )
        return counts_df

    def _is_shown(self, last_batch: int) -> Column:
        return lit(self.log_changes) | (col("batch_no") == last_batch)


class RelayMonitor(SentimentMonitor):
    """Monitor for parallel receivers whose deliveries carry an ingestion timestamp, ``landed_at``.

    A delivery that landed after its own batch ended is assigned to the batch in which it landed, regardless of when it
    is read. Every delivery is logged in ``deliveries`` with its label and its ``timing``: 'on_time', 'late' or 'early'.
    """

    tables = {
        **SentimentMonitor.tables,
        "pending": f"{PostJob.tables['pending']}, delivery_id bigint, landed_at timestamp",
        "deliveries": (
            "delivery_id bigint, post_id bigint, timing string, batch_no bigint, epoch_hour bigint, score double, "
            "sentiment string"
        ),
    }

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        classified_df = runtime.materialize(
            self.classify_for_store(slots, ["delivery_id", "landed_at"])
        )
        delay = clock.batch_no("landed_at") - clock.batch_no("received_at")
        timing = when(delay > 0, "late").when(delay < 0, "early").otherwise("on_time")
        change.append(
            "deliveries",
            classified_df.select(
                "*", timing.alias("timing"), clock.epoch_hour("received_at")
            ),
        )
        change.notes["last_batch_no"] = slots.last
        self.record(classified_df, change, slots.last)

    def status(self) -> DataFrame:
        """Return a one-row store summary: totals, latest batch, and counts of hours, stored posts and pending rows."""

        def count_rows(df: DataFrame, name: str) -> Column:
            return df.agg(count("*")).scalar().alias(name)

        return counts.totals(self.store.read("totals")).select(
            "*",
            count_rows(self.store.read("timeline"), "n_hours"),
            lit(self.store.notes.get("last_batch_no"))
            .cast("bigint")
            .alias("last_batch_no"),
            count_rows(self.store.read("posts"), "n_stored_posts"),
            count_rows(self.waiting(), "n_waiting"),
        )


class WallClockMonitor(SentimentMonitor):
    """Monitor for feeds without a reliable arrival time: each trigger is one batch, counted by processing time.

    Spark logs a micro-batch's timestamp with its offsets, so a replayed micro-batch is counted in the same hour. A
    source rate limit determines which posts share a batch, and therefore their IDF.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df.withColumn("received_at", current_timestamp()))

    def apply(self, batch_df: DataFrame, change: ChangeSet, inbox: Inbox) -> None:
        posts_df = batch_df.filter(col("batch_no").isNotNull())
        n_posts, batch_no = posts_df.agg(count("*"), F.max("batch_no")).first()
        if n_posts:
            self.apply_slots(
                CompletedSlots(posts_df, batch_no, BatchSizes(n_posts, n_posts)), change
            )
            change.notes["n_classified"] = self.n_classified + n_posts

    def advance(self, timestamp: int) -> None:
        """Do nothing, as this job never buffers posts."""

    @property
    def n_classified(self) -> int:
        """The number of posts included in the stored counts, across all runs of this job."""
        return self.store.notes.get("n_classified", 0)


class DeduplicatingMonitor(SentimentMonitor):
    """Deduplicates by post id, counting only the earliest delivery no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep an arbitrary delivery within a micro-batch, so seen ids are tracked in a table.
    Duplicates are detected when their batch completes, so the order in which files are read does not matter.
    """

    tables = {**SentimentMonitor.tables, "seen": "post_id bigint"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep filtered-out deliveries with null content, so later deliveries of the same id still count as duplicates.
        content = when(is_original(), null_to_empty("text"))
        return stream_df.withColumns(
            {"batch_no": clock.batch_no("received_at"), "content": content}
        )

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        unseen_df = self.store.without_known(slots.rows, "seen", "post_id")
        deduplicated_df = runtime.materialize(
            top_k_per_group(unseen_df, ["post_id"], ["received_at"], 1)
        )
        change.append("seen", deduplicated_df, key="post_id")
        if filtered_slots := CompletedSlots.of(
            deduplicated_df.filter(col("content").isNotNull()), self.slot_column
        ):
            super().apply_slots(filtered_slots, change)


@dataclass(frozen=True)
class ModelChange:
    """A validated model that labels every post received at or after ``starts_at``."""

    model: LinearModel
    starts_at: datetime


class ModelSwapMonitor(SentimentMonitor):
    """Switches models at a cutover time and maintains hourly counts per model in ``model_hours``.

    Restart it on the same store with a ``ModelChange``: progress and counts are preserved, and nothing is rescored.
    """

    tables = {
        **SentimentMonitor.tables,
        "model_hours": f"epoch_hour bigint, model_name string, {COUNTS_SCHEMA}",
    }
    counted_by = ("model_name",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        classifier: Classifier,
        successor: ModelChange | None = None,
        grace_slots: int = 0,
        log_changes: bool = False,
    ):
        super().__init__(spark, root, classifier, grace_slots, log_changes)
        self.successor = successor

    def classify(
        self, slots: CompletedSlots, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        old_model = self.classifier.model
        if self.successor is None:
            return (
                super()
                .classify(slots, keep_cols)
                .withColumn("model_name", lit(old_model.name))
            )
        scored_df = score_batches(
            slots.rows,
            {"old_score": old_model, "new_score": self.successor.model},
            keep_cols,
            slots.sizes,
        )
        use_new_model = col("received_at") >= self.successor.starts_at
        score = when(use_new_model, col("new_score")).otherwise(col("old_score"))
        name = when(use_new_model, self.successor.model.name).otherwise(old_model.name)
        return scored_df.withColumns(
            {
                "score": score,
                "sentiment": self.classifier.band.label(score),
                "model_name": name,
            }
        )

    def record(
        self, classified_df: DataFrame, change: ChangeSet, last_batch: int
    ) -> DataFrame:
        counts_df = super().record(classified_df, change, last_batch)
        stored_df = self.store.read("model_hours")
        change.replace(
            "model_hours",
            counts.add_counts(stored_df, counts_df, key=["epoch_hour", "model_name"]),
        )
        return counts_df
