"""Base classes for streaming jobs: exactly-once commits to a store, and batching independent of the trigger."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions import clock
from moodwire.operators.idf import BatchSizes
from moodwire.operators.scoring import Classifier
from moodwire.operators.selection import original_posts
from moodwire.sources.store import ChangeSet, TableStore
from moodwire.sources.streams import (
    END_OF_FEED,
    FILE_COLUMN,
    Bookmark,
    Delivery,
    Inbox,
    advance_bookmark,
)

# Added to every micro-batch row: the time, in Unix microseconds, up to which input has been made available to the job.
CLOCK_COLUMN = "_clock"

_POLL_SECONDS = 0.05
_PROGRESS = "_progress"
_MIN_SLOT_SENTINEL = -(1 << 62)

_log = logging.getLogger(__name__)


def stop_when(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Poll until ``is_done`` returns true, then stop the query. If the query fails first, its error is raised."""
    try:
        while query.isActive and not is_done():
            time.sleep(_POLL_SECONDS)
        if not query.isActive:
            query.awaitTermination()
    finally:
        query.stop()


def _now_micros() -> int:
    """Return the current time in Unix microseconds, truncated to milliseconds to match trigger timestamps."""
    return time.time_ns() // 1_000_000 * 1_000


def _trigger_time() -> Column:
    """Return the trigger timestamp. Spark logs it with the micro-batch's offsets, so it is stable across retries."""
    return unix_micros(current_timestamp())


class StoreJob(ABC):
    """A streaming query that reads each micro-batch once and commits it to a store in a single transaction.

    Spark retries a micro-batch if the job failed before checkpointing it. The micro-batch ID is committed with the
    tables, so a duplicate is detected and skipped. The checkpoint is kept inside the store so that Spark's IDs and the
    committed IDs stay in sync.
    """

    tables: ClassVar[dict[str, str]] = {}
    store_class: ClassVar[type[TableStore]] = TableStore
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = self.store_class(spark, root, self._all_tables())
        self._source: str | None = self.store.notes.get("source")
        if "micro_batch" in self.store.notes and not self.store.folder.exists(
            _PROGRESS
        ):
            raise FileNotFoundError(
                f"{root}/{_PROGRESS} is gone, so new input could not be told from old"
            )

    def follow(self, source: str) -> None:
        """Bind the job to a named source. A checkpoint is only valid for the source it was created from."""
        if self._source not in (None, source):
            raise ValueError(f"this store follows '{self._source}', not '{source}'")
        self._source = source

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming plan, where they are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def apply(self, rows: DataFrame, change_set: ChangeSet, inbox: Inbox) -> None:
        """Stage the store changes for one micro-batch of prepared rows."""

    def start(
        self, inbox: Inbox, interval_seconds: float = clock.BATCH_SECONDS
    ) -> StreamingQuery:
        """Start a query that runs indefinitely on a processing-time trigger."""
        trigger = {"processingTime": f"{interval_seconds} seconds"}
        return self._start(inbox, self._timed(inbox, _trigger_time()), trigger)

    def drain(
        self,
        inbox: Inbox,
        until: int | None = None,
        after_commit: Callable[[], None] | None = None,
    ) -> None:
        """Process all input currently available in the inbox, then stop.

        The caller guarantees that the input is complete before ``until`` (Unix microseconds, defaults to now).
        ``after_commit`` runs after each micro-batch, except those skipped as already committed.
        """
        now = _now_micros()
        until = now if until is None else until
        # The guarantee does not cover a micro-batch that an earlier run planned but did not finish.
        stream_df = self._timed(
            inbox, when(_trigger_time() >= now, lit(until).cast("bigint"))
        )
        self._start(
            inbox, stream_df, {"availableNow": True}, after_commit
        ).awaitTermination()
        self.advance(until)

    def run(self, deliveries: Iterable[Delivery]) -> Self:
        """Process each delivery of a replay in order."""
        for delivery in deliveries:
            self.drain(delivery.inbox, delivery.until)
        return self

    def advance(self, clock_time: int) -> None:
        """Advance the clock without input while no query is running. A no-op for jobs that do not buffer rows."""

    def _all_tables(self) -> dict[str, str]:
        return self.tables

    def _timed(self, inbox: Inbox, clock_time: Column) -> DataFrame:
        return self.prepare(inbox.stream())

    def _start(
        self,
        inbox: Inbox,
        stream_df: DataFrame,
        trigger: dict,
        after_commit: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        def commit_micro_batch(rows: DataFrame, micro_batch_id: int) -> None:
            if micro_batch_id <= self.store.notes.get("micro_batch", -1):
                _log.info("micro-batch %d is already stored", micro_batch_id)
                # A stateful plan must still execute, or its state store would miss this micro-batch.
                rows.write.format("noop").mode("append").save()
                return
            try:
                with self.store.transaction() as change_set:
                    self.apply(rows.persist(), change_set, inbox)
                    # A trigger with no changes is safe to retry. Only the first needs a commit, to record the source.
                    if micro_batch_id == 0 or not change_set.is_empty:
                        change_set.notes.update(
                            micro_batch=micro_batch_id, source=self._source
                        )
            finally:
                rows.unpersist()
            _log.info(
                "micro-batch %d stored as version %d",
                micro_batch_id,
                self.store.version,
            )
            if after_commit:
                after_commit()

        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_micro_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.store.folder.location}/{_PROGRESS}"
        )


@dataclass(frozen=True)
class CompletedSlots:
    """The rows of one or more completed slots, with the highest slot number and row count statistics."""

    rows: DataFrame
    last: int
    sizes: BatchSizes

    @classmethod
    def of(cls, rows: DataFrame, slot_column: str) -> CompletedSlots | None:
        """Build an instance by computing slot statistics for ``rows``. Return None if there are no rows."""
        slot_counts_df = rows.groupBy(slot_column).count()
        last_slot, n_rows, max_size = slot_counts_df.agg(
            F.max(slot_column), F.sum("count"), F.max("count")
        ).first()
        return cls(rows, last_slot, BatchSizes(n_rows, max_size)) if n_rows else None


class SlotJob(StoreJob):
    """Processes complete slots (tumbling windows) once each and in order, regardless of micro-batch boundaries.

    A slot is complete when the job's clock is ``grace_slots`` past its end and no file deferred by a byte limit has
    rows for it. The clock is the trigger time or, in a replay, the end of the delivery. It is never derived from the
    data, so neither an idle source nor a bad timestamp delays a result.

    Rows are buffered in ``pending``, or in ``future`` if their slot is far ahead. A late row, whose slot is already
    complete, is reassigned to the earliest open slot and recorded in ``stragglers`` with its landing time.
    """

    slot_column: ClassVar[str]
    slot_seconds: ClassVar[int]
    slots_per_release: ClassVar[int] = 1
    far_ahead_slots: ClassVar[int] = 240
    # Prepared columns that ``apply`` needs in addition to those in the ``pending`` schema.
    intake_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, root: str, grace_slots: int = 0):
        if grace_slots < 0:
            raise ValueError("the grace cannot be negative")
        super().__init__(spark, root)
        self.grace_slots = grace_slots

    @abstractmethod
    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        """Stage the store changes for one or more completed slots."""

    def apply(self, rows: DataFrame, change_set: ChangeSet, inbox: Inbox) -> None:
        row_slot = col(self.slot_column)
        has_landing_times = "landed_at" in rows.columns
        open_slot = lit(self._first_open)
        if has_landing_times:
            open_slot = greatest(
                open_slot,
                clock.period_number("landed_at", self.slot_seconds) - self.grace_slots,
            )
        is_late = row_slot < open_slot
        clock_time, max_slot, n_late = rows.agg(
            F.max(CLOCK_COLUMN), F.max(row_slot), count_if(is_late)
        ).first()

        if n_late:
            late_df = rows.filter(is_late).withColumn(self.slot_column, open_slot)
            change_set.append(
                "stragglers",
                (
                    late_df
                    if has_landing_times
                    else late_df.withColumn("landed_at", F.now())
                ),
            )
        first_unread = (
            self._first_unread_slot(rows, change_set, inbox, clock_time)
            if inbox.is_limited
            else None
        )
        incoming_df = rows.filter(row_slot.isNotNull()).withColumn(
            self.slot_column, greatest(row_slot, open_slot)
        )
        if clock_time is not None and (max_slot or 0) > (
            horizon := self._slot_at(clock_time) + self.far_ahead_slots
        ):
            change_set.append(
                "future", incoming_df.filter(row_slot > horizon), key=self.slot_column
            )
            incoming_df = incoming_df.filter(row_slot <= horizon)
        self._release(
            self._boundary(clock_time, first_unread),
            None if max_slot is None else incoming_df,
            change_set,
        )

    def advance(self, clock_time: int) -> None:
        if (boundary := self._boundary(clock_time)) > self._first_open:
            with self.store.transaction() as change_set:
                self._release(boundary, None, change_set)

    def waiting(self) -> DataFrame:
        """Return the buffered rows whose slots are not yet complete."""
        return self.store.read("pending").unionByName(self._future_before(END_OF_FEED))

    @property
    def _first_open(self) -> int:
        return self.store.notes.get("first_open_slot", _MIN_SLOT_SENTINEL)

    def _all_tables(self) -> dict[str, str]:
        pending_schema = self.tables["pending"]
        late_schema = (
            pending_schema
            if "landed_at" in pending_schema
            else f"{pending_schema}, landed_at timestamp"
        )
        return {**self.tables, "future": pending_schema, "stragglers": late_schema}

    def _timed(self, inbox: Inbox, clock_time: Column) -> DataFrame:
        """Add the clock column, plus one heartbeat row per trigger because Spark skips triggers with no input."""
        columns = [
            *self.store.schemas["pending"].names,
            *self.intake_columns,
            *([FILE_COLUMN] * inbox.is_limited),
        ]
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        rows = self.prepare(inbox.stream()).select(
            *columns, clock_time.alias(CLOCK_COLUMN)
        )
        return rows.unionByName(
            heartbeat_df.select(clock_time.alias(CLOCK_COLUMN)),
            allowMissingColumns=True,
        )

    def _slot_at(self, clock_time: int) -> int:
        return clock_time // (self.slot_seconds * 1_000_000)

    def _boundary(self, clock_time: int | None, first_unread: int | None = None) -> int:
        """Return the first slot that is not yet complete."""
        boundary = (
            self._first_open
            if clock_time is None
            else self._slot_at(clock_time) - self.grace_slots
        )
        boundary = boundary if first_unread is None else min(boundary, first_unread)
        return max(self._first_open, boundary - boundary % self.slots_per_release)

    def _first_unread_slot(
        self,
        rows: DataFrame,
        change_set: ChangeSet,
        inbox: Inbox,
        clock_time: int | None,
    ) -> int | None:
        previous = self.store.notes.get("bookmark")
        bookmark = change_set.notes["bookmark"] = advance_bookmark(
            previous and Bookmark(*previous), rows
        )
        unread_df = inbox.unread(
            bookmark,
            landed_by=max(clock_time or 0, bookmark.modified if bookmark else 0),
        )
        return self.prepare(unread_df).agg(F.min(self.slot_column)).first()[0]

    def _future_before(self, boundary: int) -> DataFrame:
        return self.store.read_between(
            "future", self.slot_column, self._first_open, boundary - 1
        )

    def _release(
        self, boundary: int, incoming_df: DataFrame | None, change_set: ChangeSet
    ) -> None:
        """Process the slots before ``boundary`` and leave the remaining rows pending."""
        slot = col(self.slot_column)
        rows = self.store.read("pending")
        completed_slots = None
        if self.store.has_files("future"):
            rows = rows.unionByName(self._future_before(boundary))
        if incoming_df is not None:
            rows = rows.unionByName(incoming_df.select(*rows.columns))
        if boundary > self._first_open and (
            incoming_df is not None or rows.inputFiles()
        ):
            completed_slots = CompletedSlots.of(
                rows.filter(slot < boundary), self.slot_column
            )

        if completed_slots:
            self.apply_slots(completed_slots, change_set)
            change_set.replace("pending", rows.filter(slot >= boundary))
        elif incoming_df is not None:
            change_set.append("pending", incoming_df)
        if boundary < self._boundary(END_OF_FEED):
            change_set.notes["first_open_slot"] = boundary
        elif completed_slots:
            # The feed may resume, so slots that were completed early must not block the current slot.
            span = self.slots_per_release
            current_boundary = self._boundary(_now_micros())
            change_set.notes["first_open_slot"] = min(
                (completed_slots.last // span + 1) * span, current_boundary
            )
            change_set.clear("pending")
            change_set.clear("future")


class PostJob(SlotJob):
    """Processes a stream's original English posts, using 15-second batches by arrival time as slots."""

    slot_column = "batch_no"
    slot_seconds = clock.BATCH_SECONDS
    tables = {
        "pending": "post_id bigint, received_at timestamp, batch_no bigint, content string"
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        classifier: Classifier,
        grace_slots: int = 0,
    ):
        if classifier is None:
            raise ValueError("a classifier is required")
        super().__init__(spark, root, grace_slots)
        self.classifier = classifier

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return original_posts(stream_df)

    def classify(
        self, slots: CompletedSlots, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        return self.classifier.classify_batches(
            slots.rows, passthrough_cols, slots.sizes
        )
