"""Streaming jobs that consume raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from moodwire import runtime
from moodwire.functions import clock
from moodwire.operators.selection import is_original
from moodwire.sources import feed
from moodwire.sources.results import (
    POSTS_SCHEMA,
    STORED_POST_FIELDS,
    build_keyed_polar_posts,
)
from moodwire.sources.store import ChangeSet
from moodwire.sources.streams import Inbox
from moodwire.streaming.job import CompletedSlots, StoreJob
from moodwire.streaming.monitor import SentimentMonitor

_LINE_SCHEMA = "line_id bigint, received_at timestamp"
_QUARANTINE_SCHEMA = f"{_LINE_SCHEMA}, payload string"


def _parse(lines_df: DataFrame) -> DataFrame:
    """Parse feed lines, retaining the raw payload only for malformed ones."""
    parsed_df = feed.parse_feed(lines_df)
    return parsed_df.withColumn(
        "payload", when(col("kind") == feed.MALFORMED, col("payload"))
    )


def _filter_by_kind(parsed_df: DataFrame, *kinds: str) -> DataFrame:
    return parsed_df.filter(col("kind").isin(*kinds))


class FeedIngest(StoreJob):
    """Routes each line to one of three tables: typed ``posts``, ``quarantine``, or ``skipped`` (notices and blanks)."""

    tables = {
        "posts": f"{_LINE_SCHEMA}, {feed.POST_FIELDS_SCHEMA}",
        "quarantine": _QUARANTINE_SCHEMA,
        "skipped": f"{_LINE_SCHEMA}, kind string",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _parse(stream_df)

    def apply(self, rows: DataFrame, change_set: ChangeSet, inbox: Inbox) -> None:
        change_set.append("posts", _filter_by_kind(rows, feed.POST))
        change_set.append("quarantine", _filter_by_kind(rows, feed.MALFORMED))
        change_set.append("skipped", _filter_by_kind(rows, feed.BLANK, feed.OTHER))

    def all_lines(self) -> DataFrame:
        """Return every stored line with its ``kind``. Post fields are null for lines that are not posts."""
        posts_df = self.store.read("posts").withColumn("kind", lit(feed.POST))
        malformed_df = (
            self.store.read("quarantine")
            .withColumn("kind", lit(feed.MALFORMED))
            .drop("payload")
        )
        return posts_df.unionByName(
            self.store.read("skipped").unionByName(malformed_df),
            allowMissingColumns=True,
        )


class FeedMonitor(SentimentMonitor):
    """Monitors sentiment on the raw feed, writing polar posts to ``archive`` and malformed lines to ``quarantine``."""

    tables = {
        **SentimentMonitor.tables,
        "pending": f"{SentimentMonitor.tables['pending']}, line_id bigint",
        "archive": f"line_id bigint, {POSTS_SCHEMA}",
        "quarantine": _QUARANTINE_SCHEMA,
    }
    intake_columns = ("kind", "payload")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Assign a batch number to original posts only. A filter here would make Catalyst parse every line twice."""
        is_original_post = (col("kind") == feed.POST) & is_original()
        post_cols = {"batch_no": clock.batch_no("received_at"), "content": col("text")}
        return _parse(stream_df).withColumns(
            {name: when(is_original_post, expr) for name, expr in post_cols.items()}
        )

    def apply(self, rows: DataFrame, change_set: ChangeSet, inbox: Inbox) -> None:
        super().apply(rows, change_set, inbox)
        change_set.append("quarantine", _filter_by_kind(rows, feed.MALFORMED))

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        classified_df = runtime.materialize(
            self.classify(slots, ["line_id", *STORED_POST_FIELDS])
        )
        change_set.append("archive", build_keyed_polar_posts(classified_df))
        self.record(classified_df, change_set, slots.last)
