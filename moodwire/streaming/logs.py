"""Streaming jobs that write append-only logs, with one immutable row per post or per batch."""

from __future__ import annotations

from pyspark.sql.functions import col

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import COUNT_COLUMNS, COUNTS_SCHEMA, count_sentiments
from moodwire.operators import counts
from moodwire.operators.changes import compute_timeline_changes
from moodwire.operators.ordering import with_running_sums
from moodwire.sources.results import (
    POSTS_SCHEMA,
    STORED_POST_FIELDS,
    TIMELINE_SCHEMA,
    build_keyed_polar_posts,
)
from moodwire.sources.store import ChangeSet
from moodwire.streaming.job import PostJob, CompletedSlots

SCORES_SCHEMA = "post_id bigint, batch_no bigint, score double, sentiment string"

_CUMULATIVE_COLUMNS = {f"all_{name.removeprefix('n_')}": name for name in COUNT_COLUMNS}


class ScoreLog(PostJob):
    """Appends the score and label of every original post to ``scores``."""

    tables = {**PostJob.tables, "scores": SCORES_SCHEMA}

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        change_set.append("scores", self.classify(slots, ["post_id"]))


class PolarPostLog(PostJob):
    """Appends every positive or negative post to ``archive``, with its text and a unique key."""

    tables = {**PostJob.tables, "archive": POSTS_SCHEMA}

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        change_set.append(
            "archive", build_keyed_polar_posts(self.classify(slots, STORED_POST_FIELDS))
        )


class RunningTotals(PostJob):
    """Appends each batch's counts and running totals to ``batches``, and stores the latest totals in ``totals``."""

    tables = {
        **PostJob.tables,
        "batches": ", ".join(
            [
                "batch_no bigint",
                COUNTS_SCHEMA,
                *(f"{name} bigint" for name in _CUMULATIVE_COLUMNS),
            ]
        ),
        "totals": COUNTS_SCHEMA,
    }

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        batch_counts_df = runtime.materialize(
            counts.count_by_batch(self.classify(slots))
        )
        totals_df = self.store.read("totals")
        prior_totals = totals_df.first() or dict.fromkeys(COUNT_COLUMNS, 0)
        running_df = with_running_sums(
            batch_counts_df, "batch_no", clock.day_of_batch(), _CUMULATIVE_COLUMNS
        )
        total_cols = {
            name: col(name) + prior_totals[count_col]
            for name, count_col in _CUMULATIVE_COLUMNS.items()
        }
        change_set.append("batches", running_df.withColumns(total_cols))
        change_set.replace(
            "totals", counts.add_counts(totals_df, batch_counts_df, key=[])
        )


class TimelineChanges(PostJob):
    """Appends each batch's ``timeline`` updates to ``changes``, so that a dashboard can add or redraw a single bar."""

    tables = {
        **PostJob.tables,
        "timeline": TIMELINE_SCHEMA,
        "changes": (
            "batch_no bigint, epoch_hour bigint, hour_label string, change_kind string, n_positive bigint, "
            "n_negative bigint"
        ),
    }

    def apply_slots(self, slots: CompletedSlots, change_set: ChangeSet) -> None:
        by_batch_hour = self.classify(slots, ["received_at"]).groupBy(
            "batch_no", clock.epoch_hour("received_at")
        )
        counts_df = runtime.materialize(by_batch_hour.agg(*count_sentiments()))
        timeline_df = self.store.read("timeline")
        changes_df = compute_timeline_changes(counts_df, timeline_df).select(
            "*", clock.hour_label(col("epoch_hour"))
        )
        change_set.append("changes", changes_df, key="batch_no")
        change_set.replace("timeline", counts.add_counts(timeline_df, counts_df))
