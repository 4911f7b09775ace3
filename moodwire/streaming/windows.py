"""Streaming aggregations over time windows other than the arrival hour, and alerts based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    max_by,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    count_sentiments,
    sum_counts,
)
from moodwire.operators import counts
from moodwire.operators.ordering import with_running_sums
from moodwire.sources.results import TIMELINE_SCHEMA
from moodwire.sources.store import ChangeSet
from moodwire.sources.streams import Inbox
from moodwire.streaming.job import PostJob, CompletedSlots, StoreJob


class EventTimeCounts(PostJob):
    """Maintains the ``timeline`` by event time and routes posts that exceed the allowed delay to ``late_posts``.

    Lateness is based on each post's own delay rather than a watermark, so it does not depend on other posts.
    """

    allowed_delay_seconds = clock.HOUR_SECONDS
    tables = {
        "pending": f"{PostJob.tables['pending']}, created_at timestamp",
        "timeline": f"{TIMELINE_SCHEMA}, n_late bigint",
        "late_posts": "post_id bigint, received_at timestamp, created_at timestamp, score double, sentiment string",
    }

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        classified_df = runtime.materialize(
            self.classify(slots, ["post_id", "received_at", "created_at"])
        )
        event_time = coalesce("created_at", "received_at")
        is_late = (
            unix_micros("received_at") - unix_micros(event_time)
            > self.allowed_delay_seconds * 1_000_000
        )
        hourly_df = (
            classified_df.withColumn("counted", when(~is_late, col("sentiment")))
            .groupBy(clock.epoch_hour(event_time))
            .agg(*count_sentiments("counted"), count_if(is_late).alias("n_late"))
        )
        change.replace(
            "timeline", counts.add_counts(self.store.read("timeline"), hourly_df)
        )
        change.append("late_posts", classified_df.filter(is_late))


class SlidingSentiment(PostJob):
    """Maintains counts and score sums for sliding ``windows``. Batches are pre-aggregated before window expansion."""

    length = "1 hour"
    slide = "15 minutes"
    tables = {
        **PostJob.tables,
        "windows": f"window_start bigint, {COUNTS_SCHEMA}, score_sum double",
    }

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        window = F.window(
            timestamp_seconds(col("batch_no") * clock.BATCH_SECONDS),
            self.length,
            self.slide,
        )
        increments_df = (
            self.classify(slots, ["received_at"])
            .groupBy(clock.batch_no("received_at"))
            .agg(*count_sentiments(), F.sum("score").alias("score_sum"))
            .withColumn("window", window)
            .withColumn("window_start", unix_seconds("window.start"))
        )
        change.replace(
            "windows",
            counts.add_counts(
                self.store.read("windows"), increments_df, key=["window_start"]
            ),
        )

    def mood(self) -> DataFrame:
        """Return the counts, mean score and net sentiment of every window, including open ones."""
        mean_score = col("score_sum") / col("n_total")
        net = (col("n_positive") - col("n_negative")) / col("n_total")
        windows_df = self.store.read("windows")
        return windows_df.select(
            "window_start",
            *COUNT_COLUMNS,
            mean_score.alias("mean_score"),
            net.alias("net_sentiment"),
        )


class NegativeEpisodes(PostJob):
    """Maintains one row in ``alerts`` per run of consecutive negative five-minute periods, extended as the run grows.

    A period is evaluated only once it is complete, so an alert is never retracted.
    """

    slots_per_release = 20
    min_negative_posts = 5
    min_negative_per_positive = 2
    tables = {
        **PostJob.tables,
        "alerts": f"start_unix bigint, end_unix bigint, {COUNTS_SCHEMA}",
    }

    def apply_slots(self, slots: CompletedSlots, change: ChangeSet) -> None:
        runs_df = self._runs(
            runtime.materialize(self._gloomy_periods(self.classify(slots)))
        )
        alerts_df = self.store.read("alerts")
        alert_ends_df = alerts_df.select(
            col("end_unix").alias("start_unix"),
            col("start_unix").alias("earlier_start"),
        )
        updates_df = runs_df.join(alert_ends_df, "start_unix", "left").select(
            coalesce("earlier_start", "start_unix").alias("start_unix"),
            "end_unix",
            *COUNT_COLUMNS,
        )
        grouped_alerts = alerts_df.unionByName(updates_df).groupBy("start_unix")
        change.replace(
            "alerts",
            grouped_alerts.agg(F.max("end_unix").alias("end_unix"), *sum_counts()),
        )

    def _gloomy_periods(self, classified_df: DataFrame) -> DataFrame:
        period = floor(col("batch_no") / self.slots_per_release).alias("period")
        threshold = greatest(
            lit(self.min_negative_posts),
            col("n_positive") * self.min_negative_per_positive,
        )
        counts_df = classified_df.groupBy(period).agg(*count_sentiments())
        return counts_df.filter(col("n_negative") >= threshold)

    def _runs(self, periods_df: DataFrame) -> DataFrame:
        """Merge consecutive periods into runs (gaps and islands): ``period - rank`` is constant within a run."""
        period = col("period")
        seconds = self.slots_per_release * clock.BATCH_SECONDS
        day = floor(period * seconds / clock.DAY_SECONDS)
        ranked_df = with_running_sums(
            periods_df.withColumn("one", lit(1)), "period", day, {"rank": "one"}
        )
        bounds = (F.min(period) * seconds).alias("start_unix"), (
            (F.max(period) + 1) * seconds
        ).alias("end_unix")
        return ranked_df.groupBy(period - col("rank")).agg(*bounds, *sum_counts())


class HourlyCounter(StoreJob):
    """Maintains a ``timeline`` from an already classified stream using Spark's stateful window aggregation.

    The state is one row per hour, so no watermark is needed and late posts are always counted.
    """

    output_mode = "update"
    tables = {"timeline": TIMELINE_SCHEMA}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = stream_df.groupBy(F.window("received_at", "1 hour")).agg(
            *count_sentiments()
        )
        return hourly_df.select(clock.epoch_hour("window.start"), *COUNT_COLUMNS)

    def apply(self, batch_df: DataFrame, change: ChangeSet, inbox: Inbox) -> None:
        versions_df = self.store.read("timeline").withColumn("is_new", lit(False))
        versions_df = versions_df.unionByName(batch_df.withColumn("is_new", lit(True)))
        latest_counts = [max_by(name, "is_new").alias(name) for name in COUNT_COLUMNS]
        change.replace(
            "timeline", versions_df.groupBy("epoch_hour").agg(*latest_counts)
        )
