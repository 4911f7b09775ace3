"""The streaming jobs, each run to the end of a replayed table. A plan returns what its job has stored by then."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import islice
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from moodwire import runtime
from moodwire.functions import clock
from moodwire.functions.sentiment import COUNT_COLUMNS, DEFAULT_BAND
from moodwire.jobs import recovery, trainer
from moodwire.operators import counts, dashboard, svm
from moodwire.operators.scoring import Classifier
from moodwire.operators.selection import TRAIN, in_subset
from moodwire.plans.inputs import CANDIDATE, LIVE, Inputs
from moodwire.sources import models, streams, tables
from moodwire.streaming import learning, logs, monitor, windows
from moodwire.streaming.feed import FeedMonitor
from moodwire.streaming.job import PostJob, stop_when
from moodwire.streaming.monitor import SentimentMonitor

MODEL_CHANGE_AT = datetime(2025, 3, 11, 18, 30, tzinfo=UTC)
INTAKE_BYTES_PER_TRIGGER = 256 << 20

Job = TypeVar("Job", bound=PostJob)


def _run_job(
    job: type[Job], spark: SparkSession, data_dir: str, *extra_columns: str
) -> Job:
    inputs = Inputs(spark, data_dir)
    return job(spark, inputs.scratch("store"), Classifier(inputs.model())).run(
        inputs.replayed_posts(*extra_columns)
    )


def _run_monitor(
    spark: SparkSession, data_dir: str, log_changes: bool = False
) -> SentimentMonitor:
    inputs = Inputs(spark, data_dir)
    classifier = Classifier(inputs.validated_model(), DEFAULT_BAND)
    job = SentimentMonitor(
        spark, inputs.scratch("store"), classifier, log_changes=log_changes
    )
    return job.run(inputs.replayed_posts())


def stream_sentiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole live job, from an empty store; its final timeline."""
    return _run_monitor(spark, data_dir).store.read("timeline")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four dashboard panels, read from the tables that the live job leaves."""
    store = _run_monitor(spark, data_dir).store
    return dashboard.build_panels(
        store.read("posts"), store.read("totals"), store.read("timeline")
    )


def stream_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes to posts, totals and timeline that the live job publishes for a subscribed dashboard."""
    return _run_monitor(spark, data_dir, log_changes=True).store.read("changes")


def _create_relay_monitor(inputs: Inputs) -> monitor.RelayMonitor:
    return monitor.RelayMonitor(
        inputs.spark, inputs.scratch("store"), Classifier(inputs.validated_model())
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job on parallel, unevenly delayed receivers: the batch, hour and label of every kept delivery."""
    inputs = Inputs(spark, data_dir)
    job = _create_relay_monitor(inputs).run(
        streams.replay(inputs.table("relayed_posts"), "landed_at")
    )
    return job.store.read("deliveries")


def stream_timely_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of the store at the midnight that ends each day of deliveries, while the live job is still running."""
    inputs = Inputs(spark, data_dir)
    job = _create_relay_monitor(inputs)
    relayed = inputs.table("relayed_posts")
    midnights = streams.compute_day_boundaries(relayed, "landed_at")
    closes = []
    for delivery in islice(
        streams.replay(relayed, "landed_at", midnights), len(midnights)
    ):
        day = datetime.fromtimestamp(delivery.until // 1_000_000 - 1, UTC).date()
        closes.append((day.isoformat(), *job.run([delivery]).status().first()))
    return runtime.create_small_dataframe(
        spark, closes, f"utc_day string, {job.status().schema.toNullable().toDDL()}"
    )


def store_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over the newest backup whose totals disagree with its hours, and count on; the store before and after."""
    inputs = Inputs(spark, data_dir)
    job = SentimentMonitor(
        spark, inputs.scratch("store"), Classifier(inputs.validated_model())
    )
    backup = recovery.find_latest_inconsistent_backup(inputs.table("store_exports"))
    export_id = (
        lit(backup.agg(F.max("export_id")).first()[0]).cast("bigint").alias("export_id")
    )

    def stored_counts(phase: str) -> DataFrame:
        hours = job.store.read("timeline").select(
            col("epoch_hour").cast("string").alias("period"), *COUNT_COLUMNS
        )
        periods = hours.unionByName(
            counts.totals(job.store.read("totals")).withColumn("period", lit("all"))
        )
        return runtime.materialize(
            periods.select(
                lit(phase).alias("phase"), "period", export_id, *COUNT_COLUMNS
            )
        )

    recovery.take_over(job.store, backup)
    restored = stored_counts("restored")
    job.run(inputs.replayed_posts())
    return restored.union(stored_counts("resumed"))


def stream_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polar posts of the latest batch that had any original post."""
    posts = _run_job(SentimentMonitor, spark, data_dir).store.read("posts")
    return posts.select("post_id", "batch_no", "content", "sentiment", "score")


def latest_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left in the stored posts after every batch has replaced them: at most one batch."""
    posts = _run_job(SentimentMonitor, spark, data_dir).store.read("posts")
    return posts.agg(
        count_distinct("batch_no").alias("n_batches"),
        F.max("batch_no").alias("batch_no"),
        count("*").alias("n_posts"),
    )


class _PlannedStop(Exception):
    pass


def _inject_failure_before_commit(
    job: SentimentMonitor, delivery: streams.Delivery
) -> None:
    """Stop at the worst moment: the store has a micro-batch, Spark does not know it, and will offer it again."""

    def stop() -> None:
        raise _PlannedStop

    try:
        job.drain(delivery.inbox, delivery.until, after_commit=stop)
    except StreamingQueryException as error:
        if _PlannedStop.__name__ not in str(error):
            raise


def stream_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the live job on a store that already holds counts; nothing is lost or counted twice."""
    inputs = Inputs(spark, data_dir)
    root = inputs.scratch("store")
    classifier = Classifier(inputs.validated_model())
    deliveries = inputs.replayed_posts()

    first_run = SentimentMonitor(spark, root, classifier)
    first_delivery = next(deliveries)
    first_run.store.seed(inputs.table("stored_hours"))
    _inject_failure_before_commit(first_run, first_delivery)

    remaining = [first_delivery] if first_delivery.is_last else deliveries
    return (
        SentimentMonitor(spark, root, classifier).run(remaining).store.read("timeline")
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time totals after every delivery was handled by a new monitor that knew only the store's folder."""
    inputs = Inputs(spark, data_dir)
    root = inputs.scratch("store")
    classifier = Classifier(inputs.model())
    for delivery in inputs.replayed_posts():
        job = SentimentMonitor(spark, root, classifier).run([delivery])
    return job.store.read("totals")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the live job with the candidate in mid-stream; the hourly counts under each model."""
    inputs = Inputs(spark, data_dir)
    root = inputs.scratch("store")
    classifier = Classifier(inputs.validated_model(LIVE))
    deliveries = inputs.replayed_posts(
        cuts=[int(MODEL_CHANGE_AT.timestamp()) * 1_000_000]
    )
    monitor.ModelSwapMonitor(spark, root, classifier).run([next(deliveries)])
    successor = monitor.ModelChange(inputs.validated_model(CANDIDATE), MODEL_CHANGE_AT)
    return (
        monitor.ModelSwapMonitor(spark, root, classifier, successor)
        .run(deliveries)
        .store.read("model_hours")
    )


def stream_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline when a post that is delivered again counts only once."""
    return _run_job(monitor.DeduplicatingMonitor, spark, data_dir).store.read(
        "timeline"
    )


def stream_wall_clock_monitor(
    spark: SparkSession,
    data_dir: str,
    max_bytes_per_trigger: int = INTAKE_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Run the endless job on its 15-second trigger until it has caught up; its timeline, by the hour on the clock."""
    inputs = Inputs(spark, data_dir)
    job = monitor.WallClockMonitor(
        spark, inputs.scratch("store"), Classifier(inputs.validated_model())
    )
    backlog = inputs.original_posts().count()
    query = job.start(
        tables.table_inbox(spark, data_dir, "posts", max_bytes_per_trigger)
    )
    stop_when(query, lambda: job.n_classified >= backlog)
    return job.store.read("timeline")


def feed_sentiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job from raw feed lines; every polar post that it stored."""
    inputs = Inputs(spark, data_dir)
    job = FeedMonitor(
        spark, inputs.scratch("store"), Classifier(inputs.validated_model())
    )
    job.run(streams.replay(inputs.table("feed_lines"), "received_at"))
    return job.store.read("archive").select(
        "line_id", "post_id", "batch_no", "content", "score", "sentiment"
    )


def retrain_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release routine: retrain, report, save, and run the live job with the saved copy; its timeline."""
    inputs = Inputs(spark, data_dir)
    settings = trainer.TrainerSettings(
        svm.DEFAULT_ITERATIONS, inputs.scratch("models"), "release"
    )
    trainer.train_and_evaluate(inputs.examples(), inputs.featurizer, settings)
    classifier = Classifier(models.load_model(spark, settings.model_path))
    job = SentimentMonitor(spark, inputs.scratch("store"), classifier)
    return job.run(inputs.replayed_posts()).store.read("timeline")


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score and label of every original post, as logged by the stream."""
    return _run_job(logs.ScoreLog, spark, data_dir).store.read("scores")


def classified_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polar post that the stream stored, equal texts included."""
    archive = _run_job(logs.PolarPostLog, spark, data_dir).store.read("archive")
    return archive.select("post_id", "batch_no", "content", "sentiment", "score")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's counts and the all-time totals after it."""
    return _run_job(logs.RunningTotals, spark, data_dir).store.read("batches")


def stream_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch in which something arrived, whether the stream skipped it because nothing was left of it."""
    arrived = tables.read_table(spark, data_dir, "posts").groupBy(
        clock.batch_no("received_at")
    )
    counted = stream_running_totals(spark, data_dir)
    batches = arrived.agg(count("*").alias("n_received")).join(
        counted, "batch_no", "left"
    )
    return batches.select(
        "batch_no", "n_received", col("n_total").isNull().alias("is_skipped")
    )


def stream_timeline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of changes to the timeline that a subscribed dashboard would receive."""
    return _run_job(logs.TimelineChanges, spark, data_dir).store.read("changes")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline, counted by a windowed aggregation from a stream of posts that are already classified."""
    inputs = Inputs(spark, data_dir)
    path = f"{inputs.scratch('classified')}/posts"
    inputs.classified_posts("received_at").select(
        "received_at", "sentiment"
    ).write.parquet(path)
    deliveries = streams.replay(spark.read.parquet(path), "received_at")
    return (
        windows.HourlyCounter(spark, inputs.scratch("store"))
        .run(deliveries)
        .store.read("timeline")
    )


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline by when posts were written, with those that came over an hour late counted apart."""
    return _run_job(windows.EventTimeCounts, spark, data_dir, "created_at").store.read(
        "timeline"
    )


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mood of the last hour, every fifteen minutes."""
    return _run_job(windows.SlidingSentiment, spark, data_dir).mood()


def stream_negative_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per unbroken period in which negative posts clearly outnumbered positive ones."""
    return _run_job(windows.NegativeEpisodes, spark, data_dir).store.read("alerts")


def stream_running_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every original post, scored with the document frequencies of the stream so far."""
    return _run_job(learning.RunningIdfScorer, spark, data_dir).store.read("scores")


def stream_online_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the training posts day by day, testing on each day first, and save the final model."""
    inputs = Inputs(spark, data_dir)
    labelled = (
        inputs.table("corpus")
        .filter(in_subset(TRAIN))
        .select("posted_at", "sentiment", "content")
    )
    job = learning.OnlineSvm(spark, inputs.scratch("store"), inputs.featurizer)
    job.run(streams.replay(labelled, "posted_at"))
    models.save_model(job.model("online"), inputs.scratch("models"))
    days = job.store.read("days")
    return days.select(
        clock.utc_day(col("epoch_day")),
        "step",
        "n_examples",
        "n_correct",
        "weight_norm",
    )
