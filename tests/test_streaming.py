"""Streaming results do not depend on micro-batch boundaries, stops or restarts."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from moodwire import runtime
from moodwire.operators.features import Featurizer
from moodwire.sources import streams
from moodwire.sources.tables import SCHEMAS
from moodwire.streaming import learning, logs, monitor, windows
from moodwire.streaming.feed import FeedIngest, FeedMonitor
from moodwire.streaming.job import stop_when
from moodwire.streaming.monitor import SentimentMonitor
from tests import examples
from tests.comparison import assert_same_rows
from tests.examples import FIRST_BATCH, FIRST_HOUR, POSTS_SCHEMA, at, micros, post

TEXTS = [
    "awful pier",
    "grim",
    "lovely ferry",
    "awful",
    "grim grim fog",
    None,
    "awful grim",
    "grim tide",
]

# Four mostly negative batches in consecutive five-minute windows, the last in a new hour. Two repeat earlier IDs.
NEGATIVE_POSTS = [
    post(10 * (batch % 3) + n + 100 * (n % 2) * batch, 2700 + 300 * batch + n, text)
    for batch in range(4)
    for n, text in enumerate(TEXTS)
]
# Both boundaries fall inside the second batch, so one micro-batch completes no batch.
DELIVERY_BOUNDARIES = [micros(3002), micros(3005)]


class Crash(Exception):
    pass


def crash(*_):
    raise Crash


def run_with_restarts(job_factory, deliveries):
    """Process each delivery with a new job. The first crashes after committing, so its micro-batch is replayed."""
    for index, delivery in enumerate(deliveries):
        job = job_factory()
        if index == 0:
            with pytest.raises(StreamingQueryException, match="Crash"):
                job.drain(delivery.inbox, delivery.until, after_commit=crash)
        else:
            job.run([delivery])
    return job


def swapping_monitor(spark, root, classifier):
    positive_model = replace(
        classifier.model,
        name="new",
        weights=classifier.model.weights.withColumn("weight", lit(1.0)),
    )
    return monitor.ModelSwapMonitor(
        spark, root, classifier, monitor.ModelChange(positive_model, at(3003))
    )


@pytest.mark.parametrize(
    ("job_class", "tables"),
    [
        (monitor.DeduplicatingMonitor, ["timeline", "totals", "seen"]),
        (
            partial(SentimentMonitor, log_changes=True),
            ["changes", "timeline", "totals", "posts"],
        ),
        (swapping_monitor, ["model_hours", "timeline"]),
        (logs.PolarPostLog, ["archive"]),
        (windows.SlidingSentiment, ["windows"]),
        (logs.RunningTotals, ["batches", "totals"]),
        (logs.TimelineChanges, ["changes", "timeline"]),
        (windows.NegativeEpisodes, ["alerts"]),
        (learning.RunningIdfScorer, ["scores", "frequencies"]),
    ],
)
def test_restarted_run_matches_uninterrupted_run(
    spark, frame, classifier, tmp_path, job_class, tables
):
    posts = frame(NEGATIVE_POSTS, POSTS_SCHEMA)
    baseline = job_class(spark, str(tmp_path / "whole"), classifier).run(
        streams.replay(posts, "received_at", [])
    )
    restarted = run_with_restarts(
        lambda: job_class(spark, str(tmp_path / "pieced"), classifier),
        streams.replay(posts, "received_at", DELIVERY_BOUNDARIES),
    )
    for table in tables:
        assert not baseline.store.read(table).isEmpty()
        assert_same_rows(
            restarted.store.read(table).drop("post_key"),
            baseline.store.read(table).drop("post_key"),
        )


def test_window_state_is_rebuilt_when_committed_micro_batch_is_replayed(
    spark, frame, tmp_path
):
    labels = frame(
        [(at(n), "Positive") for n in (0, 1, 2, 3600)],
        "received_at timestamp, sentiment string",
    )
    deliveries = streams.replay(labels, "received_at", [micros(2)])
    job = run_with_restarts(
        lambda: windows.HourlyCounter(spark, str(tmp_path)), deliveries
    )
    assert_same_rows(
        job.store.read("timeline"),
        [(FIRST_HOUR, 3, 3, 0, 0), (FIRST_HOUR + 1, 1, 1, 0, 0)],
    )


def test_monitor_recovers_from_crash_before_and_after_commit(
    spark, frame, classifier, tmp_path, monkeypatch
):
    deliveries = streams.replay(
        frame(NEGATIVE_POSTS, POSTS_SCHEMA), "received_at", DELIVERY_BOUNDARIES[:1]
    )
    first_delivery = next(deliveries)

    def create_job():
        return SentimentMonitor(spark, str(tmp_path), classifier)

    failing_job = create_job()
    monkeypatch.setattr(failing_job.store.folder, "create_text", crash)
    with pytest.raises(StreamingQueryException, match="Crash"):
        failing_job.run([first_delivery])
    assert create_job().store.read("timeline").isEmpty()

    # The replayed micro-batch only buffers its rows. The next one has the current stream time and publishes them.
    for n_pending in (len(TEXTS) + 2, 2):
        with pytest.raises(StreamingQueryException, match="Crash"):
            create_job().drain(
                first_delivery.inbox, first_delivery.until, after_commit=crash
            )
        assert create_job().waiting().count() == n_pending
    assert_same_rows(
        create_job().store.read("timeline"),
        examples.timeline(NEGATIVE_POSTS[: len(TEXTS)]),
    )

    last_delivery = next(deliveries)
    for _ in range(2):
        store = create_job().run([last_delivery]).store
        assert_same_rows(store.read("timeline"), examples.timeline(NEGATIVE_POSTS))
        assert_same_rows(
            store.read("totals"),
            [examples.count_sentiments(examples.classified(NEGATIVE_POSTS))],
        )


def test_rejects_store_with_missing_checkpoint(spark, classifier, tmp_path):
    with SentimentMonitor(
        spark, str(tmp_path), classifier
    ).store.transaction() as transaction:
        transaction.notes["micro_batch"] = 3
    with pytest.raises(FileNotFoundError):
        SentimentMonitor(spark, str(tmp_path), classifier)


def test_empty_batch_keeps_stored_posts_and_neutral_batch_clears_them(
    spark, frame, classifier, tmp_path
):
    posts = [
        post(1, 0, "lovely"),
        post(2, 1, "awful"),
        post(3, 15, "nice", lang="fr"),
        post(4, 30, "pier"),
    ]
    job = SentimentMonitor(spark, str(tmp_path), classifier)
    snapshots = []
    for delivery in streams.replay(
        frame(posts, POSTS_SCHEMA), "received_at", [micros(15), micros(30)]
    ):
        job.run([delivery])
        stored_ids = sorted(row.post_id for row in job.store.read("posts").collect())
        snapshots.append((stored_ids, job.store.read("totals").first().n_total))
    assert snapshots == [([1, 2], 2), ([1, 2], 2), ([], 3)]


@pytest.mark.parametrize(
    ("grace", "batch_no"),
    [(0, FIRST_BATCH + 4), (3, FIRST_BATCH + 1), (4, FIRST_BATCH)],
)
def test_late_post_keeps_its_batch_only_within_grace_period(
    spark, frame, classifier, tmp_path, grace, batch_no
):
    inbox = str(tmp_path / "inbox")
    job = logs.ScoreLog(spark, str(tmp_path / "store"), classifier, grace)
    for posts in ([post(1, 0, "nice"), post(2, 60, "nice")], [post(3, 1, "grim")]):
        frame(posts, POSTS_SCHEMA).write.mode("append").parquet(inbox)
        job.drain(streams.Inbox(spark, inbox, POSTS_SCHEMA), until=micros(61))
    job.advance(streams.END_OF_FEED)
    expected = [(1, FIRST_BATCH), (2, FIRST_BATCH + 4), (3, batch_no)]
    assert_same_rows(job.store.read("scores").select("post_id", "batch_no"), expected)


def test_backlog_spanning_many_batches_is_fully_scored(
    spark, frame, classifier, tmp_path
):
    posts = [*NEGATIVE_POSTS, *(post(n, 15 * n, "nice") for n in range(1000, 26_000))]
    job = logs.ScoreLog(spark, str(tmp_path), classifier).run(
        streams.replay(frame(posts, POSTS_SCHEMA), "received_at", [])
    )
    assert_same_rows(job.store.read("scores"), examples.classified(posts))


def test_large_table_is_replayed_in_evenly_sized_chunks(spark, data_dir, monkeypatch):
    posts = spark.read.parquet(f"{data_dir}/posts.parquet")
    monkeypatch.setattr(
        streams, "REPLAY_STRETCH_BYTES", runtime.estimate_size_bytes(posts) // 5 + 1
    )
    sizes = [
        spark.read.parquet(delivery.inbox.folder).count()
        for delivery in streams.replay(posts, "received_at")
    ]
    assert sizes[-1] == posts.count() and sizes == pytest.approx(
        [k * sizes[-1] / 5 for k in range(1, 6)], rel=0.15
    )


def test_running_idf_scores_match_with_and_without_broadcast(
    spark, frame, classifier, tmp_path, monkeypatch
):
    def compute_scores(name):
        job = learning.RunningIdfScorer(spark, str(tmp_path / name), classifier)
        return job.run(
            streams.replay(frame(NEGATIVE_POSTS, POSTS_SCHEMA), "received_at", [])
        ).store.read("scores")

    broadcast_scores = compute_scores("broadcast")
    monkeypatch.setattr("moodwire.runtime.MAX_BROADCAST_ROWS", 0)
    assert_same_rows(compute_scores("sharded"), broadcast_scores)


def test_late_posts_are_quarantined_and_on_time_posts_update_earlier_hours(
    spark, frame, classifier, tmp_path
):
    posts = [
        post(1, 5, ""),
        post(2, 3600, "", created_at=at(0)),
        post(3, 3600.5, "", created_at=at(0)),
    ]
    job = windows.EventTimeCounts(spark, str(tmp_path), classifier)
    job.run(
        streams.replay(frame(posts, POSTS_SCHEMA), "received_at", [micros(3600.25)])
    )
    assert_same_rows(job.store.read("timeline"), [(FIRST_HOUR, 2, 0, 0, 2, 1)])
    assert [row.post_id for row in job.store.read("late_posts").collect()] == [3]


def test_wall_clock_monitor_processes_backlog_in_rate_limited_batches(
    spark, frame, classifier, tmp_path
):
    inbox = str(tmp_path / "inbox")
    frame(NEGATIVE_POSTS, POSTS_SCHEMA).repartition(2).write.parquet(inbox)
    job = monitor.WallClockMonitor(spark, str(tmp_path / "store"), classifier)
    query = job.start(
        streams.Inbox(spark, inbox, POSTS_SCHEMA, max_bytes_per_trigger=1),
        interval_seconds=0.2,
    )
    stop_when(query, lambda: job.n_classified >= len(NEGATIVE_POSTS))
    assert job.store.notes["micro_batch"] == 1
    assert job.store.read("totals").first().n_total == len(NEGATIVE_POSTS)


def test_wall_clock_monitor_commits_no_version_on_idle_triggers(
    spark, frame, classifier, tmp_path
):
    inbox = str(tmp_path / "inbox")
    frame(NEGATIVE_POSTS, POSTS_SCHEMA).write.parquet(inbox)
    job = monitor.WallClockMonitor(spark, str(tmp_path / "store"), classifier)
    query = job.start(streams.Inbox(spark, inbox, POSTS_SCHEMA), interval_seconds=0.2)
    stop_when(query, lambda: len(query.recentProgress) >= 3)
    assert job.store.version == 1 and job.n_classified == len(NEGATIVE_POSTS)


@pytest.fixture
def feed_deliveries(frame):
    # Synthetic feed lines: a truncated line, a notice and three posts, in one batch split across two deliveries.
    payloads = ['{"id": 1, "te', '{"limit": {}}']
    payloads += [
        json.dumps({"id": 7, "lang": "en", "text": text})
        for text in ("lovely", "awful", "pier")
    ]
    lines = frame(
        [(n, at(n), payload) for n, payload in enumerate(payloads)],
        SCHEMAS["feed_lines"],
    )
    return streams.replay(lines, "received_at", [micros(3)])


def test_restarted_ingest_writes_no_duplicate_lines(spark, feed_deliveries, tmp_path):
    job = run_with_restarts(lambda: FeedIngest(spark, str(tmp_path)), feed_deliveries)
    kinds = ["malformed", "other", "post", "post", "post"]
    assert_same_rows(job.all_lines().select("line_id", "kind"), list(enumerate(kinds)))


def test_feed_monitor_counts_neutral_posts_but_does_not_archive_them(
    spark, classifier, feed_deliveries, tmp_path
):
    store = run_with_restarts(
        lambda: FeedMonitor(spark, str(tmp_path), classifier), feed_deliveries
    ).store
    assert_same_rows(
        store.read("archive").select("line_id", "sentiment"),
        [(2, "Positive"), (3, "Negative")],
    )
    assert_same_rows(store.read("timeline"), [(FIRST_HOUR, 3, 1, 1, 1)])
    assert_same_rows(
        store.read("quarantine").select("line_id", "payload"), [(0, '{"id": 1, "te')]
    )


def test_online_learning_preserves_weights_and_step_across_restarts(
    spark, frame, tmp_path
):
    rows = [(at(86_400 * (n // 4) + n), 4 * (n % 2), TEXTS[n % 5]) for n in range(12)]
    labelled = frame(rows, "posted_at timestamp, sentiment int, content string")

    def create_job(name):
        return learning.OnlineSvm(spark, str(tmp_path / name), Featurizer(()))

    baseline = create_job("whole").run(streams.replay(labelled, "posted_at", []))
    restarted = run_with_restarts(
        lambda: create_job("pieced"),
        streams.replay(labelled, "posted_at", [micros(86_406)]),
    )
    assert restarted.store.notes["step"] == 3
    for table in ("days", "weights"):
        assert_same_rows(restarted.store.read(table), baseline.store.read(table))
