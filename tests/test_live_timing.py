"""Tests for the streaming job's publish timing and its handling of out-of-order input."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodwire.sources import streams
from moodwire.sources.streams import Inbox
from moodwire.sources.tables import SCHEMAS
from moodwire.streaming.job import stop_when
from moodwire.streaming.monitor import (
    DeduplicatingMonitor,
    RelayMonitor,
    SentimentMonitor,
)
from tests import examples
from tests.comparison import assert_same_rows
from tests.examples import (
    FIRST_BATCH,
    FIRST_HOUR,
    POSTS_SCHEMA,
    START,
    at,
    micros,
    post,
)

TEXTS = ["lovely", "awful", "nice pier", "grim", "fog"]
THREE_HOURS_OF_POSTS = [
    post(n, 900 * (n // 5) + n % 5, TEXTS[n % 5]) for n in range(60)
]


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, str(tmp_path / "inbox"), POSTS_SCHEMA)


@pytest.fixture
def land(frame, inbox):
    """Return a function that writes posts to one inbox file, with its mtime set ``second`` seconds after ``START``."""

    def write_posts(posts, second=0):
        path = f"{inbox.folder}/{len(os.listdir(inbox.folder))}.parquet"
        pq.write_table(frame(posts, POSTS_SCHEMA).toArrow(), path)
        os.utime(path, (at(second).timestamp(),) * 2)

    return write_posts


@pytest.fixture
def job(spark, classifier, tmp_path):
    return SentimentMonitor(
        spark, str(tmp_path / "store"), classifier, log_changes=True
    )


def read_total_count(job):
    return sum(row.n_total for row in job.store.read("totals").collect())


@pytest.mark.parametrize("job_class", [SentimentMonitor, DeduplicatingMonitor])
@pytest.mark.parametrize("limit", [None, 1])
def test_overlapping_files_give_same_counts_regardless_of_byte_limit(
    spark, classifier, inbox, land, job_class, limit
):
    if job_class is DeduplicatingMonitor:
        land([post(0, 9000, "the second delivery is read first")], second=-1)
    for receiver in range(3):
        land(THREE_HOURS_OF_POSTS[receiver::3], second=receiver // 2)
    job = job_class(spark, f"{inbox.folder}-store", classifier)
    job.drain(Inbox(spark, inbox.folder, POSTS_SCHEMA, max_bytes_per_trigger=limit))
    assert_same_rows(
        job.store.read("timeline"), examples.timeline(THREE_HOURS_OF_POSTS)
    )
    assert (job.store.notes["micro_batch"] >= 2) == bool(limit) and job.store.read(
        "stragglers"
    ).isEmpty()


def test_ordered_backlog_is_published_incrementally(spark, job, inbox, land):
    for second, start in enumerate(range(0, 60, 22)):
        land(THREE_HOURS_OF_POSTS[start : start + 22], second)
    totals = []
    job.drain(
        Inbox(spark, inbox.folder, POSTS_SCHEMA, max_bytes_per_trigger=1),
        None,
        lambda: totals.append(read_total_count(job)),
    )
    assert totals == [20, 40, 60]


def test_late_post_is_recorded_and_counted_in_event_time_hour(job, inbox, land):
    for until, posts in (7200, [post(1, 0, "nice")]), (
        7215,
        [post(2, 7201, "lovely"), post(3, 5, "awful")],
    ):
        land(posts)
        job.drain(inbox, micros(until))
    assert_same_rows(
        job.store.read("timeline"),
        [(FIRST_HOUR, 2, 0, 1, 1), (FIRST_HOUR + 2, 1, 1, 0, 0)],
    )
    late_posts_df = (
        job.store.read("stragglers")
        .dropna()
        .select("post_id", "received_at", "batch_no")
    )
    assert_same_rows(late_posts_df, [(3, at(5), FIRST_BATCH + 480)])
    changes_df = job.store.read_between(
        "changes", "batch_no", FIRST_BATCH + 1, 1 << 62
    ).filter("table_name = 'timeline'")
    expected = [(1, "added", FIRST_HOUR + 2, 1), (2, "changed", FIRST_HOUR, 2)]
    assert_same_rows(
        changes_df.select("place", "change_kind", "epoch_hour", "n_total"), expected
    )


def test_batch_is_published_when_followed_only_by_filtered_post(job, inbox, land):
    totals = []
    for until, posts in (14.9, [post(1, 0, "nice"), post(2, 1, "grim")]), (
        15,
        [post(3, 14.9, "x", lang="fr")],
    ):
        land(posts)
        job.drain(inbox, micros(until))
        totals.append(read_total_count(job))
    assert totals == [0, 2]


def test_long_running_query_publishes_on_idle_source_and_reads_each_row_once(
    job, inbox, land
):
    event_offset = time.time() - START.timestamp() + 3
    land([post(1, event_offset, "nice"), post(2, event_offset, "grim")])
    query = job.start(inbox, interval_seconds=1)
    deadline = time.time() + 90
    stop_when(query, lambda: job.store.has_files("totals") or time.time() > deadline)
    assert (
        read_total_count(job) == 2
        and time.time() >= at(event_offset // 15 * 15 + 15).timestamp()
    )
    assert (
        sum(progress.sources[0].numInputRows for progress in query.recentProgress) == 2
    )

    land([post(3, event_offset, "read by a later run that stops")])
    job.drain(inbox, micros(event_offset + 300))
    assert read_total_count(job) == 3


def test_future_dated_posts_are_buffered_separately_without_blocking(job, inbox, land):
    future_posts = [post(1, 10**9, "nice"), post(2, 10**9 + 15, "nice")]
    for until, posts in (15, [*future_posts, post(3, 0, "grim")]), (
        75,
        [post(4, 60, "grim")],
    ):
        land(posts)
        job.drain(inbox, micros(until))
    assert (
        read_total_count(job),
        job.store.read("pending").count(),
        job.waiting().count(),
    ) == (2, 0, 2)
    job.advance(micros(10**9 + 15))
    assert (read_total_count(job), job.waiting().count()) == (3, 1)


def test_resumes_after_end_of_feed_despite_future_dated_post(job, inbox, land):
    now = time.time() - START.timestamp()
    for until, event_offset in (streams.END_OF_FEED, 10**9), (micros(now + 3600), now):
        land([post(1, event_offset, "nice")])
        job.drain(inbox, until)
    assert read_total_count(job) == 2


def test_micro_batch_replayed_after_crash_does_not_finalize_windows_with_unread_data(
    job, inbox, land, monkeypatch
):
    land(THREE_HOURS_OF_POSTS[::2])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(job, "apply", None)
        job.drain(inbox)
    land(THREE_HOURS_OF_POSTS[1::2])
    job.drain(inbox)
    assert_same_rows(
        job.store.read("timeline"), examples.timeline(THREE_HOURS_OF_POSTS)
    )


def test_relayed_posts_use_later_of_event_time_and_arrival_time_batch(
    spark, frame, classifier, tmp_path
):
    times = [(0, 14.999), (1, 15), (16, 2), (-3600, 16), (86_400, 20)]
    rows = [
        (n, 7, 0, at(received), at(landed), "en", False, TEXTS[n])
        for n, (received, landed) in enumerate(times)
    ]
    micro_batches = streams.replay(
        frame(rows, SCHEMAS["relayed_posts"]), "landed_at", [micros(15.5), micros(30)]
    )
    for _ in range(2):
        job = RelayMonitor(spark, str(tmp_path), classifier).run([next(micro_batches)])
    assert_same_rows(
        job.store.read("deliveries").drop("post_id", "score"),
        [
            (0, "on_time", FIRST_BATCH, FIRST_HOUR, "Neutral"),
            (1, "late", FIRST_BATCH + 1, FIRST_HOUR, "Negative"),
            (2, "early", FIRST_BATCH + 1, FIRST_HOUR, "Positive"),
            (3, "late", FIRST_BATCH + 1, FIRST_HOUR - 1, "Negative"),
        ],
    )
    late_posts_df = job.store.read("stragglers").select("received_at", "landed_at")
    assert_same_rows(late_posts_df, [(at(1), at(15)), (at(-3600), at(16))])
    assert_same_rows(job.status(), [(4, 1, 2, 1, 2, FIRST_BATCH + 1, 3, 1)])
