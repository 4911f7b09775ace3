"""Tests that every maintenance job produces the expected tables and is idempotent."""

from __future__ import annotations

import math

import pytest

from moodwire.functions.sentiment import DEFAULT_BAND
from moodwire.jobs import maintenance
from moodwire.sources.archive import PostArchive
from moodwire.sources.results import TIMELINE_SCHEMA, ResultStore
from moodwire.sources.tables import SCHEMAS
from tests import examples
from tests.comparison import assert_same_rows
from tests.examples import FIRST_HOUR, POSTS_SCHEMA, at, post

STORED_HOUR = (FIRST_HOUR, 10, 3, 2, 5)


@pytest.fixture
def store(spark, frame, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.seed(frame([STORED_HOUR], TIMELINE_SCHEMA))
    return store


def assert_counts(store, expected_timeline):
    assert_same_rows(store.read("timeline"), expected_timeline)
    assert_same_rows(
        store.read("totals"), [tuple(map(sum, zip(*expected_timeline)))[1:]]
    )


def test_each_update_is_applied_once(store, frame):
    first = (1, at(3599), 3, 1, 1, 1)
    skipped = (2, at(9000), 0, 0, 0, 0)
    second = (3, at(3600), 1, 1, 0, 0)
    for updates in ([first, first, skipped], [second, first], [first, second, skipped]):
        maintenance.apply_updates(store, frame(updates, SCHEMAS["count_updates"]))
    assert_counts(store, [(FIRST_HOUR, 13, 4, 3, 6), (FIRST_HOUR + 1, 1, 1, 0, 0)])


def test_reset_clears_counts_and_applied_updates(store, frame):
    updates_df = frame([(1, at(0), 3, 1, 1, 1)], SCHEMAS["count_updates"])
    maintenance.apply_updates(store, updates_df)
    for _ in range(2):
        store.reset()
        assert_same_rows(
            maintenance.table_sizes(store),
            [("posts", 0, 0), ("timeline", 0, 0), ("totals", 0, 0)],
        )
    maintenance.apply_updates(store, updates_df)
    assert_counts(store, [(FIRST_HOUR, 3, 1, 1, 1)])


def test_rebuild_overwrites_existing_counts(store, frame, classifier):
    posts = [post(1, 0, "lovely"), post(2, 1, "awful"), post(3, 7200, None)]
    for _ in range(2):
        maintenance.rebuild_timeline(store, frame(posts, POSTS_SCHEMA), classifier)
        assert_counts(store, examples.timeline(posts))


def test_backfill_is_idempotent_and_reversible(store, frame):
    schema = (
        "epoch_hour bigint, old_sentiment string, new_sentiment string, n_posts bigint"
    )
    transitions = [
        (FIRST_HOUR, "Neutral", "Positive", 2),
        (FIRST_HOUR, "Negative", "Negative", 1),
    ]
    for _ in range(2):
        maintenance.backfill(store, frame(transitions, schema), "new")
        assert_counts(store, [(FIRST_HOUR, 10, 5, 2, 3)])
    maintenance.backfill(
        store,
        frame([(hour, new, old, n) for hour, old, new, n in transitions], schema),
        "old",
    )
    assert_counts(store, [STORED_HOUR])


def test_relabelling_removes_neutral_posts_and_preserves_others(store, frame):
    scores = {"a": 0.3, "b": 0.31, "c": None, "d": math.nan, "e": -0.2}
    store.seed(
        posts=frame(
            [(k, at(0), k * 2, "Positive", s) for k, s in scores.items()],
            SCHEMAS["stored_posts"],
        )
    )
    for removed_keys in ({"a", "c", "e"}, set()):
        results = maintenance.relabel_posts(store, DEFAULT_BAND).collect()
        assert {row.post_key for row in results if row.is_removed} == removed_keys
        remaining_df = store.read("posts").select(
            "post_key", "saved_at", "content", "sentiment", "score"
        )
        assert_same_rows(
            remaining_df,
            [
                ("b", at(0), "bb", "Positive", 0.31),
                ("d", at(0), "dd", "Negative", math.nan),
            ],
        )


def test_archive_write_overwrites_only_matching_batch(spark, frame, tmp_path):
    schema = "post_id bigint, batch_no bigint, received_at timestamp, content string, sentiment string, score double"
    other_batch_row = (1, -1, at(0), "x", "Negative", -1.0)
    duplicate_row = (2, 7, at(0), "y", "Positive", 1.0)
    archive = PostArchive(spark, str(tmp_path))
    archive.write(frame([other_batch_row, duplicate_row, duplicate_row], schema))
    unchanged_rows = archive.read().filter("batch_no = -1").collect()

    for _ in range(2):
        archive.write(frame([duplicate_row, duplicate_row], schema))
        assert [
            row.post_id for row in archive.read().orderBy("post_key").collect()
        ] == [1, 2, 2]
    archive.write(frame([(2, 7, at(0), "y", "Neutral", 0.0)], schema))
    assert PostArchive(spark, str(tmp_path)).read().collect() == unchanged_rows
