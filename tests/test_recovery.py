"""All backups in these tests, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql.functions import col

from moodwire.jobs import recovery
from moodwire.plans import storage
from moodwire.sources import backups, json_fragments
from moodwire.sources.results import TIMELINE_SCHEMA, ResultStore
from moodwire.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.examples import at

CONTENT = ' "quoted"\\\r\n\u2028😀 '


def counts(total, positive, negative, neutral):
    return {
        "numberOfClassifiedTweets": total,
        "numberOfPositiveTweets": positive,
        "numberOfNegativeTweets": negative,
        "numberOfNeutralTweets": neutral,
    }


# The total differs from the sum of the hourly counts and must be preserved as is.
DOCUMENT = {
    "classifiedTweets": {
        'k"1': {"content": CONTENT, "score": 0.1 + 0.2, "sentiment": "Positive"}
    },
    "classifiedTweetsStats": counts(100, 3, 2, 4),
    "classifiedTweetsTimelineStats": {
        "99": {"hour": 99, "stats": counts(3, 1, 1, 1)},
        "100": {"hour": 100, "stats": counts(6, 2, 1, 3)},
    },
}


def test_backup_round_trips_in_both_layouts(spark, tmp_path):
    (tmp_path / "0.json").write_text(json.dumps(DOCUMENT, indent=2))
    for generation in (0, 1):
        store = ResultStore(spark, str(tmp_path / f"store{generation}"))
        recovery.import_backup(store, str(tmp_path / f"{generation}.json"))
        recovery.export_store(store, str(tmp_path / f"{generation + 1}.json"))
        assert json.loads((tmp_path / f"{generation + 1}.json").read_text()) == DOCUMENT


@pytest.mark.parametrize(
    "file_system",
    ["LocalFileSystem", "RawLocalFileSystem"],
    ids=["copied", "concatenated"],
)
def test_multi_partition_export_produces_single_valid_document(
    spark, tmp_path, file_system
):
    session = spark.newSession()
    session.conf.set("fs.file.impl", f"org.apache.hadoop.fs.{file_system}")
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    posts = [
        (f"key{n}", at(n % 15), None, None, [math.nan, math.inf, None][n % 3])
        for n in range(500)
    ]
    store = ResultStore(session, str(tmp_path / "store"))
    store.seed(
        posts=session.createDataFrame(
            [*posts, ("old", at(-1), "", "", 1.0)], SCHEMAS["stored_posts"]
        )
    )

    recovery.export_store(store, str(tmp_path / "out" / "backup.json"))

    assert [path.name for path in (tmp_path / "out").glob("[!.]*")] == ["backup.json"]
    assert json.loads((tmp_path / "out" / "backup.json").read_text()) == {
        "classifiedTweets": {key: {} for key, *_ in posts},
        "classifiedTweetsStats": counts(0, 0, 0, 0),
        "classifiedTweetsTimelineStats": {},
    }


def test_export_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "backup.json").write_text("precious")
    with pytest.raises(FileExistsError):
        recovery.export_store(
            ResultStore(spark, str(tmp_path / "store")), str(tmp_path / "backup.json")
        )
    assert (tmp_path / "backup.json").read_text() == "precious"


def test_import_rejects_truncated_backup_in_both_layouts(spark, frame, tmp_path):
    store = ResultStore(spark, str(tmp_path / "store"))
    hourly_counts = [(1, 1, 1, 0, 0), (2, 1, 1, 0, 0)]
    store.seed(frame(hourly_counts, TIMELINE_SCHEMA))
    recovery.export_store(store, str(tmp_path / "whole.json"))
    (tmp_path / "own.json").write_text(
        "".join((tmp_path / "whole.json").read_text().splitlines(True)[:-2])
    )
    (tmp_path / "foreign.json").write_text(json.dumps(DOCUMENT)[:-1])
    (tmp_path / "comma.json").write_text(json.dumps(DOCUMENT) + ",")
    (tmp_path / "empty.json").write_text("")
    for name in ("own.json", "foreign.json", "comma.json", "empty.json"):
        with pytest.raises(ValueError):
            recovery.import_backup(store, str(tmp_path / name))
    assert_same_rows(store.read("timeline"), hourly_counts)


def test_count_overflow_is_reported_as_drift_without_failing(frame):
    hour_entry = {"stats": counts(2**63 - 1, 0, 0, 0)}
    payload = json.dumps(
        {"classifiedTweetsTimelineStats": {"1": hour_entry, "2": hour_entry}}
    )
    audit_df = backups.audit_totals(
        backups.parse_backups(frame([(payload,)], "payload string"))
    )
    assert_same_rows(audit_df, [("drifted", 2, None, 0, 0, 0)])


def test_restore_uses_latest_valid_backup_and_is_idempotent(spark, frame, tmp_path):
    valid_json = json.dumps(DOCUMENT)
    exports = [
        (1, 1, at(0), valid_json),
        (2, 1, at(9), valid_json[:-5]),
        (3, 2, at(0), valid_json),
        (4, 2, at(0), "{}"),
    ]
    restored_store = recovery.open_restored_store(spark, str(tmp_path))
    for _ in range(2):
        recovery.restore_latest_backups(
            restored_store, frame(exports, SCHEMAS["store_exports"])
        )
        assert_same_rows(
            restored_store.read("posts"),
            [(1, 1, 'k"1', CONTENT, "Positive", 0.1 + 0.2)],
        )
        assert_same_rows(
            restored_store.read("totals"), [(1, 1, 100, 3, 2, 4), (2, 4, 0, 0, 0, 0)]
        )
        assert_same_rows(
            restored_store.read("timeline"),
            [(1, 1, 99, 3, 1, 1, 1), (1, 1, 100, 6, 2, 1, 3)],
        )
        assert_same_rows(restored_store.read("quarantine"), [exports[1]])


def test_take_over_seeds_store_only_once(spark, frame, tmp_path):
    backup_df = backups.parse_backups(
        frame([(json.dumps(DOCUMENT),)], "payload string")
    )
    for _ in range(2):
        store = ResultStore(spark, str(tmp_path))
        recovery.take_over(store, backup_df)
        with store.transaction() as txn:
            store.add_counts(txn, frame([(100, 1, 1, 0, 0)], TIMELINE_SCHEMA))
    assert_same_rows(store.read("totals"), [(102, 5, 2, 4)])
    assert_same_rows(store.read("timeline"), [(99, 3, 1, 1, 1), (100, 8, 4, 1, 3)])


def test_fragments_preserve_entries_and_corruption_for_any_chunk_size(frame):
    texts = ['"}, "x": {', "\\", '\\"}, "', "[{😀", 'null, "']
    posts = {
        f"k{n}{text}": {"content": text, "more": [{}, "x"]}
        for n, text in enumerate(texts * 3)
    }
    document = {
        "list": [{}, "a", {}, "b"],
        **DOCUMENT,
        "classifiedTweets": {"none": None, **posts},
    }
    valid = json.dumps(document).replace("classifiedTweets", "classified\\u0054weets")
    malformed = [
        valid[:-1],
        valid + "{}",
        valid.replace('}, "k9', '},, "k9'),
        valid.replace('}, "k9', '}}, "k9'),
    ]
    sizes = (1, 7, 11, 29, 64, 10_000)
    chunks = [
        (len(sizes) * payload_idx + size_idx, start, text[start : start + size])
        for payload_idx, text in enumerate([valid, *malformed])
        for size_idx, size in enumerate(sizes)
        for start in range(0, len(text), size)
    ]
    fragments_df = json_fragments.split_into_fragments(
        frame(chunks, "document bigint, piece_no bigint, text string")
    )
    parsed_df = backups.parse_backups(fragments_df).checkpoint()
    assert {row.document for row in backups.unreadable(parsed_df).collect()} == set(
        range(len(sizes), 5 * len(sizes))
    )
    assert parsed_df.filter("document = 3").count() > 10

    actual_df = backups.extract_posts(
        parsed_df.filter(col("document") < len(sizes))
    ).select("post_key", "content")
    assert_same_rows(
        actual_df,
        [("none", ""), *((key, post["content"]) for key, post in posts.items())]
        * len(sizes),
    )
    assert backups.extract_timeline(
        parsed_df.filter(col("document") < len(sizes))
    ).count() == 2 * len(sizes)


def test_backup_exceeding_variant_size_limit_is_fully_read(spark, tmp_path):
    n_posts = 70_000
    posts = {
        f"key{n}": {"content": "a long post, " + "la " * 660} for n in range(n_posts)
    }
    (tmp_path / "large.json").write_text(
        json.dumps({**DOCUMENT, "classifiedTweets": posts})
    )
    assert (tmp_path / "large.json").stat().st_size > 128 << 20

    store = ResultStore(spark, str(tmp_path / "store"))
    recovery.import_backup(store, str(tmp_path / "large.json"))
    assert (store.read("posts").count(), store.read("timeline").count()) == (n_posts, 2)

    export_df = spark.read.text(
        str(tmp_path / "large.json"), wholetext=True
    ).selectExpr("1L", "2L", "now()", "value")
    export_df.toDF("export_id", "store_id", "exported_at", "payload").write.parquet(
        f"{tmp_path}/store_exports.parquet"
    )
    assert_same_rows(
        storage.audit_export_totals(spark, str(tmp_path)),
        [(1, 2, "drifted", 2, 91, 0, 0, 0)],
    )
    assert storage.scan_export_posts(spark, str(tmp_path)).count() == n_posts
    assert storage.scan_export_counts(spark, str(tmp_path)).count() == 3
    assert storage.restore_store(spark, str(tmp_path)).count() == 2
