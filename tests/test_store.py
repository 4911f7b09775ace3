from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from moodwire.sources.store import TableStore

TABLES = {"log": "id bigint", "latest": "id bigint"}


def ids(store, table):
    return sorted(row.id for row in store.read(table).collect())


def record(store, row_id):
    with store.transaction() as txn:
        df = store.spark.range(row_id, row_id + 1)
        txn.append("log", df)
        txn.replace("latest", df)
        txn.notes["number"] = row_id


def test_commits_persist_after_reopening(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLES)
    assert store.read("log").columns == ["id"] and ids(store, "log") == []
    record(store, 1)
    record(store, 2)
    reopened = TableStore(spark, str(tmp_path), TABLES)
    assert (ids(reopened, "log"), ids(reopened, "latest"), reopened.notes) == (
        [1, 2],
        [2],
        {"number": 2},
    )


def test_failed_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLES)
    record(store, 1)
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.append("log", spark.range(5))
        txn.replace(
            "latest", spark.range(1).select(raise_error(lit("lost")).alias("id"))
        )
    for reader in (store, TableStore(spark, str(tmp_path), TABLES)):
        assert (ids(reader, "log"), ids(reader, "latest")) == ([1], [1])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        TableStore(spark, str(tmp_path), TABLES) for _ in range(2)
    )
    record(first_writer, 1)
    with pytest.raises(FileExistsError):
        record(second_writer, 2)
    assert ids(TableStore(spark, str(tmp_path), TABLES), "log") == [1]


def test_retention_expires_only_superseded_dirs_from_current_run(spark, tmp_path):
    record(TableStore(spark, str(tmp_path), TABLES), 1)
    previous_run_paths = set(tmp_path.rglob("*"))
    store = TableStore(spark, str(tmp_path), TABLES, retained_versions=1)
    for row_id in range(2, 7):
        record(store, row_id)
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert sorted(
        int(version_dir.name[:8]) for version_dir in (tmp_path / "latest").iterdir()
    ) == [1, 5, 6]
    assert ids(TableStore(spark, str(tmp_path), TABLES), "log") == [1, 2, 3, 4, 5, 6]


def get_input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def append_ids(store, start, end):
    with store.transaction() as txn:
        txn.append("log", store.spark.range(start, end), key="id")


def test_small_appends_are_compacted_without_rewriting_old_dirs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("moodwire.sources.store.FOLD_PARTS", 3)
    store = TableStore(spark, str(tmp_path), TABLES)
    history = []
    for row_id in range(13):
        append_ids(store, row_id, row_id + 1)
        history.append(get_input_dirs(store.read("log")))
    assert ids(store, "log") == list(range(13))
    assert (
        list(map(len, history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
        and history[8] <= history[-1]
    )

    monkeypatch.setattr("moodwire.sources.store.MAX_FOLD_BYTES", 0)
    for row_id in (13, 14):
        append_ids(store, row_id, row_id + 1)
    assert history[-1] <= get_input_dirs(store.read("log"))


def test_key_lookups_prune_dirs_by_key_range(spark, frame, tmp_path):
    for start, end in (0, 10), (10, 20), (20, 20), (20, 30), (30, 40):
        append_ids(TableStore(spark, str(tmp_path), TABLES), start, end)
    store = TableStore(spark, str(tmp_path), TABLES)
    new_keys_df = store.without_known(
        frame([(3,), (39,), (40,)], "id bigint"), "log", "id"
    )
    assert [row.id for row in new_keys_df.collect()] == [40] and len(
        get_input_dirs(new_keys_df)
    ) == 2
    assert store.without_known(spark.range(50, 52), "log", "id").count() == 2
    assert len(get_input_dirs(store.read_between("log", "id", 19, 20))) == 2
