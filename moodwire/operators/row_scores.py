"""Scoring with per-batch IDF, without exploding posts into term occurrences.

In long format a post's text would be sorted twice along with all its term occurrences, and Spark cannot use a hash
aggregate to regroup the text. Here only whole posts are sorted, and an Arrow function scores them a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from moodwire import runtime
from moodwire.operators.features import NUM_BUCKETS, Featurizer
from moodwire.operators.idf import (
    BatchSizes,
    build_shards_with_idf,
    split_skewed_batches,
)


def score_whole_rows(
    posts: DataFrame,
    featurizer: Featurizer,
    weights: Mapping[str, Broadcast],
    keep: Sequence[str],
    sizes: BatchSizes | None = None,
) -> DataFrame:
    """Return ``batch_no``, the ``keep`` columns and one score per vector in ``weights``, with IDF fitted per batch."""
    (regular, skewed), branches = (
        split_skewed_batches(posts, featurizer, keep, sizes),
        [],
    )
    if skewed is not None:
        key = ["batch_no", "_shard"]
        branches.append(
            _score_groups(
                build_shards_with_idf(*skewed)
                .drop("row_no")
                .sortWithinPartitions(*key),
                key,
                weights,
            )
        )
    if regular is not None:
        hashed = featurizer.hashed(
            regular.sortWithinPartitions("batch_no"), ["batch_no", *keep]
        )
        branches.append(_score_groups(hashed, ["batch_no"], weights))
    return reduce(DataFrame.unionByName, branches)


def _score_groups(
    hashed: DataFrame, key: Sequence[str], weights: Mapping[str, Broadcast]
) -> DataFrame:
    """Score rows sorted by ``key``. Each group must either include precomputed ``idf`` rows or be a complete batch."""
    runtime.add_library_to_worker_path(hashed.sparkSession)
    passthrough = hashed.drop("buckets", "_shard", "idf")
    schema = passthrough.withColumns(
        dict.fromkeys(weights, lit(0.0))
    ).schema.toNullable()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = {column: broadcast.value for column, broadcast in weights.items()}
        for table in _iter_complete_groups(batches, key):
            yield from _with_scores(table, key, vectors).select(
                schema.names
            ).to_batches()

    return hashed.mapInArrow(score_partition, schema)


def _assign_group_ids(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(len(table), dtype=bool)
    for name in key:
        values = table[name].fill_null(np.iinfo(np.int64).min).to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.cumsum(is_group_start)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk record batches at group boundaries, buffering at most one incomplete group."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_group_start = _assign_group_ids(table, key).argmax()
        if last_group_start:
            yield table[:last_group_start]
        buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _with_scores(
    table: pa.Table, key: Sequence[str], vectors: Mapping[str, np.ndarray]
) -> pa.Table:
    group_ids = _assign_group_ids(table, key)
    buckets = pc.list_flatten(table["buckets"]).to_numpy()
    row_ids = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["buckets"]).to_numpy()
    )
    pair_ids = np.unique(
        group_ids[row_ids] * NUM_BUCKETS + buckets, return_inverse=True
    )[1]
    has_idf = "idf" in table.column_names
    if has_idf:
        idf = np.bincount(pair_ids, table["idf"].fill_null(0).to_numpy()[row_ids])[
            pair_ids
        ]
    else:
        is_first_of_bucket = np.diff(row_ids * NUM_BUCKETS + buckets, prepend=-1) != 0
        idf = np.log(
            (np.bincount(group_ids)[group_ids[row_ids]] + 1)
            / (np.bincount(pair_ids, is_first_of_bucket)[pair_ids] + 1)
        )
    for column, vector in vectors.items():
        table = table.append_column(
            column,
            pa.array(
                np.bincount(row_ids, vector[buckets] * idf, len(table)), pa.float64()
            ),
        )
    return table.filter(table["idf"].is_null()) if has_idf else table
