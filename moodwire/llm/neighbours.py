"""Nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned by id into bounded-size blocks, so neither side is broadcast and duplicate
vectors are spread evenly. Each pair of blocks is processed by one task, which finds every query's local top k (see
``quantised_tiles``). A heap per query then merges those lists. Pruning uses proven bounds, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
)

from moodwire import runtime
from moodwire.llm import arrays
from moodwire.llm.quantised_tiles import (
    QuantisedVectors,
    limit_duplicates,
    nearest_in_block,
)
from moodwire.llm.routes import group_by_bucket

BLOCK_COMPONENTS = 2 << 20

_CANDIDATE_LISTS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("rank", pa.int32()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
    ]
)
_ROWS_PER_BATCH = 65_536


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product, with ties broken by
    the smaller id. Self-matches are excluded. Rows with a null id are ignored, as are vectors that are null, zero, or
    contain a null or non-finite component. Shorter vectors are zero-padded. Each id must identify one vector, and
    duplicate rows count once. ``block_components`` limits the components per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    spark = queries.sparkSession
    runtime.add_library_to_worker_path(spark)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_rows = _block_count(queries, block_components)
    n_columns = max(
        _block_count(candidates, block_components),
        math.ceil(runtime.get_core_count(spark) / n_rows),
    )

    query_side = _replicate_to_cells(
        queries, n_rows, n_columns, n_columns, 1
    ).withColumn("is_query", lit(True))
    candidate_side = _replicate_to_cells(
        candidates, n_columns, 1, n_rows, n_columns
    ).withColumn("is_query", lit(False))
    cells = group_by_bucket(query_side.unionByName(candidate_side))
    local_top_k = cells.applyInArrow(
        lambda cell: _search_cell(cell, k), _CANDIDATE_LISTS_SCHEMA
    )
    by_query = local_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k), _NEIGHBOURS_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with an id. Spark sorts NaN above infinity, so min and max determine finiteness."""
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_null = size(array_compact("embedding")) == size("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_null
        & (magnitude > 0)
        & (magnitude < math.inf)
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _block_count(vectors: DataFrame, block_components: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("embedding"))).first()[0] or 1) / block_components
    )


def _replicate_to_cells(
    vectors: DataFrame,
    n_blocks: int,
    stride: int,
    n_other_blocks: int,
    other_stride: int,
) -> DataFrame:
    """Replicate each vector to every cell that pairs its block with a block from the other side of the join."""
    first_cell = pmod(F.hash("vec_id"), lit(n_blocks)) * stride
    cells = sequence(
        first_cell, first_cell + (n_other_blocks - 1) * other_stride, lit(other_stride)
    )
    return vectors.withColumn("bucket", explode(cells))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    sizes = pc.list_value_length(cell["embedding"]).to_numpy()
    vectors = np.zeros((len(ids), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        cell["embedding"]
    ).to_numpy()

    queries, candidates = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    query_ids = np.zeros(0, np.int64)
    vec_ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(queries) and len(candidates):
        queries = queries[np.unique(ids[queries], return_index=True)[1]]
        candidates = candidates[
            limit_duplicates(ids[candidates], vectors[candidates], k + 1)
        ]
        quantised = (
            QuantisedVectors.of(ids[rows], vectors[rows])
            for rows in (queries, candidates)
        )
        query_ids, vec_ids, scores = nearest_in_block(*quantised, k)
    offsets = arrays.run_boundaries(query_ids)
    vec_ids = pa.ListArray.from_arrays(offsets, vec_ids)
    scores = pa.ListArray.from_arrays(offsets, scores)
    return pa.table(
        {"query_id": query_ids[offsets[:-1]], "vec_ids": vec_ids, "scores": scores}
    )


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def iter_neighbours() -> Iterator[tuple]:
        candidate_lists = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for query_id, query_lists in groupby(candidate_lists, itemgetter(0)):
            min_heap: list[tuple[float, int]] = []
            for _, vec_ids, scores in query_lists:
                for vec_id, score in zip(vec_ids, scores):
                    push = heapq.heappush if len(min_heap) < k else heapq.heappushpop
                    push(min_heap, (score, -vec_id))
            for rank, (score, negated_id) in enumerate(
                sorted(min_heap, reverse=True), 1
            ):
                yield query_id, rank, -negated_id, score

    rows = iter_neighbours()
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), schema=_NEIGHBOURS_ARROW_SCHEMA
        )
