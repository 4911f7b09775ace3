"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Two documents share an edge if their signatures match in an LSH band and their weighted Jaccard similarity (the sum of
minimum weights over the sum of maximum weights) meets the threshold. Clusters are the connected components of this
graph, computed without materializing all pairs in a bucket:

1. Deduplicate identical vectors before bucketing.
2. Pick each bucket's member with the most common shingles as its pivot. Buckets with the same pivot form a candidate
   group (the ``circle`` column). Comparing the pivot with its whole group connects most duplicates in linear time.
3. Compare the members still outside their group's largest cluster with all other members, tile by tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from moodwire import runtime
from moodwire.llm import arrays
from moodwire.llm.components import connected_components
from moodwire.llm.routes import group_by_bucket
from moodwire.llm.shingle_vectors import shingle_vectors
from moodwire.llm.weighted_minhash import WeightedMinHash

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SHINGLES = 200_000

# Approximate cap on vectors per tile, however short the documents are.
_TILE_VECTORS = 100
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a near-duplicate cluster.

    ``class_id`` is the smallest id in the cluster, and ``is_duplicate`` is true if it differs from ``doc_id``.

    Text is lowercased and split on whitespace. A text shorter than a shingle becomes a single shingle, so it matches
    only the same words, and null and blank texts form one cluster. Each id must identify one document; duplicate rows
    get the same result. Rows with a null id are excluded from clustering and get a null ``class_id``.
    """
    clusters = _build_clusters(docs, threshold, shingle_words, minhash)
    cluster_id = coalesce("class_id", "doc_id")
    is_duplicate = ~cluster_id.eqNullSafe(col("doc_id"))
    joined = docs.select("doc_id").join(clusters, "doc_id", "left")
    return joined.select(
        "doc_id", cluster_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: WeightedMinHash = WeightedMinHash(),
) -> DataFrame:
    """Keep one row with the smallest id per cluster (see ``cluster_near_duplicates``), plus all rows with a null id."""
    clusters = runtime.materialize(
        _build_clusters(docs, threshold, shingle_words, minhash)
    )
    is_canonical = col("class_id") == col("doc_id")
    is_repeated = col("n_rows") > 1

    def select_ids(condition: Column) -> DataFrame:
        ids = clusters.filter(condition).select("doc_id")
        return runtime.broadcast_if_small(ids, ids.count())

    unique_docs = docs.join(
        select_ids(~is_canonical | is_repeated), "doc_id", "left_anti"
    )
    deduplicated = docs.join(
        select_ids(is_canonical & is_repeated), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(deduplicated).to(docs.schema.toNullable())


def _build_clusters(
    docs: DataFrame, threshold: float, shingle_words: int, minhash: WeightedMinHash
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_rows`` per document. Singleton clusters may be omitted."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    threshold -= _TOLERANCE
    vectors = shingle_vectors(docs, shingle_words, threshold, minhash)
    canonical = F.min(
        struct("doc_id", "vector_id", "total", "shared", "rarity", "n_shared", "bands")
    ).alias("first")
    distinct_vectors = runtime.materialize(
        vectors.groupBy("digest").agg(canonical).select("digest", "first.*")
    )

    groups = runtime.materialize(_build_candidate_groups(distinct_vectors, threshold))
    roots = connected_components(
        _find_verified_edges(_build_pivot_cells(groups), vectors, threshold)
    )
    residual_edges = _find_verified_edges(
        _build_residual_cells(groups, roots), vectors, threshold
    )
    roots = connected_components(roots.unionByName(residual_edges))

    clusters = _with_cluster_id(
        distinct_vectors.select("digest", "doc_id"), roots
    ).select("digest", "class_id")
    assignments = vectors.select("doc_id", "digest").join(clusters, "digest")
    return assignments.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), count("*").alias("n_rows")
    )


def _with_cluster_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _meets_threshold(overlap, total, other_total, threshold: float):
    """Check whether this overlap meets the weighted Jaccard threshold. Accepts Spark columns or NumPy arrays."""
    return overlap >= threshold * (total + other_total - overlap)


def _tile_count(load: Column) -> Column:
    return ceil(load / TILE_SHINGLES)


def _tile_id(n_tiles: Column | str) -> Column:
    return pmod(xxhash64("vector_id"), n_tiles)


def _build_candidate_groups(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one row per pivot and non-pivot member of its buckets.

    Members are pruned if their shared weight is too low to match even the bucket's lowest-weight vector.
    """
    load = greatest("n_shared", lit(TILE_SHINGLES // _TILE_VECTORS)).alias("load")
    band = explode("bands").alias("band")
    members = distinct_vectors.select(
        "doc_id", "vector_id", "total", "shared", "rarity", load, band
    )
    buckets = members.groupBy("band").agg(
        F.min(struct("rarity", "doc_id", "vector_id")).alias("pivot"),
        F.min("total").alias("lightest"),
        count("*").alias("n_members"),
    )
    joined = _join_summary(members, buckets.filter(col("n_members") > 1), "band")
    can_match = _meets_threshold(
        col("shared"), col("total"), col("lightest"), threshold
    )
    candidates = joined.filter(can_match & (col("vector_id") != col("pivot.vector_id")))
    pivot_cols = col("pivot.vector_id").alias("circle"), col("pivot.doc_id").alias(
        "pivot_doc_id"
    )
    return candidates.select(*pivot_cols, "doc_id", "vector_id", "load").distinct()


def _join_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join a rebalanced aggregate. Spark splits skewed join keys only if both sides come directly from a shuffle."""
    return df.join(summary.hint("rebalance"), key)


def _build_pivot_cells(groups: DataFrame) -> DataFrame:
    """Build cells that each compare a pivot with one tile of its candidate group."""
    tile_counts = groups.groupBy("circle").agg(
        _tile_count(F.sum("load")).alias("n_tiles")
    )
    cell_members = array(
        _cell_member("circle", "pivot_doc_id", is_probe=True),
        _cell_member("vector_id", "doc_id", is_probe=False),
    )
    cell = array("circle", _tile_id("n_tiles")).alias("cell")
    return (
        _join_summary(groups, tile_counts, "circle")
        .select(cell, inline(cell_members))
        .distinct()
    )


def _cell_member(vector_id_col: str, cluster_id_col: str, is_probe: bool) -> Column:
    roles = lit(is_probe).alias("is_probe"), lit(not is_probe).alias("is_target")
    return struct(
        col(vector_id_col).alias("vector_id"),
        col(cluster_id_col).alias("class_id"),
        *roles,
    )


def _build_residual_cells(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Build cells that compare a tile of members outside a group's largest cluster with a tile of all its members."""
    members = _with_cluster_id(groups, roots)
    loads = members.groupBy("circle", "class_id").agg(F.sum("load").alias("load"))
    grids = loads.groupBy("circle").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("largest_class"),
        _tile_count(F.sum("load") - F.max("load")).alias("n_probe_tiles"),
        _tile_count(F.sum("load")).alias("n_target_tiles"),
    )
    pending_members = _join_summary(
        members, grids.filter(col("n_probe_tiles") > 0), "circle"
    )

    def enumerate_cells(n_tiles_col: str, make_cell) -> Column:
        return transform(sequence(lit(0), col(n_tiles_col) - 1), make_cell)

    is_residual = col("class_id") != col("largest_class")
    probe_tile = _tile_id("n_probe_tiles")
    target_tile = _tile_id("n_target_tiles")
    target_cells = enumerate_cells(
        "n_probe_tiles", lambda tile: array("circle", tile, target_tile)
    )
    probe_cells = enumerate_cells(
        "n_target_tiles", lambda tile: array("circle", probe_tile, tile)
    )
    cells = when(is_residual, array_union(target_cells, probe_cells)).otherwise(
        target_cells
    )
    is_probe = (is_residual & (col("cell")[1] == probe_tile)).alias("is_probe")
    is_target = (col("cell")[2] == target_tile).alias("is_target")
    cell_members = pending_members.withColumn("cell", explode(cells))
    return cell_members.select("cell", "vector_id", "class_id", is_probe, is_target)


def _find_verified_edges(
    cell_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find the edges within each cell. A group's tiles are assigned to consecutive tasks to avoid skew."""
    first_bucket = pmod(F.hash(F.slice("cell", 1, size("cell") - 1)), lit(1 << 30))
    bucket = (first_bucket + element_at("cell", -1)).cast("int")
    bucketed = cell_members.join(
        vectors.drop("doc_id", "digest", "rarity"), "vector_id"
    ).withColumn("bucket", bucket)
    return group_by_bucket(bucketed, "cell").applyInArrow(
        lambda cell: _find_cell_edges(cell, threshold), "node bigint, root bigint"
    )


def _find_cell_edges(cell: pa.Table, threshold: float) -> pa.Table:
    """Compare a cell's probes with its targets and return one edge per cluster merge.

    A pair is skipped if it is already connected, cannot overlap enough, or shares no band.
    """
    total, shared, sizes, is_target = (
        cell[name].to_numpy() for name in ("total", "shared", "n_shared", "is_target")
    )
    cluster_ids = cell["class_id"].to_numpy().copy()
    offsets = arrays.sizes_to_offsets(sizes)
    bands = pc.list_flatten(cell["bands"]).to_numpy().reshape(len(cell), -1)
    weights = np.frombuffer(b"".join(cell["weights"].to_pylist()), dtype=np.float32)
    shingles, codes = np.unique(
        np.frombuffer(b"".join(cell["shingles"].to_pylist()), np.uint64),
        return_inverse=True,
    )

    probe_weights = np.zeros(len(shingles), dtype=np.float32)
    nodes = []
    roots = []
    for probe in np.flatnonzero(cell["is_probe"].to_numpy()):
        can_match = _meets_threshold(
            np.minimum(shared, shared[probe]), total, total[probe], threshold
        )
        targets = np.flatnonzero(
            is_target & can_match & (cluster_ids != cluster_ids[probe])
        )
        targets = targets[(bands[targets] == bands[probe]).any(axis=1)]
        if not len(targets):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        target_indices = arrays.concat_ranges(offsets[targets], sizes[targets])
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[codes[target_indices]], weights[target_indices]
        )
        probe_weights[codes[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, arrays.sizes_to_offsets(sizes[targets])[:-1], dtype=np.float64
        )
        merged_ids = np.unique(
            cluster_ids[
                targets[
                    _meets_threshold(overlap, total[targets], total[probe], threshold)
                ]
            ]
        )
        nodes += merged_ids.tolist()
        roots += [cluster_ids[probe]] * len(merged_ids)
        cluster_ids[np.isin(cluster_ids, merged_ids)] = cluster_ids[probe]
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
    )
