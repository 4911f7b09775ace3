"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, spark_partition_id

from moodwire import runtime

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has two bigint columns. Each task contracts its edges into star graphs. Between passes, pointer jumping
    links each node to its root's root, and the edges are repartitioned by node. Edges are never grouped by root
    alone, so a giant component does not become a hot key, and a contracted node has at most one edge per task.
    """
    runtime.add_library_to_worker_path(edges.sparkSession)
    edges = runtime.materialize(edges.toDF("node", "root"))
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    stars = _contract_edges(edges.repartition(n_partitions))
    while not _are_disjoint(stars):
        stars = _contract_edges(_pointer_jump(stars).repartition(n_partitions, "node"))
    return stars.drop("task")


def _contract_edges(edges: DataFrame) -> DataFrame:
    stars = edges.mapInArrow(_contract_partition, "node bigint, root bigint")
    return runtime.materialize(stars.withColumn("task", spark_partition_id()))


def _pointer_jump(stars: DataFrame) -> DataFrame:
    """Link each node to its root's root. The lookup runs once per star, and each star is bounded by its ``task``."""
    parents = (
        stars.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    new_roots = stars.select("task", "root").distinct().join(parents, "root")
    return stars.join(new_roots, ["task", "root"], "left").select(
        "node", coalesce("above", "root").alias("root")
    )


def _are_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    roles = stars.unpivot([], ["node", "root"], "role", "id")
    n_stars = count_if(col("role") == "node") + F.max(
        (col("role") == "root").cast("int")
    )
    return (
        roles.groupBy("id")
        .agg(n_stars.alias("n_stars"))
        .filter(col("n_stars") > 1)
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(new_roots := roots[roots], roots):
            roots = new_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
