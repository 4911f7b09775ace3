"""Training examples cached on the executors in a block format suited to iterative optimization.

Each pass broadcasts weight vectors and returns one sum per vector, tree-aggregated on the executors. Both have at most
``NUM_BUCKETS`` entries, regardless of the number of examples or tasks. Like MLlib's optimizers, passes use the RDD API
because planning a new query for every iteration would cost more than the iteration itself.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from moodwire import runtime
from moodwire.functions.sentiment import ZERO_TOLERANCE, snap_to_zero
from moodwire.operators import hinge
from moodwire.operators.hinge import HingeStats
from moodwire.operators.features import NUM_BUCKETS
from moodwire.operators.idf import EVERY_ROW, compute_document_frequencies
from moodwire.operators.scoring import WEIGHTS_SCHEMA

# Serialize the hinge module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(hinge)

MAX_GROUPS = 16
MERGE_FAN_IN = 32
# Up to this many values across all tasks, collecting is cheaper than running another merge stage.
MAX_UNMERGED_VALUES = 1 << 20
_VALUES_PER_MERGE_TASK = MERGE_FAN_IN * NUM_BUCKETS
EXAMPLES_PER_TASK = 2_000_000
_MIN_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ExampleGroup:
    """A group's example count, the weight vector indices of its buckets and their document frequencies."""

    n_examples: int
    places: np.ndarray
    frequencies: np.ndarray


@dataclass(frozen=True)
class IdfScope:
    """Example groups that share one IDF. ``masks`` selects each group's indices from their union, ``places``."""

    groups: Mapping[Hashable, ExampleGroup]
    n_examples: int
    idf: np.ndarray
    places: np.ndarray
    masks: Mapping[Hashable, np.ndarray]

    def probe(
        self, weights: np.ndarray, fraction: float = 1.0, seed: int = 0
    ) -> EvaluationRequest:
        return EvaluationRequest(self, weights, fraction, seed)


@dataclass(frozen=True)
class EvaluationRequest:
    """Weights to evaluate on a scope's examples, or on a random ``fraction`` of them sampled with ``seed``."""

    scope: IdfScope
    weights: np.ndarray
    fraction: float
    seed: int

    def question(self) -> hinge.HingeRequest:
        coefficients = (self.weights * self.scope.idf)[self.scope.places]
        return hinge.HingeRequest(
            self.scope.masks, coefficients, ZERO_TOLERANCE, self.fraction, self.seed
        )


class ExampleBlocks:
    """Cached ``label`` and ``buckets`` of materialized examples. Use as a context manager to unpersist on exit.

    ``group`` names a column with at most ``MAX_GROUPS`` distinct values, such as splits or folds, used to select the
    examples for a pass. ``key`` names a unique column used for sampling. ``start`` is a DataFrame of initial weights.
    Vectors are aligned with ``buckets``, the sorted buckets present in the examples or the initial weights.
    """

    def __init__(
        self,
        hashed: DataFrame,
        group: str | None = None,
        key: str | None = None,
        start: DataFrame | None = None,
    ):
        self._spark = hashed.sparkSession
        sampling_cols = [xxhash64(key).alias("draw_key")] if key else []
        examples = hashed.select(
            (col(group) if group else lit(0)).alias("group"),
            "label",
            "buckets",
            *sampling_cols,
        )

        max_rows = MAX_GROUPS * (NUM_BUCKETS + 1)
        frequencies = (
            compute_document_frequencies(examples, "group")
            .limit(max_rows + 1)
            .toArrow()
            .to_pandas()
        )
        if frequencies.group.nunique(dropna=False) > MAX_GROUPS:
            raise ValueError(f"at most {MAX_GROUPS} groups can be held at once")
        initial_weights = (
            (start or runtime.create_small_dataframe(self._spark, [], WEIGHTS_SCHEMA))
            .toArrow()
            .to_pandas()
        )
        self.buckets = np.setdiff1d(
            np.union1d(frequencies.bucket, initial_weights.bucket), [EVERY_ROW]
        )
        self.start_weights = (
            initial_weights.set_index("bucket")
            .weight.reindex(self.buckets, fill_value=0.0)
            .to_numpy()
        )

        self.groups = {
            name: self._group(group_frequencies)
            for name, group_frequencies in frequencies.groupby("group", sort=True)
        }
        self._blocks = self._pack(examples).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def _group(self, frequencies: pd.DataFrame) -> ExampleGroup:
        doc_freq = frequencies.set_index("bucket").df.sort_index()
        n_examples = int(doc_freq.pop(EVERY_ROW))
        return ExampleGroup(
            n_examples,
            np.searchsorted(self.buckets, doc_freq.index),
            doc_freq.to_numpy(),
        )

    def _pack(self, examples: DataFrame) -> RDD:
        n_examples = sum(group.n_examples for group in self.groups.values())
        n_tasks = runtime.compute_task_count(
            self._spark, n_examples, EXAMPLES_PER_TASK, _MIN_EXAMPLES_PER_TASK
        )
        pack_blocks = partial(
            hinge.pack,
            buckets_of={
                name: self.buckets[group.places] for name, group in self.groups.items()
            },
        )
        return (
            examples.repartition(n_tasks)
            .mapInArrow(pack_blocks, "block binary")
            .rdd.map(lambda row: bytes(row.block))
        )

    def scope(self, *names: Hashable) -> IdfScope:
        """Return a scope over the named groups (all by default), with IDF computed from their combined examples."""
        groups = {
            name: group
            for name, group in self.groups.items()
            if name in names or not names
        }
        n_examples = sum(group.n_examples for group in groups.values())
        doc_freq = np.zeros(len(self.buckets))
        for group in groups.values():
            doc_freq[group.places] += group.frequencies
        active_indices = np.flatnonzero(doc_freq)
        masks = {
            name: np.isin(active_indices, group.places)
            for name, group in groups.items()
        }
        return IdfScope(
            groups,
            n_examples,
            np.log((n_examples + 1) / (doc_freq + 1)),
            active_indices,
            masks,
        )

    def n_buckets(self, name: Hashable) -> int:
        return len(self.groups[name].places) if name in self.groups else 0

    def measure(self, requests: Sequence[EvaluationRequest]) -> list[HingeStats]:
        """Evaluate all requests in a single pass over the examples."""
        if not any(request.scope.groups for request in requests):
            return [HingeStats(pull=np.zeros(len(self.buckets))) for _ in requests]
        results = self._ask([request.question() for request in requests])
        return [
            self._expand(request.scope, stats)
            for request, stats in zip(requests, results)
        ]

    def _ask(self, requests: list[hinge.HingeRequest]) -> list[tuple]:
        """Aggregate each request's statistics across all tasks. Partial results are indexed by task, then request."""
        n_requests = len(requests)
        n_values = sum(len(request.coefficients) for request in requests)
        broadcast_requests = self._spark.sparkContext.broadcast(
            list(map(tuple, requests))
        )
        evaluate_partition = hinge.answer
        partial_stats = self._blocks.mapPartitionsWithIndex(
            lambda partition_id, blocks: enumerate(
                evaluate_partition(blocks, broadcast_requests.value),
                partition_id * n_requests,
            )
        )
        try:
            n_partials = self._blocks.getNumPartitions()
            while n_partials > MERGE_FAN_IN or (
                n_partials > 1 and n_partials * n_values > MAX_UNMERGED_VALUES
            ):
                n_tasks = max(
                    1, math.ceil(n_partials * n_values / _VALUES_PER_MERGE_TASK)
                )
                n_partials = math.ceil(n_partials / MERGE_FAN_IN)
                partial_stats = self._merge(
                    partial_stats, n_partials * n_requests, n_tasks
                )
            indexed_stats = sorted(partial_stats.collect())
            # Clean up now: waiting for garbage collection would let shuffle files accumulate across passes.
            partial_stats.cleanShuffleDependencies()
        finally:
            broadcast_requests.destroy()
        return [
            hinge.total(indexed_stats[index::n_requests]) for index in range(n_requests)
        ]

    @staticmethod
    def _merge(partial_stats: RDD, n_keys: int, n_tasks: int) -> RDD:
        """Sum partial statistics by index modulo ``n_keys``, which must be a multiple of the number of requests."""
        compress_stats = hinge.deflate
        sum_stats = hinge.total
        grouped = partial_stats.groupBy(lambda item: item[0] % n_keys, n_tasks)
        return grouped.mapValues(
            lambda indexed_stats: compress_stats(sum_stats(indexed_stats))
        )

    def _expand(self, scope: IdfScope, stats: tuple) -> HingeStats:
        """Expand the negative gradient from the scope's indices to all ``buckets`` and scale it by IDF."""
        *scalars, scope_neg_gradient = stats
        neg_gradient = np.zeros(len(self.buckets))
        neg_gradient[scope.places] = scope_neg_gradient
        return HingeStats(*scalars, neg_gradient * scope.idf)

    def weights_frame(self, weights: np.ndarray) -> DataFrame:
        table = pa.table({"bucket": self.buckets, "weight": weights})
        return self._spark.createDataFrame(table).withColumn(
            "weight", snap_to_zero(col("weight"))
        )
