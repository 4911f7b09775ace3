"""Shuffle hashed items into buckets as batched, compressed messages instead of one row per item.

Each sender emits one message per bucket. With millions of buckets, messages would hold single items, so the shuffle is
then split into stages, each subdividing the previous stage's hash ranges by a factor of at most ``MAX_FAN_OUT``. Every
stage has about the same number of buckets, so a coarse range spreads its senders across several buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.group import GroupedData

from moodwire.llm.arrays import mix64, run_boundaries

MAX_FAN_OUT = 4096


@dataclass(frozen=True)
class ShuffleStage:
    n_ranges: int
    buckets_per_range: int

    def deal(self, hashes: np.ndarray, sender: int) -> Iterator[tuple[int, np.ndarray]]:
        """Partition 64-bit hashes, yielding each non-empty bucket with the ascending indices of its hashes."""
        range_ids = (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(
            self.n_ranges
        ) >> np.uint64(32)
        order = np.argsort(range_ids, kind="stable")
        salt = self.any_bucket(sender) % self.buckets_per_range
        for start, end in pairwise(run_boundaries(range_ids[order])):
            yield int(range_ids[order[start]]) * self.buckets_per_range + salt, order[
                start:end
            ]

    def any_bucket(self, sender: int) -> int:
        """Return the bucket for a sender's pass-through data."""
        return int(mix64(np.array([sender]))[0]) % (
            self.n_ranges * self.buckets_per_range
        )


def plan_shuffle_stages(
    spark: SparkSession, n_bytes: int, bucket_bytes: int
) -> list[ShuffleStage]:
    """Plan stages that end in buckets of up to roughly ``bucket_bytes``, spread evenly across shuffle partitions."""
    n_partitions = _shuffle_partitions(spark)
    n_buckets = n_partitions * max(1, math.ceil(n_bytes / bucket_bytes / n_partitions))
    n_stages = max(1, math.ceil(math.log(n_buckets, MAX_FAN_OUT)))
    range_counts = (
        math.ceil(n_buckets ** (stage / n_stages)) for stage in range(1, n_stages)
    )
    return [
        *(
            ShuffleStage(n_ranges, math.ceil(n_buckets / n_ranges))
            for n_ranges in range_counts
        ),
        ShuffleStage(n_buckets, 1),
    ]


def group_by_bucket(messages: DataFrame, *extra_keys: str) -> GroupedData:
    """Group rows by ``bucket``. Buckets are assigned to partitions round-robin, as hashing so few keys causes skew."""
    return messages.repartitionById(
        _shuffle_partitions(messages.sparkSession), "bucket"
    ).groupBy("bucket", *extra_keys)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
