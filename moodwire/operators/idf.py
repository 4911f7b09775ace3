"""Inverse document frequency (IDF), and strategies for joining it to term occurrences.

IDF is fitted within a *scope*: a corpus subset, a whole table, or one 15-second batch of the feed. A scope has at
most ``NUM_BUCKETS`` IDF values regardless of its row count, and that bound determines the join strategy:

* Small batches are shuffled once, as text, and their IDF is computed within each partition.
* Large scopes are not shuffled; their pre-aggregated IDF is broadcast.
* If the IDF table is too large to broadcast, batches are sharded and each batch's IDF is replicated to its shards.

No strategy shuffles the occurrences themselves, which outnumber the texts several times over.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    log,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from moodwire import runtime
from moodwire.operators.bucket_sums import collect_bucket_vector
from moodwire.operators.features import NUM_BUCKETS, Featurizer
from moodwire.operators.occurrences import Occurrences, materialize_hashed_rows
from moodwire.operators.selection import TEST, TRAIN, with_row_no

# Bounds on the row count above which a batch is treated as skewed. The threshold depends on the load per core.
ROWS_PER_TASK = 500_000
MIN_CROWDED_ROWS = 20_000

# A sentinel bucket added to every row, so that its document frequency equals the row count.
EVERY_ROW = -1


def smoothed_idf(n_rows: Column, doc_freq: Column) -> Column:
    """Return ``ln((n_rows + 1) / (doc_freq + 1))``: never negative, and zero for a bucket present in every row."""
    return log((n_rows + 1) / (doc_freq + 1))


def compute_document_frequencies(hashed: DataFrame, *scope: str) -> DataFrame:
    """Count the rows containing each bucket (``df``) per scope, including the ``EVERY_ROW`` sentinel."""
    bucket = explode(array_append(array_distinct("buckets"), EVERY_ROW)).alias("bucket")
    return (
        hashed.select(*scope, bucket)
        .groupBy(*scope, "bucket")
        .agg(count("*").alias("df"))
    )


def idf_from_frequencies(frequencies: DataFrame, scope: str) -> DataFrame:
    """Add ``n_rows`` and ``idf`` to the result of ``compute_document_frequencies``."""
    n_rows = F.max(when(col("bucket") == EVERY_ROW, col("df"))).over(
        Window.partitionBy(scope)
    )
    with_counts = frequencies.withColumn("n_rows", n_rows).filter(
        col("bucket") != EVERY_ROW
    )
    return with_counts.withColumn("idf", smoothed_idf(col("n_rows"), col("df")))


def fit_idf(hashed: DataFrame, scope: str) -> DataFrame:
    """Compute ``n_rows``, ``df`` and ``idf`` per scope and bucket. ``n_rows`` includes rows without terms."""
    return idf_from_frequencies(compute_document_frequencies(hashed, scope), scope)


def _broadcast_idf(hashed: DataFrame, idf: DataFrame, scope: str) -> Occurrences:
    occurrences = Occurrences.of(hashed, scope)
    idf_lookup = broadcast(idf.select(scope, "bucket", "idf"))
    return occurrences.with_rows(
        occurrences.rows.join(idf_lookup, [scope, "bucket"], "left")
    )


def attach_subset_idf(hashed: DataFrame) -> Occurrences:
    """Attach IDF to examples from ``materialize_hashed_rows``, fitted separately on the train and test subsets.

    Any other subset raises an error, which bounds the broadcast size.
    """
    subset_error = raise_error(
        format_string(f"a subset must be '{TRAIN}' or '{TEST}', not '%s'", "subset")
    )
    validated_idf = when(col("subset").isin(TRAIN, TEST), col("idf")).otherwise(
        subset_error
    )
    return _broadcast_idf(
        hashed, fit_idf(hashed, "subset").withColumn("idf", validated_idf), "subset"
    )


def _max_shard_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum number of rows one task can process without becoming a straggler."""
    return min(
        ROWS_PER_TASK,
        max(MIN_CROWDED_ROWS, n_rows // (4 * runtime.get_core_count(spark))),
    )


def _task_count(spark: SparkSession, n_rows: int) -> int:
    """Allocate several tasks per core, because hash partitioning distributes a few large batches or shards unevenly."""
    return runtime.compute_task_count(spark, n_rows, _max_shard_rows(spark, n_rows))


def _batch_bucket_window(*extra_keys: str) -> WindowSpec:
    # Packing batch and bucket into one number sorts faster than using two keys.
    return Window.partitionBy(
        col("batch_no") * NUM_BUCKETS + col("bucket"), "batch_no", *extra_keys
    )


def attach_batch_idf(
    hashed: DataFrame, idf: DataFrame, batches: DataFrame
) -> Occurrences:
    """Attach IDF by ``batch_no`` and ``bucket`` to rows from ``materialize_hashed_rows``.

    ``batches`` holds each batch's ``count``.
    """
    n_batches, n_rows = batches.agg(count("*"), F.sum("count")).first()
    if n_batches * NUM_BUCKETS <= runtime.MAX_BROADCAST_ROWS:
        return _broadcast_idf(hashed, idf, "batch_no")
    idf = runtime.materialize(idf.select("batch_no", "bucket", "idf"))
    if idf.count() <= runtime.MAX_BROADCAST_ROWS:
        return _broadcast_idf(hashed, idf, "batch_no")
    return _propagate_shard_idf(build_shards_with_idf(hashed, idf, batches, n_rows))


def build_shards_with_idf(
    hashed: DataFrame, idf: DataFrame, batches: DataFrame, n_rows: int
) -> DataFrame:
    """Split batches into shards, and co-locate each ``_shard`` with its batch's IDF in one partition.

    A join would shuffle by bucket and spread each text across partitions. Instead, each IDF value is unioned in as a
    synthetic one-term text. Only those rows have a non-null ``idf``.
    """
    spark = hashed.sparkSession
    batch_size = col("count")
    max_rows = _max_shard_rows(spark, n_rows)
    shard_counts = batches.filter(batch_size > max_rows).select(
        "batch_no", ceil(batch_size / max_rows).alias("n_shards")
    )
    shard_counts = runtime.broadcast_if_small(shard_counts, n_rows // max_rows)
    n_shards = coalesce("n_shards", lit(1))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            df.join(shard_counts, "batch_no", "left")
            .withColumn("_shard", shard)
            .drop("n_shards")
        )

    text_rows = with_shard(hashed, pmod(xxhash64("row_no"), n_shards))
    idf_rows = idf.select("batch_no", array("bucket").alias("buckets"), "idf")
    idf_rows = with_shard(idf_rows, explode(sequence(lit(0), n_shards - 1)))
    combined = text_rows.unionByName(idf_rows, allowMissingColumns=True)
    return combined.repartition(_task_count(spark, n_rows), "batch_no", "_shard")


def _propagate_shard_idf(shards: DataFrame) -> Occurrences:
    occurrences = Occurrences.of(shards)
    with_idf = occurrences.rows.withColumn(
        "idf", F.max("idf").over(_batch_bucket_window("_shard"))
    )
    key = tuple(name for name in occurrences.key if name != "idf")
    return Occurrences(
        with_idf.filter(col("row_no").isNotNull()), key, occurrences.carried
    )


class BatchSizes(NamedTuple):
    n_rows: int
    largest: int


class SkewedBatches(NamedTuple):
    """Batches too large for one task: their rows from ``materialize_hashed_rows``, IDF, and per-batch ``count``."""

    hashed: DataFrame
    idf: DataFrame
    batches: DataFrame
    n_rows: int


def split_skewed_batches(
    posts: DataFrame,
    featurizer: Featurizer,
    keep: Sequence[str],
    sizes: BatchSizes | None = None,
) -> tuple[DataFrame | None, SkewedBatches | None]:
    """Split posts into regular batches, partitioned by ``batch_no``, and skewed batches that would cause stragglers.

    If ``sizes`` is not provided, batch sizes are computed first, without tokenizing.
    """
    spark = posts.sparkSession
    batch_size = col("count")
    batches = posts.groupBy("batch_no").count()
    n_rows, max_batch_size = sizes or (
        value or 0
        for value in batches.agg(F.sum(batch_size), F.max(batch_size)).first()
    )
    skew_threshold = _max_shard_rows(spark, n_rows)
    if max_batch_size <= skew_threshold:
        return posts.repartition(_task_count(spark, n_rows), "batch_no"), None

    batches = runtime.materialize(batches.filter(batch_size > skew_threshold))
    n_skewed_batches, n_skewed_rows = batches.agg(count("*"), F.sum(batch_size)).first()
    skewed_keys = runtime.broadcast_if_small(
        batches.select("batch_no"), n_skewed_batches
    )
    skewed_posts = posts.join(skewed_keys, "batch_no", "left_semi")
    if n_skewed_rows < runtime.get_core_count(spark) * ROWS_PER_TASK:
        # A traffic burst is stored in a few adjacent input splits, so repartition to avoid idle cores.
        skewed_posts = skewed_posts.repartition(runtime.get_core_count(spark))
    hashed = materialize_hashed_rows(skewed_posts, featurizer, ["batch_no", *keep])
    skewed = SkewedBatches(hashed, fit_idf(hashed, "batch_no"), batches, n_skewed_rows)
    if n_skewed_rows == n_rows:
        return None, skewed
    regular = posts.join(skewed_keys, "batch_no", "left_anti")
    return (
        regular.repartition(_task_count(spark, n_rows - n_skewed_rows), "batch_no"),
        skewed,
    )


def map_batches(
    posts: DataFrame,
    featurizer: Featurizer,
    keep: Sequence[str],
    transform: Callable[[Occurrences], DataFrame],
    sizes: BatchSizes | None = None,
) -> DataFrame:
    """Fit IDF within each ``batch_no`` and apply ``transform`` to the occurrences with IDF attached.

    ``transform`` runs once per output of ``split_skewed_batches`` and must process each text independently.
    """
    (regular, skewed), branches = (
        split_skewed_batches(posts, featurizer, keep, sizes),
        [],
    )
    if skewed is not None:
        branches.append(attach_batch_idf(skewed.hashed, skewed.idf, skewed.batches))
    if regular is not None:
        branches.append(
            _fit_idf_within_partitions(
                with_row_no(featurizer.hashed(regular, ["batch_no", *keep]))
            )
        )
    return reduce(DataFrame.unionByName, map(transform, branches))


def _fit_idf_within_partitions(hashed: DataFrame) -> Occurrences:
    """Fit IDF on rows partitioned by batch. Both windows and any later grouping by text reuse that partitioning."""
    occurrences = Occurrences.of(
        hashed.withColumn("_n_rows", count("*").over(Window.partitionBy("batch_no")))
    )
    doc_freq = count_if("is_first_of_bucket").over(_batch_bucket_window())
    return occurrences.with_rows(
        occurrences.rows.withColumn("idf", smoothed_idf(col("_n_rows"), doc_freq))
    )


@dataclass(frozen=True)
class FrozenIdf:
    """IDF fitted once and applied unchanged, so that a text's features depend only on that text.

    ``frequencies`` has at most one row per bucket, including ``EVERY_ROW``.
    """

    frequencies: DataFrame

    @classmethod
    def fit(cls, hashed: DataFrame) -> FrozenIdf:
        return cls(runtime.materialize(compute_document_frequencies(hashed)))

    def attach(self, occurrences: Occurrences, output_col: str = "idf") -> Occurrences:
        """Add each occurrence's IDF. Buckets not seen during fitting have a document frequency of zero."""
        idf = smoothed_idf(lit(self._n_rows()).cast("bigint"), coalesce("df", lit(0)))
        return occurrences.with_rows(
            occurrences.look_up(self.frequencies)
            .rows.withColumn(output_col, idf)
            .drop("df")
        )

    def vector(self) -> np.ndarray:
        """Return IDF as a dense vector indexed by bucket."""
        return np.log(
            (self._n_rows() + 1) / (collect_bucket_vector(self.frequencies, "df") + 1)
        )

    def _n_rows(self) -> int:
        sentinel_row = self.frequencies.filter(col("bucket") == EVERY_ROW).first()
        return sentinel_row.df if sentinel_row else 0
