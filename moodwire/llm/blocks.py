"""Spark execution helpers for processing texts in size-bounded blocks and staging intermediate tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from moodwire import runtime
from moodwire.llm.arrays import sizes_to_offsets, run_boundaries

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts do not validate or modify any bytes."""
    return array_join(parts.cast("array<string>"), "").cast("binary")


def _block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``BLOCK_BYTES`` each, exceeding that size by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    offsets = sizes_to_offsets(sizes)
    n_blocks = math.ceil(offsets[-1] / BLOCK_BYTES)
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_boundaries(offsets[:-1] * n_blocks // max(offsets[-1], 1))
        )
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time. ``func`` never receives nulls."""
    runtime.add_library_to_worker_path(SparkSession.active())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[block]) for block in _block_slices(texts))
            pa.default_memory_pool().release_unused()

    return process_batches(sanitize_text(text))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of rows. Blocks are sized by the ``text`` column, which must not contain nulls."""
    runtime.add_library_to_worker_path(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _block_slices(batch["text"]):
                yield from func(batch[block])
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def select_ordered_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids. Sort within partitions so task retries see the same blocks."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text.alias("text")
    )
    return runtime.spread(texts).sortWithinPartitions("doc_id", "text")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` as Parquet in shared storage, which survives executor loss, and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{runtime.create_scratch_dir(spark, label)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
