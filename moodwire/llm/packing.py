"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document is tokenized once and assigned a Hilbert curve key (see ``hilbert``). Token ids are concatenated in key
order and split at every multiple of the sequence length, so only the final sequence needs padding. Only the keys and
lengths are range-partitioned and sorted. The result is independent of the input partitioning.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    substring,
)

from moodwire import runtime
from moodwire.llm import arrays, blocks
from moodwire.llm.hilbert import token_hilbert_keys
from moodwire.llm.token_ids import ID_TYPE, shared_encoder

SEQUENCE_LENGTH = 2048
DOCS_PER_RANGE = 2_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text`` and split them into segments. Each token is in exactly one segment.

    A document consists of its token ids followed by ``separator_id``, ``doc_tokens`` in total. A segment holds
    ``length`` tokens from position ``start``, encoded as little-endian 32-bit ``ids``, and is placed at ``offset`` in
    sequence ``sequence_id`` (zero-based).

    Null or empty text yields only the separator. Duplicate rows and rows with a null id are packed like any other.
    Documents with the same ``curve_key`` are ordered by id.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = _tokenize(
        docs, Path(tokenizer_file).read_text(encoding="utf-8"), separator_id
    )
    with_positions = tokenized.join(
        _compute_token_offsets(tokenized).hint("shuffle_hash"), "row"
    )

    position = col("position")
    doc_end = col("position") + col("doc_tokens")
    size = lit(sequence_length)
    sequence_ids = sequence(
        call_function("div", position, size), call_function("div", doc_end - 1, size)
    )
    sequence_start = col("sequence_id") * size
    segment_start = greatest(position, sequence_start)
    start = segment_start - position
    length = least(doc_end, sequence_start + size) - segment_start
    ids = substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return with_positions.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "curve_key",
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus segment ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_segments = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("length")
    )
    ids = blocks.concat_binary(col("pieces.ids")).alias("ids")
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "length", ids, *boundary_cols)


def _tokenize(
    docs: DataFrame, tokenizer_definition: str, separator_id: int
) -> DataFrame:
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_block(texts: pa.Array) -> pa.StructArray:
        ids, offsets = shared_encoder(broadcast_definition.value).encode(texts)
        keys = token_hilbert_keys(ids, offsets)
        ids = np.insert(ids, offsets[1:], separator_id)
        offsets = offsets + np.arange(len(offsets))
        columns = [
            pa.array(keys),
            pa.array(np.diff(offsets)),
            arrays.to_binary_array(ids, offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["curve_key", "doc_tokens", "ids"])

    tokens = blocks.map_texts(
        "text", tokenize_block, "curve_key bigint, doc_tokens bigint, ids binary"
    )
    tokenized = runtime.spread(docs.select("doc_id", "text")).select(
        "doc_id", tokens.alias("tokens")
    )
    with_row_ids = tokenized.select(
        monotonically_increasing_id().alias("row"), "doc_id", "tokens.*"
    )
    return blocks.stage_table(with_row_ids, "token-ids")


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute the token offset of each ``row`` in curve order: its partition's base offset plus a local prefix sum."""
    sort_cols = "curve_key", "doc_id", "row"
    n_ranges = runtime.compute_task_count(
        tokenized.sparkSession, tokenized.count(), DOCS_PER_RANGE
    )
    partitioned = tokenized.select(*sort_cols, "doc_tokens").repartitionByRange(
        n_ranges, *sort_cols
    )
    partitioned = runtime.materialize(
        partitioned.withColumn("range", spark_partition_id())
    )

    n_tokens = col("doc_tokens")
    range_totals = partitioned.groupBy("range").agg(F.sum(n_tokens).alias("doc_tokens"))
    base_offsets = range_totals.select(
        "range",
        (F.sum(n_tokens).over(Window.orderBy("range")) - n_tokens).alias("base"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = col("base") + F.sum(n_tokens).over(running_window) - n_tokens
    return partitioned.join(
        runtime.broadcast_if_small(base_offsets, n_ranges), "range"
    ).select("row", position.alias("position"))
