"""Split JSON documents of any size and formatting into small fragments that can be parsed in parallel.

A document is an object of sections, and each section is an object with many entries. It arrives in pieces split at
arbitrary offsets, even inside a string or an escape sequence. Three passes turn the pieces into fragments:

1. For each piece and each possible lexer start state (outside a string, inside one, after a backslash), compute the
   end state and the change in nesting depth. Chaining these transitions gives each piece's actual start state.
2. Split each piece at its first comma between two entries. The text before that comma joins the previous piece.
3. Wrap each run (the text between two splits) with the header of the section it starts in and the closing brackets of
   the one it ends in. All fragments are valid JSON if and only if the document is, and each entry appears exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from moodwire import runtime

CHUNKS_PER_PIECE = 128
FIELDS_PER_PIECE = 1 << 15

_STATES = _OUTSIDE, _IN_STRING, _AFTER_BACKSLASH = range(3)
_ENTRY_DEPTH = 2
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_ENTRY_SEPARATOR = re.compile(rb'(?:\}|null)[ \t\r\n]*+(,)[ \t\r\n]*+"')
_DEPTH_DELTAS = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(256)], dtype=np.int8
)


def _concat_ordered(sort_key: Column | str, text: Column | str) -> Column:
    """Return an aggregate that concatenates ``text`` values in ``sort_key`` order."""
    parts = sort_array(collect_list(struct(sort_key, concat(text).alias("part"))))
    return array_join(parts["part"], "").alias("text")


def merge_chunks_into_pieces(chunks_df: DataFrame) -> DataFrame:
    """Merge (``document``, ``chunk_no``, ``chunk``) rows into larger (``document``, ``piece_no``, ``text``) rows."""
    piece_no = (col("chunk_no") - pmod("chunk_no", lit(CHUNKS_PER_PIECE))).alias(
        "piece_no"
    )
    return chunks_df.groupBy("document", piece_no).agg(
        _concat_ordered("chunk_no", "chunk")
    )


def read_file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read one file as the pieces of document 0. Splitting on commas lets even a single line be read in parallel."""
    raw_df = spark.read.text(path, lineSep=",")
    if len(raw_df.inputFiles()) != 1:
        raise ValueError(f"{path} is not one file")
    block_start = col("_metadata.file_block_start")
    row_id = monotonically_increasing_id()
    fields_df = raw_df.select(
        block_start.alias("block"),
        "_metadata.file_size",
        row_id.alias("place"),
        "value",
    )
    piece_no = array("block", floor(col("place") / FIELDS_PER_PIECE)).alias("piece_no")
    text = _concat_ordered("place", concat("value", lit(",")))
    df = runtime.materialize(fields_df.groupBy(piece_no, "file_size").agg(text))

    # A comma was also appended to the last field. Strip it unless the file really ends with one.
    last_piece, ends_with_comma = df.agg(
        F.max("piece_no"), F.sum(octet_length("text")) == F.max("file_size")
    ).first()
    has_extra_comma = (col("piece_no") == lit(last_piece)) & lit(not ends_with_comma)
    text = left("text", length("text") - has_extra_comma.cast("int"))
    return df.select(
        lit(0).cast("bigint").alias("document"), "piece_no", text.alias("text")
    )


def split_into_fragments(df: DataFrame) -> DataFrame:
    """Convert pieces (``document``, a sortable ``piece_no``, ``text``) into fragments (``document``, ``payload``)."""
    runtime.add_library_to_worker_path(df.sparkSession)
    keys = ["document", "piece_no"]
    window = Window.partitionBy("document").orderBy("piece_no")
    key_schema = (
        f"document bigint, piece_no {df.schema['piece_no'].dataType.simpleString()}"
    )

    def join_lookup(left_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return left_df.join(runtime.broadcast_if_small(lookup_df), keys)

    scan_udf = arrow_udf(_compute_state_transitions, "array<array<bigint>>")
    df = runtime.materialize(df.withColumn("text", col("text").cast("binary")))
    summary_df = (
        df.select(*keys, scan_udf("text").alias("effects"))
        .repartition("document")
        .sortWithinPartitions(*keys)
    )
    states_df = join_lookup(
        df,
        summary_df.mapInArrow(
            _resolve_start_states, f"{key_schema}, state bigint, depth bigint"
        ),
    )

    splits_df = states_df.select(
        *keys,
        arrow_udf(_find_first_split_offsets, "int")("text", "state", "depth").alias(
            "cut"
        ),
    )
    split_offset = col("cut")
    n_splits = col("n_cuts")
    head = struct(
        (n_splits - 1).alias("run"), substring("text", 1, split_offset).alias("part")
    )
    tail = struct(
        n_splits.alias("run"),
        substr("text", coalesce(split_offset + 2, lit(1))).alias("part"),
    )
    parts_df = join_lookup(
        df, splits_df.withColumn("n_cuts", count("cut").over(window))
    )
    parts_df = parts_df.select(*keys, inline(array(head, tail))).dropna()
    runs = parts_df.groupBy("document", "run").agg(
        _concat_ordered("piece_no", col("part").cast("string"))
    )
    runs = runtime.materialize(runs.withColumnRenamed("run", "piece_no"))

    last_header = arrow_udf(_find_last_section_headers, "binary")(
        col("text").cast("binary"), col("piece_no") > 0
    )
    active_header = last(last_header.cast("string"), ignorenulls=True).over(window)
    suffix = when(lead("piece_no").over(window).isNull(), "").when(
        col("open").endswith("["), "]}"
    )
    envelopes_df = runs.select(*keys, active_header.alias("open")).select(
        *keys,
        concat(lit("{"), lag("open").over(window)).alias("before"),
        suffix.otherwise("}}").alias("after"),
    )
    return join_lookup(runs, envelopes_df).select(
        "document", concat_ws("", "before", "text", "after").alias("payload")
    )


def _scan(text: bytes, state: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a mask of the bytes outside strings, the cumulative depth change at each byte, and the end state."""
    masked_text = _ESCAPE.sub(
        b"__", b"\\" + text if state == _AFTER_BACKSLASH else b"_" + text
    )
    characters = np.frombuffer(masked_text, dtype=np.uint8)
    is_outside = np.logical_xor.accumulate(characters == ord('"')) == (
        state != _OUTSIDE
    )
    depths = np.cumsum(_DEPTH_DELTAS[characters] * is_outside, dtype=np.int32)
    end_state = (
        _OUTSIDE
        if is_outside[-1]
        else _AFTER_BACKSLASH if masked_text.endswith(b"\\") else _IN_STRING
    )
    return is_outside[1:], depths[1:], end_state


def _compute_state_transitions(texts: pa.Array) -> pa.Array:
    def compute_transition(text: bytes, state: int) -> list[int]:
        _, depths, end_state = _scan(text, state)
        return [end_state, depths[-1] if text else 0]

    transitions = [
        [compute_transition(text.as_py(), state) for state in _STATES] for text in texts
    ]
    return pa.array(transitions, pa.list_(pa.list_(pa.int64())))


def _resolve_start_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_document, state, depth = None, _OUTSIDE, 0
    for batch in batches:
        states, depths = [], []
        for document, transitions in zip(
            batch["document"].to_pylist(), batch["effects"].to_pylist()
        ):
            if document != current_document:
                current_document = document
                state = _OUTSIDE
                depth = 0
            states.append(state)
            depths.append(depth)
            state, depth = transitions[state][0], depth + transitions[state][1]
        keys = {name: batch[name] for name in ("document", "piece_no")}
        yield pa.record_batch({**keys, "state": states, "depth": depths})


def _find_first_split_offsets(
    texts: pa.Array, states: pa.Array, start_depths: pa.Array
) -> pa.Array:
    def find_first_split(text: bytes, state: int, start_depth: int) -> int | None:
        is_outside, depths, _ = _scan(text, state)
        comma_offsets = (match.start(1) for match in _ENTRY_SEPARATOR.finditer(text))
        return next(
            (
                i
                for i in comma_offsets
                if is_outside[i] and depths[i] == _ENTRY_DEPTH - start_depth
            ),
            None,
        )

    return pa.array(
        map(
            find_first_split,
            texts.to_pylist(),
            states.to_pylist(),
            start_depths.to_pylist(),
        ),
        pa.int32(),
    )


def _find_last_section_headers(runs: pa.Array, starts_in_section: pa.Array) -> pa.Array:
    """Return the last section header (key, colon and opening bracket) in each run, or null if there is none."""

    def find_last_header(text: bytes, is_in_section: bool) -> bytes | None:
        is_outside, depths, _ = _scan(text, _OUTSIDE)
        depths = depths + _ENTRY_DEPTH * is_in_section
        characters = np.frombuffer(text, dtype=np.uint8)
        brackets = np.flatnonzero(
            is_outside & (depths == _ENTRY_DEPTH) & (_DEPTH_DELTAS[characters] > 0)
        )
        if not len(brackets):
            return None
        precedes_key = is_outside & (depths == 1) & np.isin(characters, list(b"{,"))
        return text[
            np.flatnonzero(precedes_key[: brackets[-1]]).max(initial=-1)
            + 1 : brackets[-1]
            + 1
        ]

    return pa.array(
        map(find_last_header, runs.to_pylist(), starts_in_section.to_pylist()),
        pa.binary(),
    )
