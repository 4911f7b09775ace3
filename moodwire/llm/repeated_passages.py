"""Remove passages duplicated from earlier documents, using a suffix array partitioned by anchor.

1. Split texts into segments (see ``segments``) and deduplicate them within each block, so a passage shared by a third
   of the corpus is shuffled once per block instead of once per document.
2. Partition the remaining segments into buckets by anchor. To avoid skew, segments with a hot anchor (one that occurs
   in many different contexts) are split into individual windows, which are partitioned by their own content hash.
3. Suffix-sort each bucket (see ``suffix_sort``). Among identical windows, keep those with the smallest document id.

Hashes only determine where a suffix is sorted. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    substring,
    zip_with,
)

from moodwire.llm import arrays, blocks
from moodwire.llm.routes import ShuffleStage, group_by_bucket, plan_shuffle_stages
from moodwire.llm.segments import ANCHOR_BYTES, Segments, concat_with_padding

WINDOW_BYTES = 50
BUCKET_BYTES = 8 << 20

# A message with null content carries spans that are already known to be duplicates.
_MESSAGE_SCHEMA = "bucket int, doc_id binary, position binary, size binary, anchor binary, content binary"
_PACKED_COLUMNS = ("doc_id", "position", "size", "anchor", "content")
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [("bucket", pa.int32()), *((name, pa.binary()) for name in _PACKED_COLUMNS)]
)

# An anchor is hot if it fills a quarter of a bucket. The sample is sized to contain such an anchor about 32 times.
_HOT_ANCHORS_PER_BUCKET = 4
_SAMPLES_PER_HOT_ANCHOR = 32
_MIN_HOT_ANCHOR_FREQUENCY = 1_000
MAX_HOT_ANCHORS = 1 << 22

# Document ids, positions and sizes.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_SPANS: Spans = (np.zeros(0, np.int64),) * 3


def repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that repeat ``window`` bytes of a document with a smaller id.

    Spans are the maximal duplicated byte ranges, as sorted ``start`` and exclusive ``end`` offsets in the UTF-8 text.
    ``bucket_bytes`` controls how much text a task sorts at a time; it does not affect the result.
    """
    if window < ANCHOR_BYTES:
        raise ValueError(f"the window must have at least {ANCHOR_BYTES} bytes")
    spark = docs.sparkSession
    n_bytes = blocks.total_text_bytes(docs)
    stages = plan_shuffle_stages(spark, n_bytes, bucket_bytes)
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(docs, window, n_bytes, stages[-1].n_ranges)
    )

    def partition_block(block: pa.RecordBatch) -> list[pa.RecordBatch]:
        return _partition_segments(
            _segment_block(block, window),
            _EMPTY_SPANS,
            block["doc_id"][0].as_py(),
            stages[0],
            hot_anchors.value,
        ).to_batches()

    def apply_shuffle_stage(messages: DataFrame, stage: ShuffleStage) -> DataFrame:
        return group_by_bucket(messages).applyInArrow(
            lambda bucket: _partition_segments(
                *_open(bucket, window),
                bucket["bucket"][0].as_py(),
                stage,
                hot_anchors.value,
            ),
            _MESSAGE_SCHEMA,
        )

    messages = blocks.map_blocks(
        blocks.select_ordered_texts(docs, _to_utf8_bytes("text")),
        partition_block,
        _MESSAGE_SCHEMA,
    )
    duplicate_spans = group_by_bucket(
        reduce(apply_shuffle_stage, stages[1:], messages)
    ).applyInArrow(
        lambda bucket: _sort_bucket(*_open(bucket, window)),
        "doc_id bigint, start int, end int",
    )
    sorted_spans = duplicate_spans.repartition("doc_id").sortWithinPartitions("doc_id")
    spans = sorted_spans.mapInArrow(
        _group_spans_by_document,
        "doc_id bigint, spans array<struct<start: int, end: int>>",
    )
    return blocks.stage_table(spans, "repeated-spans")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``doc_id`` and ``text``.

    Duplicates are detected on the original input and never cross document boundaries; repeats within a single document
    are ignored. ``kept`` is binary because a span can end inside a multi-byte character. Nothing is removed from null,
    empty or short texts. Rows with the same id count as one document: duplicate rows get the same result and are not
    deduplicated against each other. Rows with a null id are excluded from matching and keep their full text.
    """
    spans = repeated_spans(docs, window, bucket_bytes)
    joined = docs.select("doc_id", _to_utf8_bytes("text").alias("text")).join(
        spans, "doc_id", "left"
    )
    removed_spans = coalesce("spans", array())
    n_bytes = octet_length("text")
    starts = array_prepend(removed_spans["end"], 0)
    ends = array_append(removed_spans["start"], n_bytes)
    pieces = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    deduplicated_text = blocks.concat_binary(pieces)
    return joined.select(
        "doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        removed_spans.alias("spans"),
        deduplicated_text.alias("kept"),
    )


def _to_utf8_bytes(column_name: str) -> Column:
    return coalesce(col(column_name).cast("binary"), lit(b""))


def _segment_block(block: pa.RecordBatch, window: int) -> Segments:
    return Segments.cut(block["doc_id"].to_numpy(), block["text"].to_pylist(), window)


def _find_hot_anchors(
    docs: DataFrame, window: int, n_bytes: int, n_buckets: int
) -> np.ndarray:
    """Return the sorted hashes of the most frequent anchors in a sample. Used only for load balancing."""
    n_segments = 2 * n_bytes / (window - ANCHOR_BYTES + 2)
    hot_threshold = max(
        n_segments / n_buckets / _HOT_ANCHORS_PER_BUCKET, _MIN_HOT_ANCHOR_FREQUENCY
    )

    def extract_anchors(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"anchor": _segment_block(block, window).anchor_hashes().view(np.int64)}
        )

    sample = blocks.select_ordered_texts(
        docs.sample(_SAMPLES_PER_HOT_ANCHOR / hot_threshold, seed=0),
        _to_utf8_bytes("text"),
    )
    counts = (
        blocks.map_blocks(sample, extract_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = counts.filter(col("count") >= _SAMPLES_PER_HOT_ANCHOR).orderBy(
        desc("count"), "anchor"
    )
    return np.sort(
        hot_anchors.limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _segments_to_spans(segments: Segments) -> Spans:
    return segments.doc_id, segments.position, segments.size


def _merge_spans(parts: Iterable[Spans]) -> Spans:
    """Sort the spans and merge those that overlap or are adjacent."""
    doc_id, position, size = map(np.concatenate, zip(*parts))
    doc_ids, doc_indices = np.unique(doc_id, return_inverse=True)
    starts, ends = arrays.merge_intervals(
        (doc_indices << 32) + position, (doc_indices << 32) + position + size
    )
    return doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends - starts


def _build_message(bucket: int, spans: Spans) -> dict:
    doc_id, position, size = spans
    packed = {
        "doc_id": arrays.pack(doc_id, ascending=True),
        "position": arrays.pack(position),
    }
    return {"bucket": bucket, "size": arrays.pack(size), **packed}


def _unpack_spans(messages: pa.Table) -> Spans:
    doc_id = arrays.unpack_all(messages["doc_id"], ascending=True)
    return (
        doc_id,
        arrays.unpack_all(messages["position"]),
        arrays.unpack_all(messages["size"]),
    )


def _partition_segments(
    segments: Segments,
    known_duplicates: Spans,
    sender: int,
    stage: ShuffleStage,
    hot_anchors: np.ndarray,
) -> pa.Table:
    originals, duplicates = segments.split_off_copies()
    anchors = originals.anchor_hashes()
    is_hot = np.searchsorted(hot_anchors, anchors) < np.searchsorted(
        hot_anchors, anchors, side="right"
    )
    windows, duplicate_windows = originals[is_hot].windows().split_off_copies()
    messages = [
        _build_message(
            stage.any_bucket(sender),
            _merge_spans(
                [
                    known_duplicates,
                    _segments_to_spans(duplicates),
                    _segments_to_spans(duplicate_windows),
                ]
            ),
        )
    ]
    for outgoing, hashes in (originals[~is_hot], anchors[~is_hot]), (
        windows,
        windows.first_window_hashes(),
    ):
        for bucket, rows in stage.deal(hashes, sender):
            bucket_segments = outgoing[rows]
            payload = {
                "anchor": arrays.pack(bucket_segments.anchor),
                "content": arrays.compress(bucket_segments.content()),
            }
            messages.append(
                _build_message(bucket, _segments_to_spans(bucket_segments)) | payload
            )
    return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _open(messages: pa.Table, window: int) -> tuple[Segments, Spans]:
    duplicate_messages = messages.filter(messages["content"].is_null())
    segment_messages = messages.drop_null()
    doc_id, position, size = _unpack_spans(segment_messages)
    text = concat_with_padding(
        [arrays.decompress(content.as_py()) for content in segment_messages["content"]],
        window,
    )
    start = arrays.sizes_to_offsets(size)[:-1]
    anchor = arrays.unpack_all(segment_messages["anchor"])
    return Segments(text, window, start, size, anchor, doc_id, position), _unpack_spans(
        duplicate_messages
    )


def _sort_bucket(segments: Segments, known_duplicates: Spans) -> pa.Table:
    doc_id, start, size = _merge_spans(
        [known_duplicates, *map(_segments_to_spans, segments.repeats())]
    )
    return pa.table(
        {
            "doc_id": doc_id,
            "start": start.astype(np.int32),
            "end": (start + size).astype(np.int32),
        }
    )


def _group_spans_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge spans into one row per document. The input must be sorted by ``doc_id``."""
    pending_spans = _EMPTY_SPANS
    for batch in batches:
        doc_id, start, end = (column.to_numpy() for column in batch.columns)
        spans = _merge_spans([pending_spans, (doc_id, start, end - start)])
        n_complete = np.searchsorted(spans[0], doc_id[-1])
        pending_spans = tuple(column[n_complete:] for column in spans)
        yield _build_span_batch(*(column[:n_complete] for column in spans))
    yield _build_span_batch(*pending_spans)


def _build_span_batch(
    doc_id: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.RecordBatch:
    boundaries = arrays.run_boundaries(doc_id)
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), (start + size).astype(np.int32)], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[boundaries[:-1]],
            "spans": pa.ListArray.from_arrays(boundaries, spans),
        }
    )
