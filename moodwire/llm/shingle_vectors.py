"""TF-IDF vectors over word shingles, using corpus-wide document frequencies and a single tokenization pass.

Each block of documents sends every distinct shingle once, with its count, to the bucket that owns it, so even a
shingle present in all documents costs one entry per block. Buckets respond only for shingles shared by multiple
documents. The rest can never contribute to an overlap, so a vector only needs their total weight. In a multi-stage
shuffle, each intermediate bucket aggregates its input, forwards it as a block would, and relays the responses back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from moodwire.llm import arrays, blocks
from moodwire.llm.routes import ShuffleStage, group_by_bucket, plan_shuffle_stages
from moodwire.llm.weighted_minhash import WeightedMinHash
from moodwire.llm.words import tokenize_lowercase, hash_strings

BUCKET_BYTES = 8 << 20

# The most common shingle keeps half the weight of the rarest. Without this floor, heavily duplicated text would lose
# its weight, and the largest duplicate clusters would be the ones that go undetected.
IDF_FLOOR = 0.5

# A message holds shingles with their counts and their indices in the block's sorted list. Each block also sends itself
# one message with its postings: the documents that contain each shingle, and the term frequencies.
_PACKED_COLUMNS = ("shingles", "counts", "places", "doc_ids", "holders", "repeats")
_MESSAGE_SCHEMA = ", ".join(
    ["bucket int, block bigint", *(f"{name} binary" for name in _PACKED_COLUMNS)]
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("block", pa.int64()),
        *((name, pa.binary()) for name in _PACKED_COLUMNS),
    ]
)
_VECTOR_SCHEMA = (
    "doc_id bigint, digest binary, total double, shared double, rarity double, n_shared int, shingles binary, "
    "weights binary, bands array<bigint>"
)
_VECTOR_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("digest", pa.binary()),
        *((name, pa.float64()) for name in ("total", "shared", "rarity")),
        ("n_shared", pa.int32()),
        ("shingles", pa.binary()),
        ("weights", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


def idf(doc_frequency: np.ndarray, n_docs: int) -> np.ndarray:
    """Return ``log(n / df) / log(n)``, rescaled to the range ``IDF_FLOOR`` to 1 for any corpus size."""
    return 1 - (1 - IDF_FLOOR) * np.log(doc_frequency) / np.log(max(n_docs, 2))


def shingle_vectors(
    docs: DataFrame, shingle_size: int, min_shared: float, minhash: WeightedMinHash
) -> DataFrame:
    """Build vectors for documents that have at least ``min_shared`` of their weight on shingles shared with others.

    No other document can reach that similarity threshold. Each vector has a unique ``vector_id``, its ``total`` and
    ``shared`` weight, its mean IDF as ``rarity``, the shared ``shingles`` (uint64) with their ``weights`` (float32),
    and the LSH ``bands`` of its signature. Identical vectors have the same ``digest``; among those, only the first by
    ``doc_id`` and ``vector_id`` is guaranteed to have the other columns populated.
    """
    n_docs, n_bytes = docs.agg(count("doc_id"), F.sum(octet_length("text"))).first()
    stages = plan_shuffle_stages(docs.sparkSession, n_bytes or 0, BUCKET_BYTES)
    texts = blocks.select_ordered_texts(docs, blocks.sanitize_text("text")).withColumn(
        "row", monotonically_increasing_id()
    )
    requests = blocks.map_blocks(
        texts,
        lambda block: _emit_block_messages(block, shingle_size, stages[0]),
        _MESSAGE_SCHEMA,
    )
    responses = _resolve_frequencies(requests, stages[1:])
    vectors = responses.groupBy("block").applyInArrow(
        lambda mail: _assemble_vectors(mail, n_docs, min_shared, minhash),
        _VECTOR_SCHEMA,
    )
    return blocks.stage_table(
        vectors.withColumn("vector_id", monotonically_increasing_id()),
        "shingle-vectors",
    )


def _resolve_frequencies(
    requests: DataFrame, remaining_stages: list[ShuffleStage]
) -> DataFrame:
    """Return the responses to the document frequency requests, passing the postings through."""
    if remaining_stages:
        requests = blocks.stage_table(requests, "shingle-reports")
        forwarded = group_by_bucket(requests).applyInArrow(
            lambda mail: _forward_requests(mail, remaining_stages[0]), _MESSAGE_SCHEMA
        )
        routing_columns = {
            "bucket": col("block").cast("int"),
            "block": lit(None).cast("bigint"),
        }
        requests = requests.unionByName(
            _resolve_frequencies(forwarded, remaining_stages[1:]).withColumns(
                routing_columns
            )
        )
    return group_by_bucket(requests).applyInArrow(_build_responses, _MESSAGE_SCHEMA)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle. Texts that are too short are padded to one shingle."""
    words = tokenize_lowercase(texts)
    offsets = arrays.sizes_to_offsets(np.maximum(words.sizes, shingle_size))
    word_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    word_hashes[arrays.concat_ranges(offsets[:-1], words.sizes)] = hash_strings(
        words.vocabulary
    )[words.codes]
    n_windows = len(word_hashes) - shingle_size + 1
    factors = arrays.mix64(np.arange(1, shingle_size + 1)) | np.uint64(1)
    hashes = sum(
        word_hashes[i : i + n_windows] * factor for i, factor in enumerate(factors)
    )
    counts = np.diff(offsets) - shingle_size + 1
    return hashes[arrays.concat_ranges(offsets[:-1], counts)], arrays.sizes_to_run_ids(
        counts
    )


def _pack_counts(shingles: np.ndarray, counts: np.ndarray, indices: np.ndarray) -> dict:
    sorted_columns = {
        "shingles": arrays.pack(shingles, ascending=True),
        "places": arrays.pack(indices, ascending=True),
    }
    return {"counts": arrays.pack(counts), **sorted_columns}


def _build_requests(
    shingles: np.ndarray, counts: np.ndarray, sender: int, stage: ShuffleStage
) -> Iterator[dict]:
    for bucket, indices in stage.deal(shingles, sender):
        yield {
            "bucket": bucket,
            "block": sender,
            **_pack_counts(shingles[indices], counts[indices], indices),
        }


def _emit_block_messages(
    block: pa.RecordBatch, shingle_size: int, stage: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    hashes, doc_indices = _hash_shingles(block["text"], shingle_size)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    postings, term_freqs = np.unique(
        shingle_indices << 32 | doc_indices, return_counts=True
    )
    counts = np.bincount(postings >> 32)
    block_id = block["row"][0].as_py()
    postings_message = {
        "bucket": stage.any_bucket(block_id),
        "block": block_id,
        "counts": arrays.pack(counts),
        "doc_ids": arrays.pack(block["doc_id"].to_numpy(), ascending=True),
        "holders": arrays.pack(postings & 0xFFFFFFFF),
        "repeats": arrays.pack(term_freqs),
    }
    yield pa.RecordBatch.from_pylist(
        [postings_message, *_build_requests(shingles, counts, block_id, stage)],
        _MESSAGE_ARROW_SCHEMA,
    )


def _split_by_not_null(mail: pa.Table, column: str) -> tuple[pa.Table, pa.Table]:
    """Split messages into those where ``column`` is non-null and those where it is null."""
    return mail.filter(mail[column].is_valid()), mail.filter(mail[column].is_null())


def _sum_shingle_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their summed counts, and the inverse index of each requested shingle."""
    shingles, inverse = np.unique(
        arrays.unpack_all(requests["shingles"], ascending=True), return_inverse=True
    )
    return (
        shingles,
        np.bincount(inverse, arrays.unpack_all(requests["counts"])),
        inverse,
    )


def _forward_requests(mail: pa.Table, stage: ShuffleStage) -> pa.Table:
    shingles, counts, _ = _sum_shingle_counts(_split_by_not_null(mail, "shingles")[0])
    return pa.Table.from_pylist(
        list(_build_requests(shingles, counts, mail["bucket"][0].as_py(), stage)),
        _MESSAGE_ARROW_SCHEMA,
    )


def _build_responses(mail: pa.Table) -> pa.Table:
    """Return each sender's shared shingle frequencies, from this bucket's sums or the next stage's responses."""
    count_messages, postings = _split_by_not_null(mail, "shingles")
    requests, resolved = _split_by_not_null(count_messages, "block")
    shingles, doc_freqs, inverse = _sum_shingle_counts(requests)
    doc_freqs[arrays.unpack_all(resolved["places"], ascending=True)] = (
        arrays.unpack_all(resolved["counts"])
    )
    shingles = shingles[inverse]
    doc_freqs = doc_freqs[inverse]
    responses, offset = [], 0
    for block_id, packed_indices in zip(
        requests["block"].to_pylist(), requests["places"].to_pylist()
    ):
        indices = arrays.unpack(packed_indices, ascending=True)
        shared = np.flatnonzero(doc_freqs[offset : offset + len(indices)] > 1)
        if len(shared):
            response = _pack_counts(
                shingles[offset + shared], doc_freqs[offset + shared], indices[shared]
            )
            responses.append({"block": block_id, **response})
        offset += len(indices)
    return pa.Table.from_pylist(
        [*postings.to_pylist(), *responses], _MESSAGE_ARROW_SCHEMA
    )


def _assemble_vectors(
    mail: pa.Table, n_docs: int, min_shared: float, minhash: WeightedMinHash
) -> pa.Table:
    """Build the vectors for one block from its postings and the responses of all buckets."""
    responses, postings = _split_by_not_null(mail, "shingles")
    counts, doc_indices, term_freqs = (
        arrays.unpack_all(postings[name]) for name in ("counts", "holders", "repeats")
    )
    doc_ids = arrays.unpack_all(postings["doc_ids"], ascending=True)
    resolved_indices = arrays.unpack_all(responses["places"], ascending=True)
    shingles = np.zeros(len(counts), dtype=np.uint64)
    doc_freqs = np.ones(len(counts))
    shingles[resolved_indices] = arrays.unpack_all(
        responses["shingles"], ascending=True
    ).view(np.uint64)
    doc_freqs[resolved_indices] = arrays.unpack_all(responses["counts"])

    shingle_indices = arrays.sizes_to_run_ids(counts)
    weights = (term_freqs * idf(doc_freqs, n_docs)[shingle_indices]).astype(np.float32)
    is_shared = (doc_freqs > 1)[shingle_indices]
    total = np.bincount(doc_indices, weights)
    shared = np.bincount(doc_indices, weights * is_shared)
    mean_idf = total / np.bincount(doc_indices, term_freqs)
    selected = np.flatnonzero(is_shared & (shared >= min_shared * total)[doc_indices])
    selected = selected[np.argsort(doc_indices[selected], kind="stable")]

    vectors, seen = [], set()
    for start, end in pairwise(arrays.run_boundaries(doc_indices[selected])):
        rows = selected[start:end]
        doc = doc_indices[selected[start]]
        elements = shingles[shingle_indices[rows]]
        element_weights = weights[rows]
        payload = {
            "shingles": elements.tobytes(),
            "weights": element_weights.tobytes(),
            "n_shared": len(rows),
        }
        if total[doc] > shared[doc]:
            # Represent all shingles unique to this document with a single document-specific element.
            elements = np.append(elements, arrays.mix64(~doc_ids[doc : doc + 1]))
            element_weights = np.append(
                element_weights, np.float32(total[doc] - shared[doc])
            )
        vector = {
            "doc_id": doc_ids[doc],
            "digest": xxhash.xxh3_128_digest(
                elements.tobytes() + element_weights.tobytes()
            ),
        }
        if vector["digest"] not in seen:
            seen.add(vector["digest"])
            bands = minhash.bands(minhash.signature(elements, element_weights))
            vector |= {
                "total": total[doc],
                "shared": shared[doc],
                "rarity": mean_idf[doc],
                "bands": bands,
                **payload,
            }
        vectors.append(vector)
    return pa.Table.from_pylist(vectors, _VECTOR_ARROW_SCHEMA)
