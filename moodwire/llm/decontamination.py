"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces. Each edit affects at most one piece, so by the
pigeonhole principle every occurrence contains an exact match of some piece. A sorted index of piece hashes finds these
candidates in one scan, and Myers' bit-parallel algorithm (1999) computes the edit distance around them. There are no
false negatives within the edit budget.

Edit distance is measured in words, ignoring case and punctuation, so reformatting an item does not count as an edit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode_outer,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from moodwire import runtime
from moodwire.llm import arrays, blocks
from moodwire.llm.words import tokenize_alphanumeric

ERROR_RATE = 0.2

# Size of the benchmark shard searched in one corpus scan. A shard's index is about as large as its text.
SHARD_BYTES = 32 << 20

# Longer pieces are keyed by a prefix of this many words, so a scan only has to try a few key lengths.
_KEY_WORDS = 8
# Out-of-vocabulary code, for words that appear in no benchmark item.
_UNKNOWN = -1

_MATCHES = "array<struct<edits: int, item_id: bigint>>"
_ARROW_MATCHES = pa.list_(pa.struct([("edits", pa.int32()), ("item_id", pa.int64())]))


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is stored as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_plus, vert_minus = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & last_row_mask) - bool(horiz_minus & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & full_mask
        vert_minus = horiz_plus << 1 & diag_zero & full_mask
    return min_distance


def _extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Update the hash of each word sequence with its next word code."""
    return arrays.mix64(hashes + (codes + 1).astype(np.uint64))


class PieceIndex:
    """Index of tokenized benchmark items, with their pieces sorted by hash.

    Hashes only identify candidate positions. Matches are verified against the item's words.
    """

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, error_rate: float
    ):
        self.item_ids = list(item_ids)
        self.items = tokenize_alphanumeric(texts)
        self.budgets = (error_rate * self.items.sizes).astype(np.int64)
        n_pieces = np.where(self.items.sizes > 0, self.budgets + 1, 0)
        item_idx = arrays.sizes_to_run_ids(n_pieces)
        piece_idx = arrays.concat_ranges(0, n_pieces)
        starts, ends = (
            self.items.sizes[item_idx] * idx // n_pieces[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )
        lengths = np.minimum(ends - starts, _KEY_WORDS)
        positions = self.items.offsets[item_idx] + starts
        self.key_lengths = set(np.unique(lengths).tolist())

        keys = np.zeros(len(positions), dtype=np.uint64)
        for word_idx in range(_KEY_WORDS):
            is_active = lengths > word_idx
            keys[is_active] = _extend_hashes(
                keys[is_active], self.items.codes[positions[is_active] + word_idx]
            )
        order = np.argsort(keys)
        self.key_edges = arrays.run_boundaries(keys[order])
        self.keys = keys[order[self.key_edges[:-1]]]
        self.pieces = np.column_stack([item_idx, starts])[order].astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        codes = (
            pc.index_in(words.vocabulary, self.items.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()[words.codes]
        )
        # Append an out-of-vocabulary sentinel to each text so pieces cannot match across text boundaries.
        codes = np.insert(codes, words.offsets[1:], _UNKNOWN)
        offsets = words.offsets + np.arange(len(words.offsets))
        positions, key_indices = self._piece_hits(codes)
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        order = np.lexsort((key_indices, text_indices))
        matches = [()] * len(texts)
        for run_start, run_end in pairwise(arrays.run_boundaries(text_indices[order])):
            hits = order[run_start:run_end]
            text_idx = text_indices[order[run_start]]
            start, end = offsets[text_idx : text_idx + 2]
            matches[text_idx] = list(
                self._matches(
                    codes[start:end], positions[hits] - start, key_indices[hits]
                )
            )
        return pa.array(matches, _ARROW_MATCHES)

    def _piece_hits(self, codes: np.ndarray) -> np.ndarray:
        """Return the start positions and key indices of piece hits. Only runs of in-vocabulary words are hashed."""
        positions = np.flatnonzero(codes != _UNKNOWN)
        hits = [np.zeros((2, 0), dtype=np.int64)]
        hashes = np.zeros(len(positions), dtype=np.uint64)
        for length in range(1, max(self.key_lengths, default=0) + 1):
            hashes = _extend_hashes(hashes, codes[positions + length - 1])
            if length in self.key_lengths:
                key_indices = np.searchsorted(self.keys, hashes)
                is_hit = self.keys.take(key_indices, mode="clip") == hashes
                hits.append(np.stack([positions[is_hit], key_indices[is_hit]]))
            is_active = codes[positions + length] != _UNKNOWN
            positions = positions[is_active]
            hashes = hashes[is_active]
        return np.hstack(hits)

    def _matches(
        self, codes: np.ndarray, places: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[int, int | None]]:
        """Verify one text's hits, which must be sorted by key. Items with a common piece share one position array."""
        hits_by_item = defaultdict(list)
        for run_start, run_end in pairwise(arrays.run_boundaries(keys)):
            positions, pieces = places[run_start:run_end], slice(
                *self.key_edges[keys[run_start] : keys[run_start] + 2]
            )
            for item_idx, piece_start in self.pieces[pieces].tolist():
                hits_by_item[item_idx].append((positions, piece_start))
        for item_idx, hits in hits_by_item.items():
            item, budget = (
                self.items.codes[slice(*self.items.offsets[item_idx : item_idx + 2])],
                self.budgets[item_idx],
            )
            starts = np.concatenate(
                [positions - piece_start for positions, piece_start in hits]
            )
            windows = arrays.merge_intervals(
                np.maximum(starts - budget, 0), starts + len(item) + budget
            )
            edits = min(
                min_substring_edit_distance(item.tolist(), codes[start:end].tolist())
                for start, end in zip(*windows)
            )
            if edits <= budget:
                yield edits, self.item_ids[item_idx]


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and ``matches``, sorted by edit distance.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. A match holds the ``edits``
    and ``item_id`` of an item found in the text with at most ``error_rate`` edits per word. Items without words never
    match, and duplicate items are reported once. Null or empty texts are not contaminated. Duplicate rows and rows
    with a null id are checked like any other.
    """
    texts = runtime.spread(docs.select("doc_id", "text"))
    match_cols = _build_shard_match_columns(benchmark, error_rate)
    if len(match_cols) == 1:
        with_matches = texts.withColumn("matches", match_cols[0])
    else:
        hits = _find_matches(texts, match_cols)
        with_matches = texts.join(
            hits, _digest(texts["text"]) == hits["digest"], "left"
        )
    matches = sort_array(coalesce("matches", array()))
    return with_matches.select(
        "doc_id", (size(matches) > 0).alias("contaminated"), matches.alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    match_cols = _build_shard_match_columns(benchmark, error_rate)
    if len(match_cols) == 1:
        return docs.filter(size(match_cols[0]) == 0)
    hits = _find_matches(docs, match_cols)
    return docs.join(hits, _digest(docs["text"]) == hits["digest"], "left_anti")


def _build_shard_match_columns(benchmark: DataFrame, error_rate: float) -> list[Column]:
    """Build one column of matches in ``text`` per benchmark shard. Sharding limits the size of each broadcast."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), blocks.sanitize_text("text").alias("text")
    )
    n_shards = max(1, math.ceil(blocks.total_text_bytes(items) / SHARD_BYTES))

    def build_match_column(shard_idx: int) -> Column:
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_idx)
            .distinct()
            .toArrow()
        )
        index = PieceIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), error_rate
        )
        broadcast_index = benchmark.sparkSession.sparkContext.broadcast(index)
        return blocks.map_texts(
            "text", lambda texts: broadcast_index.value.search(texts), _MATCHES
        )

    return list(map(build_match_column, range(n_shards)))


def _digest(text: Column | str) -> Column:
    return sha2(text, 256)


def _find_matches(docs: DataFrame, match_cols: list[Column]) -> DataFrame:
    """Collect ``matches`` by ``digest`` for contaminated texts. Scan once per shard so no task loads two shards."""
    scans = (
        docs.select(_digest("text").alias("digest"), explode_outer(col).alias("match"))
        for col in match_cols
    )
    hits = (
        reduce(DataFrame.union, scans)
        .dropna()
        .groupBy("digest")
        .agg(collect_set("match").alias("matches"))
    )
    return runtime.materialize(hits)
