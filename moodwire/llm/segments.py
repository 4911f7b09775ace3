"""Split texts into overlapping segments so that duplicate windows can be found without a global suffix sort.

A window's anchor is its minimizer: the 16-byte substring with the smallest hash. Identical windows have identical
anchors, so suffixes only need to be sorted against those with the same anchor. Consecutive windows usually share an
anchor; a segment is one such run of windows, stored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from moodwire.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_boundaries,
)
from moodwire.llm.suffix_sort import PADDING, uint64_view, suffix_ranks

ANCHOR_BYTES = 16

_WINDOWS_PER_SCAN = 1 << 15
_WINDOWS_PER_SORT = 1 << 18
_POSITION_BITS = np.uint64((1 << 24) - 1)
# Odd multipliers for the two halves of an anchor.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def concat_with_padding(parts: list, window: int) -> bytes:
    """Concatenate ``parts`` and zero-pad the result so that a full segment can be read from any position."""
    return b"".join([*parts, bytes(2 * window + PADDING)])


@dataclass(frozen=True)
class Segments:
    """Slices of ``text``, each with its ``position`` in its document and the ``anchor`` offset within the slice."""

    text: bytes
    window: int
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray

    @classmethod
    def cut(cls, doc_ids: np.ndarray, texts: list[bytes], window: int) -> Segments:
        """Split texts into segments that cover every window exactly once."""
        offsets = sizes_to_offsets([len(text) for text in texts])
        text = concat_with_padding(texts, window)
        anchors = _anchor_positions(text, offsets[-1], window)
        n_partial_windows = np.minimum(np.diff(offsets), window - 1)
        anchors[concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)] = -1
        boundaries = run_boundaries(anchors)
        is_valid = anchors[boundaries[:-1]] >= 0
        start = boundaries[:-1][is_valid]
        size = np.diff(boundaries)[is_valid] + window - 1
        doc_indices = np.searchsorted(offsets, start, side="right") - 1
        return cls(
            text,
            window,
            start,
            size,
            anchors[start] - start,
            doc_ids[doc_indices],
            start - offsets[doc_indices],
        )

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, rows: np.ndarray | slice) -> Segments:
        columns = self.start, self.size, self.anchor, self.doc_id, self.position
        return Segments(self.text, self.window, *(column[rows] for column in columns))

    def content(self) -> np.ndarray:
        """Return the concatenated bytes of all segments."""
        max_size = 2 * self.window - ANCHOR_BYTES
        in_segment = np.tri(max_size + 1, max_size, -1, dtype=bool)[self.size]
        return sliding_window_view(np.frombuffer(self.text, dtype=np.uint8), max_size)[
            self.start
        ][in_segment]

    def windows(self) -> Segments:
        """Explode the segments into one segment per window."""
        counts = self.size - self.window + 1
        parents = self[sizes_to_run_ids(counts)]
        offsets = concat_ranges(0, counts)
        size = np.full(len(offsets), self.window)
        columns = (
            parents.start + offsets,
            size,
            parents.anchor - offsets,
            parents.doc_id,
            parents.position + offsets,
        )
        return Segments(self.text, self.window, *columns)

    def anchor_hashes(self) -> np.ndarray:
        return self._hashes(self.start + self.anchor, ANCHOR_BYTES)

    def first_window_hashes(self) -> np.ndarray:
        return self._hashes(self.start, self.window)

    def _hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        text_u64 = uint64_view(self.text, "<")
        hashes = np.uint64(size)
        for offset in (*range(0, size - 8, 8), size - 8):
            hashes = mix64(text_u64[starts + offset] ^ hashes)
        return hashes

    def split_off_copies(self) -> tuple[Segments, Segments]:
        """Split the segments into originals and duplicates using a suffix array.

        A segment is a duplicate if a document with a smaller id has the same segment.
        """
        buckets = self.anchor_hashes() + self.anchor.astype(np.uint64)
        rows = self._shared_between_documents(buckets)
        starts = self.start[rows]
        doc_ids = self.doc_id[rows]
        ranks = suffix_ranks(self.text, starts, starts + self.size[rows], buckets[rows])
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = np.zeros(len(self), dtype=bool)
        is_duplicate[rows] = doc_ids > min_doc_ids[ranks]
        return self[~is_duplicate], self[is_duplicate]

    def repeats(self) -> Iterator[Segments]:
        """Yield content duplicated from documents with smaller ids: whole segments first, then windows of the rest."""
        originals, duplicates = self.split_off_copies()
        yield duplicates
        hashes = originals.anchor_hashes()
        rows = originals._shared_between_documents(hashes)
        n_batches = math.ceil(
            (originals.size[rows] - self.window + 1).sum() / _WINDOWS_PER_SORT
        )
        batch_ids = mix64(hashes[rows]) % np.uint64(max(n_batches, 1))
        for batch_id in range(n_batches):
            yield originals[rows[batch_ids == batch_id]].windows().split_off_copies()[1]

    def _shared_between_documents(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of rows whose key occurs in multiple documents, sorted by key."""
        order = np.argsort(keys)
        boundaries = run_boundaries(keys[order])
        doc_ids = self.doc_id[order]
        is_shared = np.minimum.reduceat(doc_ids, boundaries[:-1]) < np.maximum.reduceat(
            doc_ids, boundaries[:-1]
        )
        return order[np.repeat(is_shared, np.diff(boundaries))]


def _anchor_positions(text: bytes, n_windows: int, window: int) -> np.ndarray:
    """Return the start offset of each window's anchor. Hash ties resolve to the leftmost substring."""
    text_u64 = uint64_view(text, "<")
    n_candidates = window - ANCHOR_BYTES + 1
    positions = np.arange(_WINDOWS_PER_SCAN + n_candidates, dtype=np.uint64)
    anchors = np.empty(n_windows, dtype=np.int32)
    for start in range(0, n_windows, _WINDOWS_PER_SCAN):
        end = min(start + _WINDOWS_PER_SCAN, n_windows) + n_candidates - 1
        hashes = (
            text_u64[start:end] * _HASH_MULTIPLIERS[0]
            + text_u64[start + 8 : end + 8] * _HASH_MULTIPLIERS[1]
        )
        rolling_min = hashes & ~_POSITION_BITS | positions[: end - start]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchors[start : start + len(rolling_min)] = (
            rolling_min & _POSITION_BITS
        ) + np.uint64(start)
    return anchors
