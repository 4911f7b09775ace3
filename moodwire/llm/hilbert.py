"""Hilbert curve sort keys that cluster similar documents together."""

from __future__ import annotations

import numpy as np

from moodwire.llm import arrays

DIMENSIONS = 6
BITS = 10
HASH_BUCKETS = 256

_PROJECTION_MATRIX = np.random.default_rng(0).choice(
    [-1.0, 1.0], size=(HASH_BUCKETS, DIMENSIONS)
)
_WEIGHT_STEPS = 64
# A logistic function with this slope approximates the standard normal CDF.
_NORMAL_SLOPE = 1.702


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004). The key must fit in 63 bits."""
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    for bit in bit_masks:
        for axis in axes:
            is_set = axis & bit != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [np.where(axes[-1] & bit, bit - 1, 0) for bit in (*bit_masks, 1)]
    )
    keys = np.zeros(len(coords), dtype=np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def token_hilbert_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Hilbert key of each document's token ids, delimited by ``offsets``.

    Token ids are counted with feature hashing, and the square roots of the counts are centered and randomly projected
    onto a few dimensions. The coordinates are approximately normal, so the normal CDF spreads them evenly over the
    grid. Weights are rounded to integers so that sums are exact and a key is independent of the rest of its block.
    """
    n_docs = len(offsets) - 1
    bucket_by_id = (
        arrays.mix64(np.arange(token_ids.max(initial=0) + 1)) % np.uint64(HASH_BUCKETS)
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(n_docs) * HASH_BUCKETS, np.diff(offsets))
        + bucket_by_id[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=n_docs * HASH_BUCKETS).reshape(
        n_docs, HASH_BUCKETS
    )
    vectors = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
    vectors -= np.rint(vectors.mean(axis=1, keepdims=True))
    projected = (
        vectors
        @ _PROJECTION_MATRIX
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    coords = (1 << BITS) / (1 + np.exp(-_NORMAL_SLOPE * projected))
    return hilbert_keys(np.minimum(coords, (1 << BITS) - 1), BITS)
