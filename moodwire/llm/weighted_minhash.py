"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from moodwire.llm.arrays import mix64

_ELEMENTS_PER_STEP = 256
_HASHED_BYTES = 4
_UNIFORMS_PER_SAMPLE = 5
_UNIFORM_STEP = np.float32(1 / 65536)


@lru_cache(maxsize=2)
def _tabulation_tables(n_samples: int, seed: int) -> np.ndarray:
    shape = (_HASHED_BYTES, _UNIFORMS_PER_SAMPLE, 256, n_samples)
    return np.random.default_rng(seed).integers(1 << 16, size=shape, dtype=np.uint16)


@dataclass(frozen=True)
class WeightedMinHash:
    """MinHash for weighted sets, where the per-sample collision probability equals the weighted Jaccard similarity.

    With the defaults, a pair shares a band with probability 0.9996 at similarity 0.8, and 0.05 at similarity 0.3.
    """

    n_bands: int = 20
    samples_per_band: int = 5
    seed: int = 0

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.samples_per_band

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one set's signature. Each sample hashes an element and its level. ``elements`` are 64-bit hashes."""
        columns = np.arange(self.n_samples)
        min_log_a = np.full(self.n_samples, np.inf)
        samples = np.zeros(self.n_samples, dtype=np.uint64)
        log_weights = np.log(weights.astype(np.float32))
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            batch = slice(start, start + _ELEMENTS_PER_STEP)
            r, log_c, beta = self._draws(elements[batch])
            levels = np.floor(log_weights[batch, None] / r + beta)
            log_a = log_c - r * (levels - beta + 1)
            min_indices = log_a.argmin(axis=0)
            is_lower = log_a[min_indices, columns] < min_log_a
            min_log_a = np.where(is_lower, log_a[min_indices, columns], min_log_a)
            batch_samples = elements[batch][min_indices] + levels[
                min_indices, columns
            ].astype(np.int64).view(np.uint64)
            samples = np.where(is_lower, batch_samples, samples)
        return samples

    def bands(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Keys are salted with the band number, so all bands can share one column."""
        keys = mix64(np.arange(1, self.n_bands + 1))
        for samples in signature.reshape(self.samples_per_band, self.n_bands):
            keys = mix64(keys ^ samples)
        return keys.view(np.int64)

    def _draws(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw ``r``, ``log(c)`` and a uniform ``beta`` per element and sample, with ``r`` and ``c`` from Gamma(2, 1).

        Values come from tabulation hashing of the element, so they match across executors without a shared vocabulary.
        """
        bits = np.uint16(0)
        for byte, table in enumerate(_tabulation_tables(self.n_samples, self.seed)):
            bits = bits ^ table.take(
                (elements >> np.uint64(8 * byte)).astype(np.uint8), axis=1
            )
        uniform = bits.astype(np.float32)
        uniform += 0.5
        uniform *= _UNIFORM_STEP
        return (
            -np.log(uniform[0] * uniform[1]),
            np.log(-np.log(uniform[2] * uniform[3])),
            uniform[4],
        )
