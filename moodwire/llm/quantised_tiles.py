"""Top-k inner product search between a block of queries and a block of candidates, using int8 quantisation.

Each vector is represented as ``scale * codes + residual`` with int8 codes. The quantised inner product differs from
the exact one by at most ``|residual of x| * |y| + |quantised x| * |residual of y|``. Candidates whose upper bound is
below the k-th largest lower bound cannot be in the top k, so only the few remaining are rescored in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moodwire.llm import arrays

TILE_QUERIES, TILE_CANDIDATES = 128, 4096

_LARGEST_CODE = 127
# Up to this many dimensions, dot products of codes are exact in float32, which has the fastest kernels.
_FLOAT32_DIMENSIONS = (1 << 24) // _LARGEST_CODE**2
# Safety margin added to every bound, well above float64 rounding error.
_ROUNDING = 1e-9
_COMPONENTS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors with their ids, int8 codes, scales, and upper bounds on the vector and residual norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    residues: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _LARGEST_CODE, np.finfo(np.float64).tiny
        )
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = scales * np.linalg.norm(scaled, axis=1)
        residual_norms = (
            scales * np.linalg.norm(scaled - codes, axis=1) + _ROUNDING * norms
        )
        return cls(ids, vectors, codes, scales, norms + residual_norms, residual_norms)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> QuantisedVectors:
        return QuantisedVectors(*(column[rows] for column in vars(self).values()))

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products with ``other``."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= _FLOAT32_DIMENSIONS else np.float64
        )
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        estimates = products * np.outer(self.scales, other.scales)
        errors = np.column_stack([self.residues, self.lengths]) @ np.vstack(
            [other.lengths, other.residues]
        )
        return estimates - errors, estimates + errors


def limit_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices of the ``max_copies`` smallest ids per distinct vector, since ties go to the smaller id."""
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    order = order[arrays.run_boundaries(group_ids[order], ids[order])[:-1]]
    return order[
        arrays.concat_ranges(0, np.diff(arrays.run_boundaries(group_ids[order])))
        < max_copies
    ]


def nearest_in_block(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact scores for up to ``k`` neighbours per query.

    Self-matches are excluded. Results are ordered by query, then by descending score.
    """
    tiles = (
        queries[start : start + TILE_QUERIES]
        for start in range(0, len(queries), TILE_QUERIES)
    )
    return tuple(
        map(
            np.concatenate,
            zip(*(_nearest_in_tile(tile, candidates, k) for tile in tiles)),
        )
    )


def _nearest_in_tile(
    queries: QuantisedVectors, candidates: QuantisedVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    thresholds = np.full(len(queries), -np.inf)
    for start in range(0, len(candidates), TILE_CANDIDATES):
        tile = candidates[start : start + TILE_CANDIDATES]
        is_not_self = queries.ids[:, None] != tile.ids
        lower, upper = queries.product_bounds(tile)
        if len(tile) > k and np.isneginf(thresholds).any():
            thresholds = np.fmax(
                thresholds,
                np.partition(np.where(is_not_self, lower, -np.inf), -k, axis=1)[:, -k],
            )
        new_rows, columns = np.nonzero(is_not_self & ~(upper < thresholds[:, None]))

        rows, ids = np.append(rows, new_rows), np.append(ids, tile.ids[columns])
        scores = np.append(
            scores,
            _exact_dot_products(queries.vectors, new_rows, tile.vectors, columns),
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = arrays.concat_ranges(1, np.diff(arrays.run_boundaries(rows[order])))
        thresholds[rows[order[ranks == k]]] = scores[order[ranks == k]]
        rows, ids, scores = (
            column[order[ranks <= k]] for column in (rows, ids, scores)
        )
    return queries.ids[rows], ids, scores


def _exact_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute dot products by sequential summation, so identical vectors get identical scores in any tile."""
    products = np.empty(len(rows))
    batch_size = max(1, _COMPONENTS_PER_STEP // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(left[rows[batch]] * right[columns[batch]], axis=1)[
            :, -1
        ]
    return products
