"""Per-partition hinge loss and gradient computation over blocks of training examples.

Blocks store bucket occurrences rather than feature values: IDF is applied to the weights before a pass and to the
gradient after it. The gradient sums that tasks exchange are therefore integers, which makes training bitwise
reproducible under any partitioning and lets runs with different IDF share the same blocks.

Tasks get their own copy of this module, so data passed between processes is serialized as plain tuples.
"""

from __future__ import annotations

import pickle
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BATCHES_PER_BLOCK = 20


class ExampleBlock(NamedTuple):
    """Examples from one group. ``columns`` is their flattened feature indices and ``lengths`` the count per example."""

    group: Hashable
    signs: np.ndarray
    draw_keys: np.ndarray | None
    lengths: np.ndarray
    columns: np.ndarray


class HingeRequest(NamedTuple):
    """Coefficients to evaluate on a set of groups. Each group's mask selects the coefficients for its columns.

    If ``fraction`` is below 1, examples are randomly sampled using ``seed``.
    """

    masks: Mapping[Hashable, np.ndarray]
    coefficients: np.ndarray
    decision_threshold: float
    fraction: float
    seed: int


class HingeStats(NamedTuple):
    """Statistics summed over examples. ``pull`` is the negative gradient: ``y * x`` summed over margin violations."""

    n_examples: int = 0
    n_correct: int = 0
    hinge_loss: float = 0.0
    pull: np.ndarray | float = 0.0


def add(left: tuple, right: tuple) -> tuple:
    *scalar_pairs, neg_gradients = zip(left, right)
    return *map(sum, scalar_pairs), np.add(*neg_gradients, dtype=np.float64)


def _downcast_integers(integers: np.ndarray | float) -> np.ndarray:
    """Cast integer values to the smallest signed integer type that fits their magnitude."""
    values = np.asarray(integers)
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def deflate(sums: tuple) -> tuple:
    """Losslessly compress hinge statistics for transfer between processes.

    A few frequent terms have large sums and the rest have small ones. With zigzag encoding (sign in the lowest bit) and
    byte shuffling (bytes grouped by significance), the small values compress to a few bits each.
    """
    *scalars, neg_gradient = sums
    zigzag = _downcast_integers(2 * np.abs(neg_gradient) - (neg_gradient < 0))
    byte_planes = zigzag.view(np.uint8).reshape(len(zigzag), zigzag.itemsize).T
    return (
        *scalars,
        byte_planes.shape,
        pa.compress(np.ascontiguousarray(byte_planes).tobytes(), "zstd", asbytes=True),
    )


def decompress_stats(compressed_stats: tuple) -> tuple:
    *scalars, (byte_width, n_values), payload = compressed_stats
    byte_planes = np.frombuffer(
        pa.decompress(payload, byte_width * n_values, "zstd"), np.uint8
    ).reshape(byte_width, n_values)
    zigzag = np.stack(byte_planes, axis=1).view(f"i{byte_width}").ravel()
    return *scalars, ((zigzag >> 1) ^ -(zigzag & 1)).astype(np.float64)


def total(numbered: Iterable[tuple[int, tuple]]) -> tuple:
    """Decompress and sum statistics in index order, so that floating-point rounding of the loss is deterministic."""
    return reduce(
        add,
        (
            decompress_stats(compressed_stats)
            for _, compressed_stats in sorted(numbered)
        ),
    )


def pack(
    batches: Iterator[pa.RecordBatch], buckets_of: Mapping[Hashable, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``group``, ``label``, ``buckets`` and optional ``draw_key`` into rows of one pickled ``block``.

    Each bucket is mapped to its index among its group's sorted buckets, which keeps all vectors compact.
    """
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        batch = pa.concat_batches(chunk)
        groups = batch["group"].dictionary_encode()
        for index, group in enumerate(groups.dictionary.to_pylist()):
            rows = batch.filter(groups.indices.to_numpy() == index)
            column_indices = np.searchsorted(
                buckets_of[group], rows["buckets"].flatten().to_numpy()
            )
            block = ExampleBlock(
                group,
                signs=(2 * rows["label"].to_numpy() - 1).astype(np.int8),
                draw_keys=(
                    rows["draw_key"].to_numpy().view(np.uint64)
                    if "draw_key" in rows.schema.names
                    else None
                ),
                lengths=rows["buckets"].value_lengths().to_numpy(),
                columns=_downcast_integers(column_indices),
            )
            yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})


def _seeded_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Map each key to a deterministic value in [0, 1) using SplitMix64, so that task retries draw the same sample."""
    state = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _sample_block(block: ExampleBlock, fraction: float, seed: int) -> ExampleBlock:
    is_sampled = _seeded_uniform(block.draw_keys, seed) < fraction
    column_indices = block.columns[is_sampled.repeat(block.lengths)]
    return ExampleBlock(
        block.group,
        block.signs[is_sampled],
        None,
        block.lengths[is_sampled],
        column_indices,
    )


def compute_hinge_stats(block: ExampleBlock, request: HingeRequest) -> HingeStats:
    if request.fraction < 1:
        block = _sample_block(block, request.fraction, request.seed)
    column_indices = block.columns.astype(np.intp)
    has_terms = block.lengths > 0
    row_offsets = block.lengths.cumsum() - block.lengths
    coefficient_indices = np.flatnonzero(request.masks[block.group])
    scores = np.zeros(len(block.signs))
    scores[has_terms] = np.add.reduceat(
        request.coefficients.take(coefficient_indices).take(column_indices),
        row_offsets[has_terms],
    )

    margins = block.signs * scores
    violates_margin = margins < 1
    neg_gradient = np.zeros(len(request.coefficients))
    neg_gradient[coefficient_indices] = np.bincount(
        column_indices,
        np.where(violates_margin, block.signs, 0.0).repeat(block.lengths),
        len(coefficient_indices),
    )
    n_correct = np.count_nonzero(
        (scores > request.decision_threshold) == (block.signs > 0)
    )
    return HingeStats(
        len(scores),
        int(n_correct),
        float((1 - margins[violates_margin]).sum()),
        neg_gradient,
    )


def answer(packed_blocks: Iterable[bytes], questions: Sequence[tuple]) -> list[tuple]:
    """Return compressed hinge statistics for each request, summed over a partition's blocks."""
    questions = [HingeRequest(*request) for request in questions]
    stats = [
        tuple(HingeStats(pull=np.zeros(len(request.coefficients))))
        for request in questions
    ]
    for packed_block in packed_blocks:
        block = ExampleBlock(*pickle.loads(packed_block))
        for index, request in enumerate(questions):
            if block.group in request.masks:
                stats[index] = add(stats[index], compute_hinge_stats(block, request))
    return list(map(deflate, stats))
