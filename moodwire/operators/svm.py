"""Training the linear support vector machine by distributed subgradient descent.

The update rule matches MLlib's ``SVMWithSGD`` with its default step size, which the tests use as a reference. It is
run here on ``ExampleBlocks`` so that several models can share each pass and every step can be observed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from moodwire.operators.example_blocks import ExampleBlocks, IdfScope
from moodwire.operators.hinge import HingeStats

DEFAULT_ITERATIONS = 100
DEFAULT_PENALTY = 0.01


@dataclass(frozen=True)
class SvmSettings:
    """``penalty`` is the L2 regularisation strength. Training stops early once the update norm, relative to the weight
    norm, is below ``tolerance``. With ``sample_fraction`` below 1, each step uses a new random sample of examples.
    """

    iterations: int = DEFAULT_ITERATIONS
    penalty: float = DEFAULT_PENALTY
    tolerance: float = 0.001
    sample_fraction: float = 1.0

    def __post_init__(self):
        if self.iterations is None or self.iterations < 1:
            raise ValueError("a positive number of iterations is required")
        if not 0 < self.sample_fraction <= 1:
            raise ValueError("the sample fraction must be above 0 and at most 1")


def length(vector: np.ndarray) -> float:
    return math.sqrt(np.square(vector).sum())


def apply_gradient_step(
    weights: np.ndarray, stats: HingeStats, step: int, penalty: float
) -> np.ndarray:
    """Return the weights after one update with learning rate ``1 / sqrt(step)``, or unchanged without examples."""
    if stats.n_examples == 0:
        return weights
    learning_rate = 1 / math.sqrt(step)
    return (1 - penalty * learning_rate) * weights + (
        learning_rate / stats.n_examples
    ) * stats.pull


def fit_runs(
    blocks: ExampleBlocks, runs: Sequence[tuple[IdfScope, SvmSettings]]
) -> list[np.ndarray]:
    """Train one weight vector per run. All active runs share each pass over the examples."""
    weights = [blocks.start_weights] * len(runs)
    active = {index: run for index, run in enumerate(runs) if run[0].n_examples}
    for step in itertools.count(1):
        if not active:
            return weights
        probes = [
            scope.probe(weights[index], settings.sample_fraction, step)
            for index, (scope, settings) in active.items()
        ]
        for (index, (_, settings)), stats in zip(
            list(active.items()), blocks.measure(probes)
        ):
            previous = weights[index]
            updated = apply_gradient_step(weights[index], stats, step, settings.penalty)
            weights[index] = updated
            has_converged = step > 1 and length(
                updated - previous
            ) < settings.tolerance * max(length(updated), 1)
            if has_converged or step == settings.iterations:
                del active[index]


def train(
    hashed: DataFrame,
    settings: SvmSettings = SvmSettings(),
    start: DataFrame | None = None,
    key: str | None = None,
) -> DataFrame:
    """Train on materialized examples, with IDF fitted on the same examples, and return ``bucket`` and ``weight``.

    ``start`` holds warm-start weights to use instead of zeros. ``key`` is a unique column, required for sampling.
    """
    if settings.sample_fraction < 1 and key is None:
        raise ValueError("sampling needs a unique key column")
    with ExampleBlocks(hashed, key=key, start=start) as blocks:
        (weights,) = fit_runs(blocks, [(blocks.scope(), settings)])
        return blocks.weights_frame(weights)
