from __future__ import annotations

import math
import pickle
import random

import numpy as np
import pytest
from pyspark import RDD
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from moodwire.operators import example_blocks, hinge, svm, tuning
from moodwire.operators.example_blocks import ExampleBlocks
from moodwire.operators.features import Featurizer
from moodwire.operators.svm import SvmSettings

SCHEMA = "key bigint, label int, buckets array<int>"
N_FEATURES = 12


def make_noisy_examples(n_rows=120):
    """Generate examples where low buckets tend to be positive and high buckets negative. Some rows have no terms."""
    rng = random.Random(7)
    rows = []
    for key in range(n_rows):
        label = key % 2
        rows.append(
            (
                key,
                label,
                sorted(
                    rng.choices(range(8) if label else range(4, N_FEATURES), k=key % 5)
                ),
            )
        )
    return rows


def as_vector(weights):
    return np.array([weight for _, weight in sorted(weights.collect())])


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the serialized size of the results collected to the driver on each pass over the examples."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        rows = original_collect(rdd)
        sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


@pytest.mark.parametrize(
    ("iterations", "tolerance"), [(1, 0.001), (12, 0.001), (100, 0.03)]
)
def test_weights_match_mllib(spark, frame, iterations, tolerance):
    rows = make_noisy_examples()
    counts = np.array(
        [
            np.bincount(np.array(buckets, int), minlength=N_FEATURES)
            for *_, buckets in rows
        ]
    )
    vectors = counts * np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1))
    points = spark.sparkContext.parallelize(
        [LabeledPoint(row[1], x) for row, x in zip(rows, vectors)], 1
    )
    expected = SVMWithSGD.train(
        points, iterations, convergenceTol=tolerance
    ).weights.toArray()

    actual = svm.train(
        frame(rows, SCHEMA), SvmSettings(iterations, tolerance=tolerance)
    )
    assert as_vector(actual) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("fraction", [1.0, 0.3])
def test_weights_are_bitwise_identical_across_row_order_and_partitioning(
    frame, monkeypatch, fraction
):
    rows = make_noisy_examples()
    settings = SvmSettings(4, sample_fraction=fraction)
    single_task_weights = as_vector(svm.train(frame(rows, SCHEMA), settings, key="key"))
    monkeypatch.setattr(example_blocks, "EXAMPLES_PER_TASK", 12)
    monkeypatch.setattr(example_blocks, "MERGE_FAN_IN", 4)
    multi_task_weights = as_vector(
        svm.train(frame(rows[::-1], SCHEMA), settings, key="key")
    )
    assert single_task_weights.tolist() == multi_task_weights.tolist()


def test_cross_validation_collects_one_small_aggregate_per_model_across_tasks(
    frame, monkeypatch, collected_bytes
):
    rng, n_buckets = random.Random(7), 30_000
    rows = [
        (key, key % 2, sorted(rng.choices(range(n_buckets), k=200)))
        for key in range(600)
    ]

    def run_validation(n_tasks):
        collected_bytes.clear()
        monkeypatch.setattr(example_blocks, "EXAMPLES_PER_TASK", len(rows) // n_tasks)
        results = tuning.cross_validate(
            frame(rows, SCHEMA), "key", (0.001, 0.01, 0.1), settings=SvmSettings(2)
        )
        return results.collect(), max(collected_bytes)

    (expected, single_task_bytes), (actual, multi_task_bytes) = run_validation(
        1
    ), run_validation(6)
    assert actual == expected
    assert multi_task_bytes < 1.01 * single_task_bytes < 9 * n_buckets


def test_multi_task_bigram_training_collects_under_one_byte_per_bucket_per_step(
    frame, monkeypatch, collected_bytes
):
    # Synthetic texts: many rare words, plus a frequent one whose gradient sum needs more than one byte.
    rng = random.Random(7)
    words = [f"w{index}" for index in range(30_000)]
    rows = [
        (
            "train" if key < 600 else "test",
            key % 2,
            " ".join(rng.choices(words, k=300) + ["fine"] * (key % 2 * 20)),
        )
        for key in range(640)
    ]
    variants = {"words": Featurizer(()), "pairs": Featurizer((), add_pairs=True)}

    def run_comparison(n_tasks):
        collected_bytes.clear()
        monkeypatch.setattr(example_blocks, "EXAMPLES_PER_TASK", len(rows) // n_tasks)
        examples = frame(rows, "subset string, label int, content string")
        return tuning.compare_featurizers(examples, variants, SvmSettings(2)).collect()

    expected = run_comparison(1)
    assert run_comparison(10) == expected
    assert max(collected_bytes[:2]) < sum(row.n_buckets for row in expected)


@pytest.mark.parametrize(
    "pull",
    [[], [0], [63, -64], [64, -65], [127, -128, 1], [40_000, -1, 0], [2**40, -(2**40)]],
)
def test_stats_compression_is_lossless(pull):
    *counts, restored = hinge.decompress_stats(
        hinge.deflate((3, 2, 0.5, np.array(pull, float)))
    )
    assert (counts, restored.tolist()) == ([3, 2, 0.5], pull)


def test_each_step_draws_an_independent_ten_percent_sample(frame):
    n_rows = 20_000
    with ExampleBlocks(
        frame([(key, 1, [key]) for key in range(n_rows)], SCHEMA), key="key"
    ) as blocks:
        probes = [
            blocks.scope().probe(blocks.start_weights, 0.1, seed) for seed in (1, 2)
        ]
        first_mask, second_mask = (stats.pull > 0 for stats in blocks.measure(probes))
    assert (first_mask.mean(), second_mask.mean()) == pytest.approx(
        (0.1, 0.1), abs=0.01
    )
    assert (first_mask & second_mask).mean() == pytest.approx(0.01, abs=0.003)


def test_initial_weights_of_unseen_buckets_only_decay(frame):
    initial_weights = frame([(500, 2.0), (3, -1.0)], "bucket int, weight double")
    weights = dict(
        svm.train(
            frame(make_noisy_examples(), SCHEMA), SvmSettings(2), start=initial_weights
        ).collect()
    )
    assert weights[500] == pytest.approx(2.0 * (1 - 0.01) * (1 - 0.01 / math.sqrt(2)))


def test_examples_without_terms_produce_no_weights(frame):
    assert svm.train(frame([(1, 1, []), (2, 0, [])], SCHEMA)).isEmpty()


def test_rejects_sampling_without_key(frame):
    with pytest.raises(ValueError):
        svm.train(
            frame(make_noisy_examples(), SCHEMA), SvmSettings(sample_fraction=0.5)
        )
