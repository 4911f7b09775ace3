from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql.functions import col, floor, lit

from moodwire.operators import evaluation, thresholds
from moodwire.operators.ordering import with_running_sums
from tests.comparison import assert_same_rows

SCORED_SCHEMA = "score double, label int"


def test_zero_score_has_no_sign_but_predicts_negative(frame):
    report = evaluation.build_quality_report(
        frame([(1.0, 1), (0.5, 0), (0.0, 0), (0.0, 1), (-1.0, 0)], SCORED_SCHEMA)
    ).first()
    assert (
        report.min_score,
        report.max_score,
        report.n_score_positive,
        report.n_score_negative,
    ) == (-1, 1, 2, 1)
    assert (report.tp, report.fp, report.tn, report.fn, report.accuracy_pct) == (
        1,
        1,
        2,
        1,
        60,
    )


def test_accuracy_is_null_for_empty_input(frame):
    assert (
        evaluation.build_quality_report(frame([], SCORED_SCHEMA)).first().accuracy_pct
        is None
    )


def test_ranking_metrics_match_brute_force(frame):
    rng = random.Random(3)
    rows = [
        (rng.randint(-20, 20) / 4000 + label / 900, label) for label in [0, 1, 1] * 40
    ]
    positives, negatives = (
        [score for score, label in rows if label == target_label]
        for target_label in (1, 0)
    )
    pairs = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    precisions = [
        sum(q >= p for q in positives) / sum(score >= p for score, _ in rows)
        for p in positives
    ]
    expected = len(rows), sum(pairs) / len(pairs), sum(precisions) / len(precisions)
    assert_same_rows(
        evaluation.compute_ranking_metrics(frame(rows, SCORED_SCHEMA)), [expected]
    )


def test_ranking_metrics_require_both_classes(frame):
    assert evaluation.compute_ranking_metrics(
        frame([(0.1, 0), (0.2, 0)], SCORED_SCHEMA)
    ).collect() == [(2, None, None)]


def test_tuned_thresholds_are_exclusive(frame):
    rows = [(0.29, 0), (math.nextafter(0.29, 1), 1), (-0.07, 1), (-80.0, 0)]
    tuned = thresholds.tune_band(
        frame(rows, SCORED_SCHEMA).withColumn("subset", lit("train")), [100]
    )
    assert_same_rows(
        tuned, [("Positive", 100, 29, 1, 1, 0, 0), ("Negative", 100, 7, 1, 1, 0, 0)]
    )


@pytest.mark.parametrize(
    "rows", [[(900.0, 1), (-900.0, 0), (0.001, 1)], [(0.0, 1)] * 3]
)
def test_calibration_converges_on_separable_or_single_class_data(frame, rows):
    fitted = thresholds.Calibration.fit(frame(rows, SCORED_SCHEMA))
    errors = [
        ((1 + math.tanh((fitted.slope * s + fitted.intercept) / 2)) / 2 - label, s)
        for s, label in rows
    ]
    assert sum(error * s for error, s in errors) / len(rows) == pytest.approx(
        -0.0002 * fitted.slope, abs=1e-9
    )
    assert sum(error for error, _ in errors) / len(rows) == pytest.approx(
        -0.0002 * fitted.intercept, abs=1e-9
    )


def test_running_sums_carry_across_blocks(frame):
    values = {key: key * key for key in range(-25, 60, 3)}
    actual = with_running_sums(
        frame(values.items(), "at int, n int"),
        "at",
        floor(col("at") / 10),
        {"total": "n"},
    )
    assert_same_rows(
        actual.select("at", "total"),
        list(zip(values, itertools.accumulate(values.values()))),
    )
