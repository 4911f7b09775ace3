"""Tests for plans without an exact expected result, checked against error bounds or held-out accuracy."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pytest

from moodwire.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    live,
    live_sql,
    reports,
    reports_sql,
    scoring_sql,
    storage,
    training,
    training_sql,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


def exact(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def accuracy_pct(predictions: pd.DataFrame) -> float:
    return 100 * (predictions.predicted == predictions.label).mean()


@pytest.fixture(params=["data_dir", "large_data_dir"])
def either_dir(request):
    """Parametrize over the small and large datasets, since sketches are exact on small input."""
    return request.getfixturevalue(request.param)


def test_original_posts_have_unique_row_numbers(spark, data_dir):
    posts_df = intake.select_original_posts(spark, data_dir)
    assert posts_df.toPandas().row_no.is_unique
    assert_matches_sql(
        posts_df.drop("row_no"), intake_sql.ORIGINAL_POSTS_WITHOUT_NUMBERS, data_dir
    )


def test_archived_posts_have_unique_keys_in_batch_order(spark, data_dir):
    archived_df = storage.polar_post_archive(spark, data_dir)
    sorted_posts = archived_df.toPandas().sort_values("post_key")
    assert (
        sorted_posts.post_key.is_unique
        and sorted_posts.batch_no.is_monotonic_increasing
    )
    assert_matches_sql(archived_df.drop("post_key"), live_sql.CLASSIFIED_SINK, data_dir)


def test_vocabulary_estimates_are_within_five_percent(spark, either_dir):
    expected = exact(features_sql.EXACT_VOCABULARY_SIZE, either_dir)
    actual = features.approx_vocabulary_size(spark, either_dir).toPandas()
    joined = expected.merge(actual, on=["grain", "period", "n_occurrences"])
    assert len(joined) == len(expected) == len(actual)
    assert (
        (joined.n_terms_estimate - joined.n_terms).abs()
        <= np.maximum(0.05 * joined.n_terms, 2)
    ).all()


def test_approx_top_terms_includes_frequent_and_excludes_rare_terms(spark, either_dir):
    expected = exact(reports_sql.EXACT_TERM_COUNTS, either_dir)
    actual = reports.approx_top_terms(spark, either_dir).toPandas()
    joined = expected.merge(
        actual, how="outer", on=["sentiment", "term", "n_all_terms"]
    )
    share = joined.n_occurrences / joined.n_all_terms
    is_reported = joined.n_estimate.notna()
    assert len(joined) == len(expected)
    assert is_reported[share >= 0.005].all() and not is_reported[share < 0.003].any()
    assert (
        (joined.n_estimate - joined.n_occurrences).abs() <= 0.001 * joined.n_all_terms
    )[is_reported].all()


def test_score_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    scored = exact(scoring_sql.CLASSIFY_POSTS, data_dir)
    scores_by_day = scored.groupby(
        pd.to_datetime(scored.batch_no * 15, unit="s").dt.strftime("%Y-%m-%d")
    ).score
    actual = reports.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == len(scores_by_day) * len(reports.SCORE_PERCENTS)
    for row in actual:
        scores = scores_by_day.get_group(row.utc_day)
        assert row.n_posts == len(scores)
        assert 100 * (scores < row.score_at - 1e-9).mean() <= row.pct + 0.5
        assert 100 * (scores <= row.score_at + 1e-9).mean() >= row.pct - 0.5


def test_sampled_shares_are_within_tolerance_and_deterministic(spark, data_dir):
    population = exact(scoring_sql.CLASSIFY_FROZEN_IDF, data_dir).sentiment
    actual = reports.sampled_sentiment_shares(spark, data_dir).collect()
    assert {row.sentiment for row in actual} == set(population)
    for row in actual:
        assert row.n_kept == len(population)
        assert abs(row.n_sampled - row.n_kept / 10) <= 2 * math.sqrt(row.n_kept) + 1
        assert abs(
            row.share_estimate - (population == row.sentiment).mean()
        ) <= 2.5 / math.sqrt(row.n_sampled)
    assert_same_rows(reports.sampled_sentiment_shares(spark, data_dir), actual)


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    n, gain, std_error = exact(evaluation_sql.GAIN_AND_STANDARD_ERROR, data_dir).iloc[0]
    actual = evaluation.model_gain_interval(spark, data_dir).first()
    assert (actual.n_examples, actual.gain_pct) == pytest.approx((n, gain))
    normal_interval = gain - 1.96 * std_error, gain + 1.96 * std_error
    assert (actual.low_pct, actual.high_pct) == pytest.approx(
        normal_interval, abs=0.5 * std_error + 100 / n
    )


def test_calibration_minimizes_loss(spark, data_dir):
    scored = exact(scoring_sql.SVM_SCORE, data_dir)
    train = scored[scored.subset == "train"]
    test = scored[scored.subset == "test"]
    actual = evaluation.score_calibration(spark, data_dir).toPandas()
    assert sorted(actual.row_id) == sorted(test.row_id)

    slope, intercept = np.polyfit(
        actual.score, np.log(actual.p_positive / (1 - actual.p_positive)), 1
    )
    residuals = 1 / (1 + np.exp(-(slope * train.score + intercept))) - train.label
    gradient = (
        residuals * train.score
    ).mean() + 0.0002 * slope, residuals.mean() + 0.0002 * intercept
    assert gradient == pytest.approx((0, 0), abs=1e-10)


def test_minibatch_accuracy_is_close_to_full_batch_baseline(spark, data_dir):
    baseline_accuracy = exact(training_sql.SVM_TEST_ACCURACY, data_dir).accuracy_pct[0]
    predictions = training.svm_minibatch_train(spark, data_dir).toPandas()
    assert (predictions.predicted == (predictions.score > 0)).all()
    assert accuracy_pct(predictions) >= baseline_accuracy - 5


def test_negation_model_outperforms_svm_on_test_set(spark, data_dir):
    baseline_accuracy = exact(training_sql.SVM_TEST_ACCURACY, data_dir).accuracy_pct[0]
    predictions = training.improved_classifier(spark, data_dir).toPandas()
    assert (
        predictions.p_positive.between(0, 1).all()
        and (predictions.predicted == (predictions.p_positive > 0.5)).all()
    )
    assert accuracy_pct(predictions) >= baseline_accuracy + 1
    confidence_pct = (
        100 * np.maximum(predictions.p_positive, 1 - predictions.p_positive).mean()
    )
    assert confidence_pct == pytest.approx(accuracy_pct(predictions), abs=6)

    texts = exact(
        "SELECT row_id, coalesce(content, '') AS content FROM corpus", data_dir
    )
    assert (predictions.merge(texts).groupby("content").p_positive.nunique() == 1).all()


def test_wall_clock_monitor_counts_every_post_in_the_current_hour(spark, data_dir):
    start_time = time.time()
    timeline = live.stream_wall_clock_monitor(spark, data_dir).toPandas()
    assert timeline.epoch_hour.between(start_time // 3600, time.time() // 3600).all()
    assert (
        timeline.n_total.sum() == exact(reports_sql.COMBINE_STATS, data_dir).n_total[0]
    )


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (evaluation.model_gain_interval, [(0, None, None, None)]),
        (evaluation.score_calibration, []),
        (features.approx_vocabulary_size, []),
        (live.stream_wall_clock_monitor, []),
        (
            reports.sampled_sentiment_shares,
            [(name, 0, 0, None) for name in ("Positive", "Negative", "Neutral")],
        ),
        (storage.polar_post_archive, []),
        (training.improved_classifier, []),
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_data_dir, plan, expected):
    assert_same_rows(plan(spark, empty_data_dir), expected)
