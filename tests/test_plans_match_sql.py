"""Tests that every plan expressible in SQL exactly matches its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from moodwire.plans.catalog import discover_plans
from tests.comparison import assert_matches_sql

PLANS = discover_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}

# These plans return estimates, random samples or generated keys; ``test_open_results`` covers them.
WITHOUT_SQL = {
    "approx_score_quantiles",
    "approx_top_terms",
    "approx_vocabulary_size",
    "improved_classifier",
    "model_gain_interval",
    "polar_post_archive",
    "sampled_sentiment_shares",
    "score_calibration",
    "select_original_posts",
    "stream_wall_clock_monitor",
    "svm_minibatch_train",
}

# Plans that return a fixed set of rows, or derive values from an aggregate, even on empty input.
EMPTY_INPUT_PLANS = (
    "compare_models",
    "counts_rollup",
    "dashboard_refresh",
    "neutral_band_sweep",
    "neutral_band_tuning",
    "sentiment_shares",
    "store_export",
    "store_import",
    "store_reset",
    "store_takeover",
    "stream_timely_results",
    "svm_cross_validation",
    "svm_feature_variants",
    "svm_train",
    "svm_warm_start",
    "three_way_confusion",
)

CASES = [(name, "data_dir") for name in STATEMENTS] + [
    (name, "empty_data_dir") for name in EMPTY_INPUT_PLANS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons to a thread pool, since each one leaves most cores idle on small tables."""

    def compare(name, input_dir):
        assert_matches_sql(PLANS[name](spark, input_dir), STATEMENTS[name], input_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_plan_has_reference_sql_or_is_exempt():
    assert PLANS.keys() - STATEMENTS.keys() == WITHOUT_SQL


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
