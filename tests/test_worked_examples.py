"""Test plans on small synthetic tables against hand-computed results that are independent of any other code."""

from __future__ import annotations

import itertools
from math import log, sqrt

import pytest

from moodwire.jobs import trainer
from moodwire.operators import traffic
from moodwire.operators.features import Featurizer
from moodwire.plans.catalog import discover_plans
from moodwire.sources.tables import SCHEMAS
from tests.brute_force import bucket, tokens
from tests.comparison import assert_same_rows
from tests.examples import FIRST_BATCH as BATCH
from tests.examples import FIRST_HOUR as HOUR
from tests.examples import at, post

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = "Positive", "Negative", "Neutral"


def find_colliding_terms():
    term_by_bucket = {}
    for term in (f"t{index}" for index in itertools.count()):
        if (
            tokens(term) == [term]
            and term_by_bucket.setdefault(bucket(term), term) != term
        ):
            return sorted([term, term_by_bucket[bucket(term)]])


SMALLER, GREATER = find_colliding_terms()
WEIGHTS = {
    "live": {"lovely": 2.0, "nice": 1.0, "fog": 0.0, "grim": -1.0, "awful": -2.0},
    "candidate": {"nice": -1.0},
}
TRAINING = [(4, "nice")] * 3 + [(0, "grim"), (0, "grim"), (0, "the grim")]
TESTING = [
    (4, "nice"),
    (0, "nice nice"),
    (4, None),
    (0, "grim pier"),
    (2, "the"),
    (None, f"{GREATER} {SMALLER}"),
]
TABLES = {
    "posts": [
        post(1, 0, "nice pier", author_id=1, created_at=at(0)),
        post(2, 1, "HTTPS://T.EXAMPLE grim", author_id=2, created_at=at(-1)),
        post(3, 60, "RT nice", lang="fr", is_retweet=True, retweet_of=1),
        *[post(4, 135, "RT nice", is_retweet=True, retweet_of=1)] * 2,
        post(5, 136, "RTs", is_retweet=None, retweet_of=2),
        *[post(6, 3600, "nice nice tide", author_id=1)] * 2,
        post(7, 3601, None),
        post(8, 25 * 3600, "awful", author_id=2),
        post(9, 25 * 3600 + 15, "fog pier"),
    ],
    "corpus": [
        (row_id, subset, code, None, None, None, None, content)
        for subset, first_id, rows in (("train", 0, TRAINING), ("test", 10, TESTING))
        for row_id, (code, content) in enumerate(rows, first_id)
    ],
    "stop_words": [("the",)],
    "model_weights": [
        (name, bucket(term), weight)
        for name, weights in WEIGHTS.items()
        for term, weight in weights.items()
    ],
    # The first stored hour is the last hour of a Sunday.
    "stored_hours": [(HOUR - 7, 1, 1, 0, 0), (HOUR, 10, 3, 2, 5)],
    "count_updates": [
        *[(1, at(0), 2, 1, 1, 0)] * 2,
        (2, at(-1), 0, 0, 0, 0),
        (3, at(86_400), 4, 0, 0, 4),
    ],
    "stored_posts": [
        (key, at(0), "", POSITIVE, score)
        for key, score in {"a": None, "b": 0.3, "c": 0.31}.items()
    ],
}

# The IDF of a term in one of two posts, in two of three, in half of the training examples, and in none of them.
ONE_OF_TWO = log(3 / 2)
TWO_OF_THREE = log(4 / 3)
TRAINED = log(7 / 4)
UNSEEN = log(7)


def build_sentiment_pair_rows(values_by_pair, otherwise):
    return [
        (*pair, *values_by_pair.get(pair, otherwise))
        for pair in itertools.product(SENTIMENTS, repeat=2)
    ]


def drift(*live_bins):
    distributions = (
        [(n + 1) / (sum(bins) + 8) for n in bins]
        for bins in (live_bins, (0, 3, 0, 0, 0, 0, 3, 0))
    )
    return sum((p - q) * log(p / q) for p, q in zip(*distributions))


def band(low, high):
    """Return the expected sweep row for test scores 0.51 and -0.92 (both correct), 1.02 (misclassified) and 0."""
    n_positive = 1 + (high <= 5)
    n_negative = int(low >= -9)
    n_polar = n_positive + n_negative
    return (
        low,
        high,
        n_positive,
        n_negative,
        4 - n_polar,
        n_polar - 1,
        n_polar / 4,
        (n_polar - 1) / n_polar,
    )


EXPECTED = {
    "feed_outages": [
        (BATCH + 5, BATCH + 8, 60, 3),
        (BATCH + 10, BATCH + 239, 3450, 3),
        (BATCH + 241, BATCH + 5999, 86_385, 1),
    ],
    "filter_funnel": [
        (HOUR, 6, 1, 2, 1, 2),
        (HOUR + 1, 3, 0, 0, 0, 3),
        (HOUR + 25, 2, 0, 0, 0, 2),
    ],
    "sentiment_spikes": [
        (HOUR, 2, 0.5, None, None, False),
        (HOUR + 1, 3, 0.0, 0.5, -sqrt(3), False),
        (HOUR + 25, 2, 0.0, 0.0, None, False),
    ],
    "author_sentiment": [
        (1, 3, 3, 0, 0, (ONE_OF_TWO + 4 * TWO_OF_THREE) / 3, 2, 3 / 7),
        (2, 2, 0, 1, 1, -ONE_OF_TWO / 2, 2, 2 / 7),
    ],
    "strongest_posts": [
        (HOUR, POSITIVE, 1, 1, ONE_OF_TWO, "nice pier"),
        (HOUR, NEGATIVE, 1, 2, -ONE_OF_TWO, "HTTPS://T.EXAMPLE grim"),
        *(
            (HOUR + 1, POSITIVE, rank, 6, 2 * TWO_OF_THREE, "nice nice tide")
            for rank in (1, 2)
        ),
    ],
    "retweet_reach": [
        (POSITIVE, 2, 1, 2, 2),
        (NEGATIVE, 1, 0, 0, 0),
        (NEUTRAL, 3, 0, 0, 0),
    ],
    "trending_terms": [
        (HOUR, POSITIVE, 1, "nice", 1, 0),
        (HOUR, POSITIVE, 2, "pier", 1, 0),
        (HOUR, NEGATIVE, 1, "grim", 1, 0),
        (HOUR + 1, POSITIVE, 1, "tide", 2, 0),
        (HOUR + 1, POSITIVE, 2, "nice", 2, 1),
    ],
    "model_coverage": [
        (HOUR, 2, 3, 1, 0, 0, 1 / 3),
        (HOUR + 1, 3, 6, 2, 1, 0, 1 / 3),
        (HOUR + 25, 2, 3, 2, 0, 1, 2 / 3),
    ],
    "compare_models": build_sentiment_pair_rows(
        {
            (POSITIVE, NEGATIVE): (3, -(2 * ONE_OF_TWO + 8 * TWO_OF_THREE) / 3),
            (NEGATIVE, NEUTRAL): (1, ONE_OF_TWO),
            (NEUTRAL, NEUTRAL): (3, 0.0),
        },
        otherwise=(0, None),
    ),
    "idf_scope_disagreement": [
        (1, 2, 2, 1, 0, UNSEEN),
        (
            2,
            2,
            5,
            0,
            0,
            (2 * (TRAINED - ONE_OF_TWO) + 4 * (TRAINED - TWO_OF_THREE)) / 5,
        ),
    ],
    "score_drift": [
        ("2025-03-10", 5, 4 * TRAINED / 5, drift(0, 1, 0, 0, 1, 0, 1, 2)),
        ("2025-03-11", 2, -UNSEEN, drift(1, 0, 0, 0, 1, 0, 0, 0)),
    ],
    "hash_collisions": [(bucket(SMALLER), 2, 2, SMALLER, 1)],
    "term_polarity": [("nice", 3, 0, log(16)), ("grim", 0, 3, -log(16))],
    "model_top_terms": [
        (POSITIVE, 1, bucket("lovely"), 2.0, None, 0),
        (POSITIVE, 2, bucket("nice"), 1.0, "nice", 6),
        (NEGATIVE, 1, bucket("awful"), -2.0, None, 0),
        (NEGATIVE, 2, bucket("grim"), -1.0, "grim", 4),
    ],
    "counts_rollup": [
        ("day", "2025-03-09", 1, 1, 1, 0, 0),
        ("day", "2025-03-10", 1, 12, 4, 3, 5),
        ("day", "2025-03-11", 1, 4, 0, 0, 4),
        ("week", "2025-03-03", 1, 1, 1, 0, 0),
        ("week", "2025-03-10", 2, 16, 4, 3, 9),
        ("all", "all", 3, 17, 5, 3, 9),
    ],
    "stats_lookup": [(HOUR - 1, False, 0, 0, 0, 0), (HOUR, True, 12, 4, 3, 5)],
    "sentiment_from_score": [("a", NEUTRAL), ("b", NEUTRAL), ("c", POSITIVE)],
    "naive_bayes_baseline": [
        (10, 1, log(4), 1),
        (11, 0, log(16), 1),
        (12, 1, 0.0, 0),
        (13, 0, -log(4), 0),
    ],
    "svm_cross_validation": [
        (p, fold, 2, 2, p == "0.1")
        for p in ("0.001", "0.01", "0.1")
        for fold in range(3)
    ],
    "svm_feature_variants": [
        (variant, n_buckets, 4, 2, 50.0)
        for variant, n_buckets in {
            "base": 2,
            "keep_stop_words": 3,
            "pairs": 4,
            "narrow": 2,
        }.items()
    ],
    "worst_errors": [
        (11, "test", "false_positive", 1, 2 * log(5 / 3), "nice nice"),
        (12, "test", "false_negative", 1, 0.0, None),
    ],
    "three_way_confusion": build_sentiment_pair_rows(
        {
            **dict.fromkeys([(POSITIVE, POSITIVE), (POSITIVE, NEUTRAL)], (1, 0.5)),
            **dict.fromkeys([(NEGATIVE, POSITIVE), (NEGATIVE, NEGATIVE)], (1, 0.5)),
            (NEUTRAL, NEUTRAL): (1, 1.0),
        },
        otherwise=(0, 0.0),
    ),
    "neutral_band_sweep": [
        band(low, high) for low in range(-10, 1) for high in range(11)
    ],
}


@pytest.fixture(scope="module")
def run(spark, frame, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        frame(rows, SCHEMAS[name]).write.parquet(f"{input_dir}/{name}.parquet")
    return lambda name: discover_plans()[name](spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_computed_result(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_uppercase_link_is_dropped(run):
    assert_same_rows(run("drop_links").filter("post_id = 2"), [(2, "grim")])


def test_first_training_step_updates_each_weight_by_half_its_idf(run):
    loss, norm = 1 - TRAINED**2 / 2, TRAINED / sqrt(2)
    assert_same_rows(
        run("svm_training_curve").filter("step = 1"),
        [(1, loss, norm, loss + 0.005 * norm**2, 6, 2)],
    )


def test_spike_starts_at_exactly_three_standard_errors(frame):
    schema = "epoch_hour bigint, n_total bigint, n_negative bigint"
    hourly_counts = frame([(0, 2, 1), (24, 9, 9), (100, 2, 1), (101, 8, 8)], schema)
    spikes = (
        traffic.sentiment_spikes(hourly_counts)
        .dropna()
        .select("epoch_hour", "z_score", "is_spike")
    )
    assert_same_rows(spikes, [(24, 3.0, True), (101, sqrt(8), False)])


def test_trainer_report_after_one_step(spark, tmp_path):
    for name, rows in ("train.csv", TRAINING), ("test.csv", TESTING):
        (tmp_path / name).write_text(
            "sentiment,content\n"
            + "".join(f"{code},{text or ''}\n" for code, text in rows)
        )
    settings = trainer.TrainerSettings(1, str(tmp_path), "model")
    files = f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    report = trainer.train_from_files(spark, *files, Featurizer(("the",)), settings)
    weight = TRAINED / 2
    assert_same_rows(
        report,
        [
            (
                "train",
                6,
                3,
                3,
                -weight * TRAINED,
                weight * TRAINED,
                3,
                3,
                3,
                0,
                3,
                0,
                100.0,
            ),
            (
                "test",
                4,
                2,
                2,
                -weight * log(5 / 2),
                2 * weight * log(5 / 3),
                2,
                1,
                1,
                1,
                1,
                1,
                50.0,
            ),
        ],
    )
