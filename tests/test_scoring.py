from __future__ import annotations

import random

import pytest
from pyspark.errors import SparkRuntimeException

from moodwire import runtime
from moodwire.operators import idf
from moodwire.operators.idf import FrozenIdf
from moodwire.operators.occurrences import materialize_hashed_rows
from moodwire.operators.selection import original_posts
from tests import brute_force, examples
from tests.comparison import assert_same_rows
from tests.examples import POSTS_SCHEMA, post


def make_skewed_posts():
    """Build twelve batches of increasing size; duplicates of one post in the last make up a third of all rows."""
    rng = random.Random(1)
    words = ["lovely", "nice", "ferry", "grim", "awful", "the", "pier", "@ann"]
    posts = [
        post(
            100 * batch + n,
            15 * batch + n / 10,
            " ".join(rng.choices(words, k=n % 6)) or None,
        )
        for batch in range(12)
        for n in range(1 + 4 * batch)
    ]
    return posts + [post(-1, 170, "nice nice pier")] * (len(posts) // 2)


EXECUTION_STRATEGIES = {
    "every batch in place": {},
    "one crowded batch, broadcast": {"ROWS_PER_TASK": 60},
    "many crowded batches, counted and broadcast": {"ROWS_PER_TASK": 6},
    "many crowded batches, sharded": {"ROWS_PER_TASK": 8, "MAX_BROADCAST_ROWS": 55},
    "nothing may be broadcast": {"ROWS_PER_TASK": 30, "MAX_BROADCAST_ROWS": 0},
}


@pytest.fixture(params=EXECUTION_STRATEGIES)
def route(request, monkeypatch):
    for setting, value in EXECUTION_STRATEGIES[request.param].items():
        monkeypatch.setattr(idf if hasattr(idf, setting) else runtime, setting, value)


@pytest.mark.usefixtures("route")
def test_all_strategies_match_reference_scores(frame, classifier):
    posts = make_skewed_posts()
    text_by_id = {row.post_id: row.text or "" for row in posts}
    actual_df = classifier.classify_batches(
        original_posts(frame(posts, POSTS_SCHEMA)), ["post_id", "content"]
    )
    expected = [(*row, text_by_id[row.post_id]) for row in examples.classified(posts)]
    assert_same_rows(
        actual_df.select("post_id", "batch_no", "score", "sentiment", "content"),
        expected,
    )


@pytest.mark.usefixtures("route")
def test_all_strategies_match_reference_scores_without_passthrough_text(
    frame, classifier
):
    posts = make_skewed_posts()
    actual_df = classifier.classify_batches(
        original_posts(frame(posts, POSTS_SCHEMA)), ["post_id"]
    )
    assert_same_rows(
        actual_df.select("post_id", "batch_no", "score", "sentiment"),
        examples.classified(posts),
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_batches_and_shards_spanning_arrow_batches_are_scored_correctly(
    frame, classifier, monkeypatch
):
    monkeypatch.setattr(idf, "ROWS_PER_TASK", 60)
    posts = [*make_skewed_posts(), post(-2, 900, None)]
    actual_df = classifier.classify_batches(
        original_posts(frame(posts, POSTS_SCHEMA)), ["post_id", "content"]
    )
    assert_same_rows(
        actual_df.select("post_id", "batch_no", "score", "sentiment"),
        examples.classified(posts),
    )


def test_idf_is_not_broadcast_for_unknown_subsets(frame, classifier):
    corpus_df = frame(
        [("train", "nice"), ("shard-7", "grim")], "subset string, content string"
    )
    with pytest.raises(SparkRuntimeException, match="not 'shard-7'"):
        idf.attach_subset_idf(
            materialize_hashed_rows(corpus_df, classifier.model.featurizer, ["subset"])
        ).tfidf().collect()


@pytest.mark.usefixtures("route")
def test_contributions_sum_to_score(frame, classifier):
    posts = list(dict.fromkeys(make_skewed_posts()))
    contributions_df = classifier.explain_batches(
        original_posts(frame(posts, POSTS_SCHEMA)), "post_id", n_terms=10
    )
    expected = [
        (row.post_id, row.score)
        for row in examples.classified(posts)
        if row.sentiment != "Neutral"
    ]
    assert_same_rows(contributions_df.groupBy("post_id").sum("contribution"), expected)


def test_single_post_batch_scores_zero(frame, classifier):
    posts = [
        post(1, 0, "lovely lovely"),
        post(2, 1, "awful", lang="fr"),
        post(3, 15, "awful"),
    ]
    actual_df = classifier.classify_batches(
        original_posts(frame(posts, POSTS_SCHEMA)), ["post_id"]
    )
    assert_same_rows(
        actual_df.select("post_id", "score", "sentiment"),
        [(1, 0.0, "Neutral"), (3, 0.0, "Neutral")],
    )


def test_classify_table_uses_global_idf_and_keeps_rows_without_terms(frame, classifier):
    texts = ["lovely ferry", "LOVELY FERRY", "the", None, "grim " * 50_000]
    actual_df = classifier.classify_table(
        frame(enumerate(texts), "n int, content string"), ["n"]
    )
    expected = brute_force.scores(texts, examples.WEIGHTS, examples.STOP_WORDS)
    assert_same_rows(actual_df.select("n", "score"), list(enumerate(expected)))


def test_passthrough_column_cannot_shadow_internal_column(frame, classifier):
    with pytest.raises(ValueError, match="row_no"):
        classifier.classify_table(
            frame([(1, "nice")], "row_no int, content string"), ["row_no"]
        )


def test_frozen_idf_makes_a_score_independent_of_other_rows(frame, classifier):
    corpus_df = frame([("nice",), ("nice pier",), ("",)], "content string")
    frozen_idf = FrozenIdf.fit(classifier.model.featurizer.hashed(corpus_df, []))

    def score_with(*other_texts):
        df = frame(enumerate(["nice awful", *other_texts]), "n int, content string")
        return (
            classifier.classify_frozen(df, frozen_idf, ["n"])
            .filter("n = 0")
            .first()
            .score
        )

    assert (
        score_with()
        == score_with("nice", "awful")
        == pytest.approx(0.287682 - 2 * 1.386294)
    )
