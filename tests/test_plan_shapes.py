"""Tests for the physical plan properties that matter when running on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from moodwire import runtime
from moodwire.operators import idf
from moodwire.plans.catalog import discover_plans


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        discover_plans()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_classifying_unskewed_batches_uses_one_shuffle_with_pushdown_and_column_pruning(
    plan_of,
):
    plan = plan_of("classify_posts")
    assert extract_operators(plan).count("Exchange") == 1
    assert "EqualTo(lang,en)" in plan and "author_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "classify_posts",
        "explain_scores",
        "hashed_term_frequency",
        "idf_fit",
        "tokenize_posts",
        "trending_terms",
    ],
)
def test_texts_are_tokenized_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count(r"\p{P}") == 1
    assert not [
        op
        for op in extract_operators(plan)
        if re.search("Python|Arrow|Cartesian|NestedLoop", op)
    ]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("strongest_posts"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_sharded_batches_are_shuffled_once_before_exploding_terms(plan_of, monkeypatch):
    monkeypatch.setattr(idf, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 1_000)
    shuffles = re.findall(r"\) Exchange\nInput.*", plan_of("classify_posts"))
    assert len(shuffles) == 2 and "_shard" in shuffles[0]
    assert not [shuffle for shuffle in shuffles if "bucket#" in shuffle]


@pytest.mark.parametrize(
    "name",
    [
        "hashed_term_frequency",
        "tfidf_transform",
        "featurize_corpus",
        "classify_frozen_idf",
        "model_coverage",
    ],
)
def test_row_level_transforms_do_not_shuffle_texts_or_terms_on_large_scans(
    plan_of, monkeypatch, name
):
    monkeypatch.setattr(runtime, "is_small", lambda df: False)
    assert not re.search(
        r"\) Exchange\nInput.*\b(content|text|row_id|row_no|post_id)#", plan_of(name)
    )


@pytest.mark.parametrize("name", ["tag_sentiment", "strongest_posts"])
def test_passthrough_text_is_not_exploded_or_reaggregated(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count(r"\p{P}") == 1 and extract_operators(plan).count("MapInArrow") == 1
    )
    assert "SortAggregate" not in extract_operators(plan) and "bucket#" not in plan
