from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from moodwire.llm import components, queries
from moodwire.llm.arrays import mix64
from moodwire.llm.components import connected_components
from moodwire.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from moodwire.llm.weighted_minhash import WeightedMinHash
from tests.comparison import assert_same_rows
from tests.llm import prose


def find_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute_force_clusters(rows):
    """Compute the expected clusters from all-pairs weighted Jaccard similarity."""
    counts = {}
    for doc_id, text in rows:
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    totals = Counter()
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, shingle_counts in counts.items():
        for shingle, count in shingle_counts.items():
            weight = count * (
                0.5
                + 0.5 * math.log(len(rows) / doc_freq[shingle]) / math.log(len(rows))
            )
            totals[doc_id] += weight
            inverted_index[shingle].append((doc_id, weight))
    for postings in inverted_index.values():
        for (a, weight_a), (b, weight_b) in itertools.combinations(postings, 2):
            overlaps[a, b] += min(weight_a, weight_b)
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8
    ]
    return [
        (doc_id, root, root != doc_id)
        for doc_id, root in find_connected_components(counts, edges).items()
    ]


def mutate_words(words, seed, n_changes, replacements):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_changes):
        words[rng.randrange(0, len(words), 6)] = rng.choice(replacements)
    return " ".join(words)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    minhash = WeightedMinHash(n_bands=800)
    elements = mix64(np.arange(600))
    left = rng.gamma(2, size=600)
    right = left * rng.lognormal(sigma=spread, size=600)
    collision_rate = np.mean(
        minhash.signature(elements, left)
        == minhash.signature(elements[::-1], right[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


def test_finds_connected_components_spanning_many_tasks(frame):
    nodes = random.Random(0).sample(range(-500, 500), 260)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:250]),
        tuple(nodes[258:]),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(frame(edges, "a bigint, b bigint"), links_per_task=60),
        expected,
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable adaptive query execution and automatic broadcast joins, so joins are planned as for large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("plain_shuffles")
def test_pointer_jumping_avoids_partition_skew_on_giant_component(frame):
    stars_df = frame(
        [(1, 0, 0), *((node, 1, node % 100) for node in range(2, 4000))],
        "node long, root long, task int",
    )
    partition_counts = (
        components._pointer_jump(stars_df)
        .groupBy(spark_partition_id(), "root")
        .count()
        .collect()
    )
    assert {row.root for row in partition_counts} == {0} and max(
        row["count"] for row in partition_counts
    ) < 1000


@pytest.mark.parametrize("max_fan_out", [100, 2], ids=["one hop", "three hops"])
def test_large_group_near_similarity_threshold_matches_brute_force(
    documents, monkeypatch, max_fan_out
):
    monkeypatch.setattr("moodwire.llm.routes.MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr("moodwire.llm.near_duplicates.TILE_SHINGLES", 3000)
    base_words = prose.words(0, 150)
    sliding_words = prose.words(1, 400)
    texts = [mutate_words(base_words, n, n % 6, ["one", "two"]) for n in range(260)]
    texts += [
        " ".join(sliding_words[start : start + 150]) for start in range(0, 250, 10)
    ]
    texts += [prose.text(seed, 40) for seed in range(2, 300)]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = brute_force_clusters(rows)
    assert 100 < sum(is_duplicate for *_, is_duplicate in expected) < 260
    assert_same_rows(cluster_near_duplicates(documents(rows)), expected)


def test_handles_edge_case_rows_and_empty_table(documents):
    similar_docs = [
        (1, prose.text(9003, 59_000).upper()),
        (2, "two words"),
        (3, "Two\u00a0 WORDS"),
        (4, "two words more"),
    ]
    rows = [*prose.make_edge_case_documents(), *similar_docs, (None, "two words")]
    duplicate_of = {9001: 9000, 9002: 9000, 9003: 1, 3: 2}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id in duplicate_of)
        for doc_id, _ in rows
    ]
    assert_same_rows(cluster_near_duplicates(documents(rows)), expected)
    assert_same_rows(
        drop_near_duplicates(documents(rows)),
        documents({row for row in rows if row[0] not in duplicate_of}),
    )
    assert drop_near_duplicates(documents([])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        prose.read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
