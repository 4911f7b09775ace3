from __future__ import annotations

import math

import numpy as np
import pytest

from moodwire.llm import queries, queries_sql
from moodwire.llm.neighbours import nearest_neighbours
from moodwire.llm.quantised_tiles import QuantisedVectors, nearest_in_block
from tests.comparison import assert_matches_sql, assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(query_ids, vectors, k):
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vector))
            for n, vector in vectors.items()
        }
        nearest = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(nearest, 1))


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_dot_product_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.standard_cauchy((80, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (80, 1)
    )
    quantised = QuantisedVectors.of(np.arange(80), vectors)
    lower, upper = quantised.product_bounds(quantised)
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()


def test_pruning_across_tiles_keeps_every_neighbour(monkeypatch):
    monkeypatch.setattr("moodwire.llm.quantised_tiles.TILE_CANDIDATES", 37)
    vectors = 1 + np.random.default_rng(0).normal(scale=0.02, size=(300, 8))
    block = QuantisedVectors.of(np.arange(300), vectors)
    actual = zip(*(column.tolist() for column in nearest_in_block(block, block, 5)))
    expected = brute_force_neighbours(range(300), dict(enumerate(vectors.tolist())), 5)
    assert_same_rows(
        list(actual),
        [(query_id, vec_id, score) for query_id, _, vec_id, score in expected],
    )


@pytest.mark.parametrize("block_components", [10**6, 200])
def test_ties_between_duplicate_vectors_are_broken_by_id(wide_frame, block_components):
    random_vectors = np.random.default_rng(0).integers(1, 9, (300, 4)) * [
        1.0,
        -1.0,
        0.5,
        2.0,
    ]
    vectors = {
        n: [8.0, -8.0, 4.0, 15.0] if n % 3 == 0 else random_vectors[n].tolist()
        for n in range(300)
    }
    df = wide_frame(vectors.items(), VECTORS_SCHEMA)
    actual = nearest_neighbours(df.filter("vec_id % 4 = 0"), df, 7, block_components)
    assert_same_rows(actual, list(brute_force_neighbours(range(0, 300, 4), vectors, 7)))


def test_handles_edge_case_rows_and_empty_tables(wide_frame):
    valid = {-20: [1.0, 2.0], 1: [-1.0, -1.0], 2: [3.0], 3: [2.0**127, 2.0**-140, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    df = wide_frame(
        [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        nearest_neighbours(df, df, 20), list(brute_force_neighbours(valid, valid, 20))
    )
    single_id_df = df.filter("vec_id = 1")
    empty_df = df.limit(0)
    for query_df, candidate_df in (
        (df, empty_df),
        (empty_df, df),
        (single_id_df, single_id_df),
    ):
        assert nearest_neighbours(query_df, candidate_df, 20).collect() == []


def test_full_recall_on_sample_embeddings(spark, large_data_dir):
    actual = queries.embedding_neighbours(spark, large_data_dir)
    assert_matches_sql(actual, queries_sql.EMBEDDING_NEIGHBOURS, large_data_dir)
