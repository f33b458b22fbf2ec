"""Pruned top-k inner product search matches brute-force search."""

import math

import numpy as np
import pytest

from hazeflow.llm import queries
from hazeflow.llm.corpus import read_corpus
from hazeflow.llm.search import buckets
from hazeflow.llm.search.buckets import Vectors, find_top_k_matches
from hazeflow.llm.search.top_k import quantize_embeddings, top_inner_products
from tests.llm.documents import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, rows, k):
    matches = []
    for query_id, query in query_rows:
        products = (
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in products
        )[:k]
        matches += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(matches)


def generate_vectors(count, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    directions = rng.normal(size=(count, dimensions))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    values = np.floor(40 * directions * rng.lognormal(0, spread, (count, 1))).astype(
        np.int64
    )
    values[::3], values[::50] = values[1], 0
    return values


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 0.5), (3, 0), (4, 1), (32, 1.5)]
)
def test_buckets_prune_most_candidates_without_losing_matches(
    monkeypatch, dimensions, spread
):
    values = generate_vectors(6000, dimensions, spread)
    vectors = Vectors(np.arange(6000), values, np.linalg.norm(values, axis=1))
    scored_counts, as_scores = [], buckets._as_scores
    monkeypatch.setattr(
        buckets, "_as_scores", lambda p: scored_counts.append(p.size) or as_scores(p)
    )
    actual, _ = find_top_k_matches(
        vectors.take(slice(30)), vectors, 5, np.full(30, -(2**63))
    )
    rows = list(enumerate(values.tolist()))
    assert list(zip(*actual)) == [
        (row[0], *row[2:]) for row in brute_force_top_k(rows[:30], rows, 5)
    ]
    assert sum(scored_counts) < 0.5 * 30 * 6000


@pytest.mark.parametrize("settings", [{}, {"tile_values": 60}])
def test_result_is_independent_of_tile_size(spark, settings):
    rows = list(enumerate(generate_vectors(2500, 4, 0.3).tolist()))
    vectors = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    actual = top_inner_products(
        vectors.filter("vec_id < 40"), vectors, 9, **settings
    ).collect()
    assert sorted(actual) == brute_force_top_k(rows[:40], rows, 9)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**40, 3]),
        (2, [2**62, -1]),
        (3, []),
        (4, [5]),
        (4, [5]),
        (5, [-(2**30), 1, 7]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = top_inner_products(vectors, vectors).collect()
    assert sorted(actual) == brute_force_top_k(dict(valid_rows).items(), valid_rows, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_matches_without_other_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = top_inner_products(vectors, vectors)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def test_quantization_drops_null_and_non_finite_embeddings(spark):
    rows = enumerate(
        [[0.5, -0.001], None, [1.0, None], [math.nan], [0.0, -math.inf], []]
    )
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(quantize_embeddings(embeddings).collect()) == [(0, [32, -1]), (5, [])]


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = read_corpus(spark, sample_dir, "embeddings").collect()
    rows = [
        (vec_id, [math.floor(64 * x) for x in values]) for vec_id, values in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert sorted(queries.nearest_vectors(spark, sample_dir).collect()) == expected
