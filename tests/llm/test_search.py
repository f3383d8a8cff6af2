"""Tests for exact top-k inner product search against a brute-force all-pairs reference."""

from random import Random

import numpy as np
import pytest

from stipend.llm import queries, search
from stipend.llm.search import coordinate_candidates, top_inner_products
from tests.llm.support import assert_equals_sql, with_conflicting_columns
from tests.support import assert_rows, rows


def table(spark, vectors, element_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(vectors), f"vec_id long, embedding array<{element_type}>"
        )
    )


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vectors[i]))
            for i in vectors
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda i: (-scores[i], i))[:k]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    return expected


@pytest.mark.parametrize("kind", ["long", "double"])
def test_pruned_search_matches_brute_force_across_vector_norms(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(search, "SEEDS", 3)
    monkeypatch.setattr(search, "BUCKET_SIZE", 8)
    rng = Random(0)
    convert = round if kind == "long" else float
    stddevs = [rng.choice([1, 30, 100, 150]) for _ in range(700)]
    vectors = [
        [convert(abs(rng.gauss(0, stddev))) for _ in range(4)] for stddev in stddevs
    ]
    vectors += [
        [convert(x) for x in vector]
        for vector in [[300] * 4] * 150 + [[0] * 4, [-5] * 4] * 9
    ]
    rng.shuffle(vectors)
    vectors_df = table(spark, enumerate(vectors), kind)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 5, 40, 100
    )
    assert_rows(
        rows(result_df),
        brute_force_top_k(dict(enumerate(vectors)), range(0, len(vectors), 3), 5),
    )


def test_coordinate_filter_prunes_most_vectors_without_false_negatives():
    unit_vectors = np.random.default_rng(0).normal(size=(600, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    is_candidate = coordinate_candidates(
        unit_vectors[:100], unit_vectors, np.full(100, 0.95)
    )
    assert (
        is_candidate[unit_vectors[:100] @ unit_vectors.T >= 0.95].all()
        and is_candidate.mean() < 0.1
    )


def test_inner_products_beyond_double_precision_are_exact(spark):
    vectors = {0: [2**31, 1], 1: [2**31, 1], 2: [2**31, 2], 3: [2**31, 3]}
    vectors_df = table(spark, [*vectors.items(), (4, [2**40, 0])])
    assert rows(top_inner_products(vectors_df, vectors_df, 2)) == brute_force_top_k(
        vectors, list(vectors), 2
    )


def test_ignores_invalid_vectors(spark):
    valid = {0: [1.0, 2.0], 1: [3.0], 2: [], 3: [-1.0, 0.0, 9.0]}
    invalid = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-float("inf")],
    ]
    extra_rows = [
        *enumerate(invalid, 10),
        (0, [1.0, 2.0]),
        (1, None),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, [*valid.items(), *extra_rows], "double")
    assert rows(top_inner_products(vectors_df, vectors_df)) == brute_force_top_k(
        valid, list(valid), 5
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(1, [1])])
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert rows(top_inner_products(vectors_df, queries_df)) == []


def test_query_matches_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.1")
    assert_equals_sql(queries.nearest_vectors(spark, folder), folder, "nearest_vectors")
