"""Test pivot search against brute-force k-nearest-neighbor search."""

from operator import mul
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import pivot_search


def brute_force_knn(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def assert_group_search_matches_brute_force(rows, queries, k):
    tagged_rows = [(*row, False) for row in rows] + [
        (*query, True) for query in queries
    ]
    schema = pa.schema(
        {"vec_id": pa.int64(), "vector": pa.list_(pa.int64()), "is_query": pa.bool_()}
    )
    actual = pivot_search._search_group(
        pa.table(list(zip(*tagged_rows)), schema=schema), k, pivots=4
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(rows, queries, k)
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_handles_ties_and_edge_case_vectors_across_blocks(spark):
    valid = list(enumerate(np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist()))
    valid += [(vec_id, [1, 1, 1, 1]) for vec_id in range(300, 450)]
    valid += [
        (450, []),
        (-10, [5]),
        (460, [1, 2, 3, 4, 5, 6]),
        (470, [2**31 + 1] * 1),
        (471, [2**31 + 3, 7]),
    ]
    invalid = [(480, None), (490, [1, None]), (None, [9, 9, 9, 9]), (500, [2**40])]
    vectors = spark.createDataFrame(
        valid + valid[:20] + invalid, "vec_id long, vector array<long>"
    )
    vectors = vectors.selectExpr("*", "'own' AS row", "'own' AS score")
    result = pivot_search.search_top_k(
        vectors.filter("vec_id % 2 = 0"), vectors, k=7, pivots=4, block_size=100
    )
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        valid, [row for row in valid if row[0] % 2 == 0], 7
    )


def test_quantized_search_with_fewer_than_k_candidates(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [1e30]),
        (5, [None]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = embeddings.withColumn("vector", pivot_search.quantize("embedding", 64))
    assert sorted(
        map(tuple, pivot_search.search_top_k(vectors, vectors).collect())
    ) == [(0, 1, 1, 1984), (1, 1, 0, 1984)]


def test_block_count_grows_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK_NUMBERS", 10_000)

    def count_query_blocks(dimension):
        vectors = spark.range(999).selectExpr(
            "id AS vec_id", f"array_repeat(id, {dimension}) AS vector"
        )
        return pivot_search.count_blocks(vectors, vectors, pivots=4, block_size=None)[0]

    assert [count_query_blocks(dimension) for dimension in (6, 96, 996)] == [1, 10, 100]


def test_single_queries_prune_most_clustered_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-60, 60, (25, 32)), 80, axis=0) + rng.integers(
        -3, 4, (2000, 32)
    )
    table = pivot_search.PivotTable(np.arange(2000), vectors, pivots=32)
    for query_id in range(0, 2000, 100):
        scores = vectors @ vectors[query_id]
        assert (table.upper_bounds(vectors[query_id]) >= scores).all()
        expected = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        assert table.best(query_id, vectors[query_id], 10)[0].tolist() == expected
    assert table.scored < 0.1 * 20 * 2000


def test_batched_queries_prune_most_clustered_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-60, 60, (25, 32)), 80, axis=0) + rng.integers(
        -3, 4, (2000, 32)
    )
    table = pivot_search.PivotTable(np.arange(2000), vectors, pivots=32)
    for batch in table.batches(vectors):
        assert (table.upper_bounds(vectors[batch]) >= vectors[batch] @ vectors.T).all()
        table.best(batch, vectors[batch], 10)
    assert 0 < table.scored < 0.1 * 2000 * 2000


def test_upper_bounds_are_computed_in_batches():
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 10, (400, 8)).tolist()))
    table_cls = pivot_search.PivotTable
    with patch.object(
        table_cls, "upper_bounds", autospec=True, side_effect=table_cls.upper_bounds
    ) as upper_bounds:
        assert_group_search_matches_brute_force(rows, rows, k=5)
    assert 0 < upper_bounds.call_count <= 5


@pytest.mark.parametrize("size", [0, 2**11 - 4, 2**12, 2**25, 2**27])
def test_handles_near_ties_duplicate_ids_and_empty_vectors_across_magnitudes(
    monkeypatch, size
):
    monkeypatch.setattr(pivot_search, "BATCH_QUERIES", 16)
    monkeypatch.setattr(pivot_search, "STEP_CANDIDATES", 32)
    vectors = (size + np.random.default_rng(3).integers(-3, 4, (200, 4))).tolist() + [
        [],
        [0],
        [1],
    ]
    rows = [(i % 150, vector) for i, vector in enumerate(vectors)]
    for k in (1, 40, 300):
        assert_group_search_matches_brute_force(rows, rows[::2], k)


def test_handles_no_queries_no_candidates_and_empty_vectors():
    rows = [(1, []), (2, [])]
    for candidates, queries in [
        (rows, []),
        ([], rows),
        (rows, rows),
        (rows[:1], rows[:1]),
    ]:
        assert_group_search_matches_brute_force(candidates, queries, k=3)
