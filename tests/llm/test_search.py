"""Test top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitide.llm.search import PivotTable, quantize, top_k
from tests.llm.corpus import documents
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(int.__mul__, query_vector, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_matches = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_matches
        ]
    return sorted(results)


@pytest.mark.parametrize("spread, width", [(2, 3), (300, 24), (10**9, 4)])
def test_results_are_exact_across_blocks_and_ties(spark, spread, width):
    vectors = np.random.default_rng(1).integers(
        -spread, spread, (400, width), endpoint=True
    )
    rows = list(enumerate(vectors.tolist()))
    input_dfs = [
        documents(spark, input_rows, VECTORS_SCHEMA)
        for input_rows in (rows[::10], rows)
    ]
    result_df = top_k(*input_dfs, block_rows=150, block_queries=15)
    assert to_sorted_tuples(result_df) == brute_force(rows[::10], rows, 5)


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(20, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (np.tile(centroids, (200, 1)) + rng.normal(0, 10, (4000, 32))).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[None, :20], axis=2)
    table = PivotTable(np.arange(4000), vectors, distances)
    ids, _ = table.search(vectors[77], distances[77], 5, None)
    assert (
        ids.tolist() == np.argsort(-(vectors @ vectors[77]), kind="stable")[:5].tolist()
    )
    assert table.scored < 400


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25]),
        (2, []),
        (None, [9.0]),
    ]
    rows += [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan")]),
        (6, [float("inf")]),
        (7, [1e30]),
    ]
    raw_df = documents(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = raw_df.withColumn("vector", quantize(F.col("embedding")))
    assert to_sorted_tuples(vectors_df.filter("vec_id = 0"), "vector") == [([256, -1],)]
    result_df = top_k(vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df)
    assert to_sorted_tuples(result_df) == [(0, 1, 1, 256 * 128), (0, 2, 2, 0)]


def test_empty_tables_return_no_rows(spark):
    non_empty_df = documents(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert top_k(non_empty_df, empty_df).isEmpty()
    assert top_k(empty_df, non_empty_df).isEmpty()
