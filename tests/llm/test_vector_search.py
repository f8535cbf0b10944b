import math

import numpy as np
import pytest

from ebbwatch.llm import block_max, hash_forest, queries, query_sql
from ebbwatch.llm.vector_search import TopK
from tests.helpers import assert_same_rows, read, sql, to_sorted_tuples

INVALID_VECTOR_ROWS = [
    (None, [1.0, 1.0]),
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [1.0, -math.inf]),
]


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("segment", "batch", "floor", "rank", "score")
        ),
    )


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return matches


def recall(actual, expected) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate unit vectors in tight clusters of 64 consecutive rows."""
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(count // 64, 32)), 64, axis=0) + rng.normal(
        0, 0.15, (count, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CountingTopK(TopK):
    offered = 0

    def offer(self, ids, scores):
        self.offered += len(ids)
        super().offer(ids, scores)


def test_exact_search_matches_reference_sql(spark, large):
    expected = sql(query_sql.EXACT_TOP_MATCHES, embeddings=read(large, "embeddings"))
    assert_same_rows(queries.exact_top_matches(spark, large), expected)


def test_pruning_is_exact_across_rounds_with_many_ties(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (1500, 4)) / 3
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = block_max.top_k(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), 10, tile_components=400
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(np.floor(1024 * vectors).astype(int), range(0, 1500, 25), 10)
    )


def test_most_blocks_are_pruned_when_vectors_are_clustered_by_id():
    vectors = make_clustered_vectors(6400)
    top_k = CountingTopK(10, own_id=100)
    block_max.BlockIndex(
        np.arange(len(vectors)), vectors, scale=2**20, block_rows=8
    ).search(vectors[100], top_k)
    assert top_k.ids.tolist() == [
        row[2] for row in brute_force_top_k(vectors, [100], 10)
    ]
    assert top_k.offered < len(vectors) / 30


def test_hash_forest_terminates_early_on_clustered_vectors(monkeypatch):
    vectors = make_clustered_vectors(6400)
    top_k = TopK(10, own_id=100)
    visited = []
    forest = hash_forest.HashForest(
        np.arange(len(vectors)), vectors, recall=0.999, trees=32, seed=1
    )
    original_ascend = forest.ascend

    def spy_ascend(direction):
        for depth, rows in original_ascend(direction):
            visited.extend(rows)
            yield depth, rows

    monkeypatch.setattr(forest, "ascend", spy_ascend)
    forest.search(vectors[100], top_k)
    assert top_k.ids.tolist() == [
        row[2] for row in brute_force_top_k(vectors, [100], 10)
    ]
    assert len(visited) == len(set(visited)) < len(vectors) / 30


def test_exact_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [2.0]),
        (1, [2.0]),
        (1, [1.0, 5.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [2.0**40, 1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (5, [-1e300, 0.0]), *INVALID_VECTOR_ROWS]
    )
    actual = to_sorted_tuples(
        block_max.top_k(vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 20"), 10)
    )
    assert [row[2:] for row in actual] == [
        (4, 2**60 - 1024),
        (1, 2**21),
        (2, 0),
        (3, 0),
        (5, 1 - 2**63),
    ]


def test_hash_forest_meets_recall_target_with_exact_scores(spark, large):
    vectors = np.array(
        read(large, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    actual = sorted(to_sorted_tuples(queries.approximate_neighbours(spark, large)))
    expected = brute_force_top_k(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-14
    )
    assert recall(actual, expected) > 0.95


def test_recall_holds_across_segments_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = hash_forest.nearest(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 20, tile_components=24 * 300
    )
    assert (
        recall(
            to_sorted_tuples(result_df),
            brute_force_top_k(vectors, range(0, 3000, 50), 20),
        )
        > 0.95
    )


def test_hash_forest_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (5, [3.0]),
        (5, [3.0]),
        (4, [3.0, 7.0]),
    ]
    vectors_df = make_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    result_df = hash_forest.nearest(
        vectors_df, vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 20"), 20
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 4, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("search", [block_max.top_k, hash_forest.nearest])
def test_result_is_empty_without_queries_or_candidates(spark, search):
    one_row_df = make_vectors_df(spark, [(0, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        search(*inputs, 5).isEmpty()
        for inputs in (
            (one_row_df, empty_df),
            (empty_df, one_row_df),
            (one_row_df, one_row_df),
        )
    )
