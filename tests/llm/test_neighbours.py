"""Tests for approximate nearest-neighbour search with random-projection forests."""

from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinmart.llm import neighbours
from kinmart.llm.neighbours import IndexSettings, nearest_neighbours
from kinmart.llm.projection_forest import Forest
from kinmart.llm.reports import embedding_neighbours
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import read_test_columns, add_colliding_columns
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    return literal_table(spark, "vec_id long, embedding array<double>", rows)


def recall(actual: list[tuple], vectors: dict, query_ids: list[int], k: int) -> float:
    """Return recall@k, counting a true neighbour only if its score also matches exactly."""
    assert sorted(row[:2] for row in actual) == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    ground_truth = {
        (query, *neighbour)
        for query in query_ids
        for neighbour in brute_force.nearest(vectors, query, k)
    }
    return len(
        ground_truth & {(query, vec_id, score) for query, _, vec_id, score in actual}
    ) / len(ground_truth)


def test_few_leaves_give_high_recall_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 32)), 30, axis=0) + rng.normal(
        0, 0.2, (6_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(vectors, 8, 32, rng)
    queries = vectors[::100]
    candidates = np.hstack(
        [forest.leaves[leaves] for leaves in islice(forest.search(queries), 10)]
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert candidates.shape[1] < 0.05 * len(vectors)
    assert (
        np.mean(
            [
                np.isin(true_ids, candidate_ids).mean()
                for true_ids, candidate_ids in zip(ground_truth, candidates)
            ]
        )
        > 0.95
    )


def test_search_visits_every_leaf_once():
    rng = np.random.default_rng(0)
    forest = Forest(rng.normal(size=(100, 5)), 3, 8, rng)
    visited = np.stack(list(forest.search(rng.normal(size=(4, 5)))))
    assert (np.sort(visited, axis=0).T == np.arange(len(forest.leaves))).all()


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(shard_rows=100, block_rows=20),
        IndexSettings(probes=16, sample_rows=32, part_rows=16, leaf_size=16),
    ],
    ids=["tiled parts", "trees below parts"],
)
def test_recall_with_unequal_norms(spark, settings):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(3_000, 16)) * rng.uniform(0.2, 3, (3_000, 1))).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    actual = collect_rows(
        nearest_neighbours(
            vectors_df, vectors_df.where(F.col("vec_id") % 50 == 0), 10, settings
        )
    )
    assert recall(actual, vectors, list(range(0, 3_000, 50)), 10) >= 0.9


def test_searches_more_leaves_when_k_exceeds_leaf_size(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(45, 4)).tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    for k in (43, 44):
        actual = collect_rows(
            nearest_neighbours(
                vectors_df,
                vectors_df,
                k,
                IndexSettings(recall=0.05, trees=2, leaf_size=3),
            )
        )
        assert recall(actual, vectors, list(vectors), k) == 1


def test_search_cost_scales_linearly_for_clustered_vectors(spark, monkeypatch):
    costs = []
    original_in_parts = neighbours._in_parts

    def partition_and_record_cost(*args):
        partitioned_df = original_in_parts(*args)
        sizes = np.array(
            collect_rows(
                partitioned_df.groupBy("part").agg(
                    F.count_if("is_query"), F.count_if(~F.col("is_query"))
                )
            )
        )
        costs.append([sizes[:, 1] @ sizes[:, 2], sizes[:, 1:].sum()])
        return partitioned_df

    monkeypatch.setattr(neighbours, "_in_parts", partition_and_record_cost)
    for size in (16_000, 32_000):
        rng = np.random.default_rng(3)
        vectors = np.repeat(rng.normal(size=(size // 40, 32)), 40, axis=0) + rng.normal(
            0, 0.15, (size, 32)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
        actual = np.array(
            sorted(
                collect_rows(
                    nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
                )
            )
        )
        kth_best_scores = np.sort(vectors[::20] @ vectors.T)[:, -20]
        assert (
            np.mean(actual[:, 3].reshape(-1, 20) >= kth_best_scores[:, None] - 1e-9)
            >= 0.9
        )
    (n_pairs_small, n_rows_small), (n_pairs_large, n_rows_large) = costs
    assert (
        n_pairs_large < 2.7 * n_pairs_small
        and n_rows_large < 2.3 * n_rows_small
        and n_pairs_large < 0.15 * size * size / 20
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [float("nan"), 1.0]),
        (9, [float("inf"), 1.0]),
    ]
    vectors_df = add_colliding_columns(
        make_vectors_df(spark, [*rows, (10, [1.0, 1.0, 1.0])]),
        "id",
        "vector",
        "rank",
        "score",
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.where(~F.col("vec_id").isin(1, 2, 3))
    )
    assert_same_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_ties_between_identical_vectors_resolve_to_smallest_ids(spark):
    vectors_df = make_vectors_df(spark, [(n, [0.1, 0.7, 0.3]) for n in range(1_000)])
    result = nearest_neighbours(vectors_df, vectors_df.where(F.col("vec_id") == 1), 3)
    assert_same_rows(result.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_handles_empty_index(spark):
    assert (
        collect_rows(
            nearest_neighbours(
                make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1.0])])
            )
        )
        == []
    )


def test_report_meets_recall_target(spark, medium):
    vectors = dict(read_test_columns(medium, "embeddings", "vec_id", "embedding"))
    actual = collect_rows(embedding_neighbours(spark, medium))
    assert recall(actual, vectors, sorted(n for n in vectors if n % 20 == 0), 20) >= 0.9
