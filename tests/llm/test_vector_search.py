"""Tests for exact and approximate nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from ordercast.llm import exact_search, jobs, jobs_sql, vectors
from ordercast.llm.exact_search import (
    Columns,
    quantise_embeddings,
    prune_candidates,
    top_k,
)
from ordercast.llm.neighbour_index import NeighbourIndex
from ordercast.llm.small_world import NO_NODE, SmallWorld
from ordercast.llm.tables import read_embeddings
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.5]),
    (3, [0.5, -1.0]),
    (4, [0.0, -0.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [NAN, 1.0]),
    (8, [-INFINITY, 1.0]),
    (None, [9.0, 9.0]),
]


def table(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_knn(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(neighbour_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("largest", [2, 10**9])
def test_exact_search_handles_ties_duplicates_and_scores_beyond_double_precision(
    spark, as_if_large, largest
):
    points = np.random.default_rng(0).integers(-largest, largest + 1, (900, 9))
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()), "long")
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        7,
        shard_rows=300,
        block_rows=150,
    )
    assert_rows_equal(result_df, brute_force_knn(points, range(0, 900, 5), 7))
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_bounds_prune_candidates_before_reading_all_dimensions():
    points = np.random.default_rng(0).normal(size=(3000, 32)) * 0.8 ** np.arange(32)
    blocks = np.array_split(np.arange(32), exact_search.DIMENSION_BLOCKS)
    scores = points[:5] @ points.T
    thresholds = np.sort(scores)[:, -10]
    queries = Columns.of(points[:5], blocks)
    candidates = Columns.of(points, blocks)
    assert np.array_equal(
        prune_candidates(queries, candidates, thresholds),
        np.nonzero(scores >= thresholds[:, None]),
    )
    first_half = Columns(candidates.values[:4], candidates.remaining)
    assert (
        len(prune_candidates(queries, first_half, thresholds)[0]) < 0.01 * scores.size
    )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = quantise_embeddings(
        with_conflicting_columns(table(spark, [*EDGE_CASE_VECTORS, (9, [])])), 3
    )
    expected = [(1, 1, 2, 3), (1, 2, 3, 3), (1, 3, 4, 0), (1, 4, 9, 0)]
    assert_rows_equal(
        top_k(vectors_df.filter("vec_id IN (1, 5, 6, 7, 8)"), vectors_df, 20), expected
    )
    overflow_df = quantise_embeddings(
        table(spark, [(1, [3e38]), (2, [3e38]), (3, [-3e38])]), 64
    )
    assert_rows_equal(
        top_k(overflow_df.limit(1), overflow_df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )


def test_exact_neighbours_job_matches_sql(spark, large_dir):
    assert_rows_equal(
        jobs.exact_neighbours(spark, large_dir),
        run_sql(large_dir, jobs_sql.EXACT_NEIGHBOURS),
    )


def test_graph_layers_shrink_and_link_distinct_neighbours_within_layer():
    graph = SmallWorld.build(
        np.random.default_rng(0).normal(size=(700, 8)), degree=4, beam=16
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 9),
        (175, 4),
        (43, 4),
        (10, 4),
        (2, 4),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert (
                neighbours
                and len(set(neighbours) - {node}) == len(neighbours)
                and max(neighbours) < len(layer)
            )


@pytest.mark.parametrize("shape", ["uneven lengths", "clusters", "a third alike"])
def test_saved_index_reaches_90_percent_recall(spark, tmp_path, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 32))
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (3000, 1))
    elif shape == "clusters":
        points = 0.1 * points + points[rng.integers(0, 30, 3000)]
    else:
        points[::6], points[3::6] = points[0], points[0] + 1e-4 * points[3::6]
    vectors_df = table(spark, enumerate(points.tolist()))
    NeighbourIndex.build(vectors_df, shard_rows=1000).save(str(tmp_path))
    index = NeighbourIndex.load(spark, str(tmp_path))
    assert (index.shards, index.rows.count()) == (3, 3000)

    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 10, block_rows=80)
    )
    pairs = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in results}
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_knn(
            points, range(0, 3000, 20), 10
        )
    }
    assert len(pairs) == len(results) == len(exact_pairs) and len(
        pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)
    assert [score for *_, score in results] == pytest.approx(
        [points[q] @ points[n] for q, _, n, _ in results]
    )


def test_approximate_search_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(table(spark, EDGE_CASE_VECTORS))
    assert_rows_equal(
        NeighbourIndex.build(vectors_df, shard_rows=4).search(
            vectors_df.filter("vec_id != 3"), 20
        ),
        [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.5), (2, 2, 3, 0.25)],
    )


def test_approximate_neighbours_job_recall(spark, large_dir):
    vectors_df = read_embeddings(spark, large_dir)
    approximate_df = jobs.approximate_neighbours(spark, large_dir)
    exact_df = top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    assert vectors.recall(approximate_df, exact_df) >= 0.95
    assert (
        approximate_df.select("query_id", "vec_id").distinct().count()
        == exact_df.count()
    )
