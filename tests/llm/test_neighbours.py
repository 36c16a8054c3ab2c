"""Test inner-product nearest neighbour search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from parcelworks.llm import neighbours
from parcelworks.llm.dimension_scan import rejection_bounds, filter_candidate_pairs
from parcelworks.llm.neighbours import (
    build_index,
    nearest_neighbours,
    estimate_probes_for_recall,
    search,
)
from parcelworks.llm.vectors import l2_normalize
from tests.llm.made_up import make_embeddings_df, make_invalid_vectors
from tests.support import assert_same_rows, get_physical_plan


def brute_force_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-float(np.sum(vectors[query_id] * vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        candidates = [
            (vec_id, -neg_score) for neg_score, vec_id in ranked if vec_id != query_id
        ]
        rows += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:k], 1)
        ]
    return rows


def test_rejection_bounds_are_exceeded_at_configured_rate():
    unit_vectors, _ = l2_normalize(
        np.random.default_rng(0).standard_normal((100_000, 40))
    )
    partial_squared_norms = np.cumsum(unit_vectors**2, axis=1)[:, [15, 31]]
    *bounds, final_bound = rejection_bounds([16, 16, 8], 0.01)
    assert (partial_squared_norms > bounds).mean(axis=0) == pytest.approx(
        [0.01, 0.01], rel=0.15
    ) and final_bound == 1


def test_filter_prunes_most_candidates_early_and_keeps_similar_pairs():
    unit_vectors, _ = l2_normalize(np.random.default_rng(1).standard_normal((600, 128)))
    blocks = np.split(unit_vectors.astype(np.float32), 8, axis=1)
    bounds = rejection_bounds([16] * 8, 1e-3)
    halfway_candidates, _ = filter_candidate_pairs(
        blocks[:4], blocks[:4], np.full((600, 600), 0.4), bounds
    )
    distances = np.cumsum(
        [np.square(block[:, None] - block).sum(axis=2) for block in blocks[:4]], axis=0
    )
    within_bounds = (distances.T <= 1.2 * np.array(bounds[:4])).all(axis=2)
    assert (
        len(halfway_candidates) == pytest.approx(within_bounds.sum(), rel=2e-3)
        and round(within_bounds.mean(), 2) <= 0.1
    )

    actual_pairs = set(
        zip(*filter_candidate_pairs(blocks, blocks, np.full((600, 600), 0.2), bounds))
    )
    expected_pairs = set(zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.2)))
    assert len(expected_pairs) > 1_500 and len(
        expected_pairs ^ actual_pairs
    ) <= 0.005 * len(expected_pairs)


def test_recall_with_varying_norms_skewed_lists_and_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(2)
    matrix = (
        rng.standard_normal((30, 40))[rng.integers(30, size=3_000)]
        + rng.standard_normal((3_000, 40)) / 2
    )
    matrix *= rng.uniform(0.5, 2, (3_000, 1))
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    index = build_index(embeddings_df, sample_rows=1_000, shard_rows=400)
    shard_sizes = dict(index.table.groupBy("shard").count().collect())
    assert sum(shard_sizes.values()) == 3_000 and max(shard_sizes.values()) <= 450

    n_probes = estimate_probes_for_recall(
        index, queries_df, 10, 0.97, sample_queries=60
    )
    result_df = search(index, queries_df, 10, n_probes)
    actual = result_df.collect()
    expected = brute_force_neighbours(dict(enumerate(matrix)), range(0, 3_000, 25), 10)
    assert n_probes < len(
        index.list_sizes
    ) / 3 and "Cartesian" not in get_physical_plan(result_df)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.92 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], rel=1e-12
    )


def test_handles_ties_edge_cases_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        5: [1.0, 0.0, 0.0],
        3: [1.0, 0.0, 0.0],
        9: [1.0, 2.0, 0.0],
        1: [-4.0, 0.5, 1.0],
        7: [1.0, 0.0, 0.0],
    }
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (9, [0.5, 9.0, 9.0]),
        (8, [3.0]),
        (None, [9.0] * 3),
    ]
    embeddings_df = make_embeddings_df(spark, rows + make_invalid_vectors(100, 3))
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in (valid_vectors | {8: [3.0, 0.0, 0.0]}).items()
    }
    assert_same_rows(
        nearest_neighbours(embeddings_df, embeddings_df).collect(),
        brute_force_neighbours(vectors, vectors, 20),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        nearest_neighbours(
            empty_df, make_embeddings_df(spark, [(1, [1.0, 2.0])])
        ).collect()
        == []
    )
