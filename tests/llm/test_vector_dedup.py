"""Test spherical cap filters and embedding deduplication against brute-force pairwise comparison."""

import itertools

import numpy as np

from parcelworks.llm.cap_filters import (
    build_filter_codes,
    list_decode,
    find_matching_filters,
)
from parcelworks.llm.vector_dedup import cosine_components
from tests.llm import brute_force
from tests.llm.made_up import make_embeddings_df, make_invalid_vectors
from tests.support import assert_same_rows


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_finds_all_filters_above_threshold():
    (code, *_), threshold = build_filter_codes(100, 48, 0.95, 0.1, seed=0)
    unit_vectors = normalize(np.random.default_rng(0).standard_normal((30, 48)))
    directions = np.array(
        [sum(codewords) for codewords in itertools.product(*code.transpose(1, 2, 0))]
    )
    expected = np.argwhere(unit_vectors @ directions.T >= threshold).tolist()
    assert (
        np.column_stack(list_decode(unit_vectors, code, threshold)).tolist() == expected
    )
    assert 30 < len(expected) < 120


def test_pairs_at_cosine_threshold_share_a_filter_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(1)
    codes, threshold = build_filter_codes(50_000, 64, 0.95, 1e-3, seed=0)

    def get_filter_sets(unit_vectors):
        filter_ids, offsets = find_matching_filters(unit_vectors, codes, threshold)
        return list(map(set, np.split(filter_ids, offsets[1:-1])))

    unit_vectors = normalize(rng.standard_normal((2_000, 64)))
    left = get_filter_sets(unit_vectors)
    right = get_filter_sets(make_vectors_at_cosine(rng, unit_vectors, 0.95))
    assert sum(map(set.isdisjoint, left, right)) <= 8
    assert all(map(set.isdisjoint, left, right[1:]))


def test_components_match_brute_force_with_edge_cases_and_split_groups(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.standard_normal((60, 24)))
    chain = list(
        itertools.accumulate(
            range(12),
            lambda prev, _: make_vectors_at_cosine(rng, prev, 0.96),
            initial=base[0],
        )
    )
    cluster = make_vectors_at_cosine(rng, np.tile(base[1], (70, 1)), 0.975)
    borderline = [
        *make_vectors_at_cosine(rng, base[10:20], 0.9501),
        *make_vectors_at_cosine(rng, base[20:30], 0.9499),
    ]
    unit_vectors = [*base, *chain, *cluster, *[base[2]] * 20, *borderline]
    ids = [*rng.permutation(len(unit_vectors)).tolist(), 500, 500, None, 501, 502, 503]
    vectors = [(vector * rng.choice([1, 3])).tolist() for vector in unit_vectors]
    vectors += [base[3].tolist()] * 3 + [
        (base[4] * 1e300).tolist(),
        [2.0],
        np.eye(24)[0].tolist(),
    ]
    unit_vectors += [*[base[3]] * 3, base[4], np.eye(24)[0], np.eye(24)[0]]
    invalid = make_invalid_vectors(600, 24) + make_invalid_vectors(700, 24)

    actual_df = cosine_components(
        make_embeddings_df(spark, [*zip(ids, vectors), *invalid]),
        miss_rate=1e-6,
        cell_nodes=16,
    )
    expected = brute_force.classes(
        ids, lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.95
    )
    expected += [(vec_id, vec_id, 0, True) for vec_id, _ in invalid]
    assert_same_rows(
        actual_df.select("vec_id", "component_id", "n_links", "kept").collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cosine_components(make_embeddings_df(spark, [])).collect() == []
