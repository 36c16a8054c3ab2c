"""Test the shingle-based Jaccard join and its components against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelworks.llm import staging
from parcelworks.llm.components import connected_components
from parcelworks.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from parcelworks.llm.linking import plan_tiles
from parcelworks.llm.minhash import (
    MinHasher,
    min_matches_per_step,
    similarity_posterior,
    prune_pairs,
    hash_shingles,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def corpus():
    rng = random.Random(2)
    original, chained_text, long_text, boundary_words = (
        generate_text(rng, 120),
        generate_text(rng, 90),
        generate_text(rng, 30_000),
        words(rng, 24),
    )
    texts = [
        None,
        None,
        "",
        " \n",
        "two words",
        "Two  WORDS\n",
        "two other words",
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    texts += [original] * 15 + [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(50)
    ]
    texts += [
        chained_text := replace_random_words(rng, chained_text, 1) for _ in range(25)
    ]
    # Threshold boundary: the second text shares 16 of the first text's 20 shingles, and the third shares 15.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[5:]),
    ]
    texts += [f"{original[:500]} {generate_text(rng, 40)}" for _ in range(15)] + [
        long_text[:5_000] + generate_text(rng, 5_000)
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 30)
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_text(rng, 30)),
        (None, original),
        (None, "alone"),
    ]


def test_similarity_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (0, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert similarity_posterior(matches, 32, 0.8) == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-5
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = random.Random(3)
    hasher = MinHasher.for_threshold(0.8, 1e-5)
    texts = [words(rng, 104) for _ in range(300)]

    def sketch_prefixes(length):
        return hasher.sketch(
            *hash_shingles(pa.array([" ".join(text[:length]) for text in texts]), 5)
        )

    (full_sigs, buckets), (similar_sigs, similar_buckets), (dissimilar_sigs, _) = (
        sketch_prefixes(104),
        sketch_prefixes(84),
        sketch_prefixes(44),
    )
    min_matches = min_matches_per_step(hasher.size, 0.8, 1e-5)
    candidate_mask = np.eye(300, dtype=bool)
    assert (full_sigs == similar_sigs).mean() == pytest.approx(0.8, abs=0.01)
    assert (buckets == similar_buckets).any(axis=1).all()
    assert (
        prune_pairs(candidate_mask, full_sigs, similar_sigs, min_matches).sum() == 300
    )
    assert (
        prune_pairs(candidate_mask, full_sigs, dissimilar_sigs, min_matches).sum() == 0
    )


def test_skewed_bucket_splits_into_bounded_cells_with_one_tile_per_pair(spark):
    nodes_df = spark.range(400).selectExpr(
        "id AS node", "0.02D AS weight", "array(-1L, id % 7, 100 + id) AS buckets"
    )
    cells_df, tiles_df = plan_tiles(nodes_df)
    cell_sizes = dict(cells_df.groupBy("cell").count().collect())
    assert sum(cell_sizes.values()) == 400 and max(cell_sizes.values()) < 75
    assert sorted(tiles_df.collect()) == [
        (a, b) for a in sorted(cell_sizes) for b in sorted(cell_sizes) if a <= b
    ]


def test_connected_components_handles_long_chains(spark, conf):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    links_df = (
        spark.range(900)
        .filter("id % 300 != 299")
        .selectExpr("explode(array(id, id + 1)) AS member", "id AS label")
    )
    labels = dict(connected_components(links_df).collect())
    assert len(labels) == 900 and len(set(labels.values())) == 3
    assert all(label == labels[member // 300 * 300] for member, label in labels.items())


def test_clusters_match_brute_force_with_edge_cases_and_split_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    clusters_df = cluster_by_jaccard(make_documents_df(spark, corpus()), cell_nodes=12)
    assert_same_rows(clusters_df.collect(), brute_force.jaccard_clusters(corpus()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = corpus()
    docs_df = make_documents_df(spark, corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    cluster_assignments = zip(rows, brute_force.jaccard_clusters(rows))
    expected = {
        row
        for row, (_, _, n_links, is_kept) in cluster_assignments
        if is_kept or not n_links
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(make_documents_df(spark, []), threshold=0)
