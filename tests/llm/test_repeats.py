"""Test substring deduplication against a brute-force count of all sliding windows."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm import staging
from parcelworks.llm.arrays import lengths_to_offsets
from parcelworks.llm.burrows_wheeler import build_bounded_lcp_array, build_suffix_array
from parcelworks.llm.minimizers import find_minimizer_runs
from parcelworks.llm.repeats import drop_repeated_passages, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, replace_random_words, generate_text
from tests.support import assert_same_rows


def corpus():
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 150)
    intra_doc_repeat = generate_text(rng, 40)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 200,
        "y" * 201,
        "ab" * 40_000,
        f"{intra_doc_repeat} and {intra_doc_repeat}",
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, rng.randint(0, 40))}"
        for _ in range(40)
    ]
    texts += (
        [original] * 10
        + [replace_random_words(rng, original, 3) for _ in range(20)]
        + [generate_text(rng, 80) for _ in range(10)]
    )
    texts.append(generate_text(rng, 12_000) + intra_doc_repeat)
    for size in (199, 200):
        shared_substring = "".join(rng.choices("klmnop", k=size))
        texts += [f"<{shared_substring}>", f"({shared_substring})"]
    # This string would only be flagged as a duplicate if a match crossed a document boundary.
    split_text = "".join(rng.choices("qrstuv", k=300))
    texts += [split_text[:150], split_text[150:], split_text]
    duplicate_text = generate_text(rng, 50)
    return [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, generate_text(rng, 50)),
        (None, passage),
        (None, None),
    ]


def expected_rows(rows, window):
    texts = [text for _, text in rows]
    masks = brute_force.repeated_byte_masks(texts, window)
    kept_bytes = brute_force.without_repeats(texts, window)
    spans = [
        np.flatnonzero(np.diff([False, *mask, False])).reshape(-1, 2).tolist()
        for mask in masks
    ]
    return [
        (doc_id, len(mask), *rest)
        for (doc_id, _), mask, *rest in zip(rows, masks, spans, kept_bytes)
    ]


def collect_rows(df):
    return [
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]


@settings(max_examples=300)
@given(
    st.text("ab", min_size=1, max_size=60) | st.text("abcdefg", min_size=1),
    st.integers(1, 40),
)
def test_bounded_lcp_array_matches_brute_force(text, limit):
    symbols = np.array(list(text.encode()), np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    rotations = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(rotations)),
    ]
    assert (
        build_bounded_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=5), st.integers(1, 12)
)
def test_minimizer_runs_are_consistent_and_cover_all_windows(texts, window):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    covered_positions, minimizer_by_substring = [], {}
    for text_idx, start, count, minimizer, may_repeat in zip(
        *find_minimizer_runs(data, lengths_to_offsets(list(map(len, texts))), window)
    ):
        substrings = [
            texts[text_idx][offset : offset + window]
            for offset in range(start, start + count)
        ]
        assert all(
            minimizer_by_substring.setdefault(substring, minimizer) == minimizer
            for substring in substrings
        )
        assert may_repeat or len(set(substrings)) == count
        covered_positions += [
            (text_idx, offset) for offset in range(start, start + count)
        ]
    assert covered_positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_matches_brute_force_with_edge_cases_and_frequent_passages(spark):
    assert_same_rows(
        collect_rows(remove_duplicate_substrings(make_documents_df(spark, corpus()))),
        expected_rows(corpus(), 200),
    )


def test_matches_brute_force_with_small_shards_and_shuffle_joins(
    spark, conf, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, corpus()), min_bytes=50, shard_bytes=300
    )
    assert_same_rows(collect_rows(result_df), expected_rows(corpus(), 50))


def test_passage_removal_preserves_schema_and_utf8_boundaries(spark):
    # In UTF-8, the characters after the digits share their first byte, and those before share their last byte.
    rows = [
        (1, "one ä0123456789é!"),
        (2, "two Ĥ0123456789è?"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (None, "free"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_repeated_passages(docs_df, min_bytes=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(1, "one !"), (2, "two ?"), *rows[3:]],
    )


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(make_documents_df(spark, []), min_bytes=0)
