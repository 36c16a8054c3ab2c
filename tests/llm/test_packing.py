"""Test that packing plans satisfy their optimality conditions and that packed documents round-trip."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelworks.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
    pack_chunks,
)
from parcelworks.llm.packing_plan import (
    Pack,
    find_exact_fit_combinations,
    fit_repeat_counts,
    plan_cuts,
    plan_packs,
)
from tests.llm.made_up import make_documents_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows

HISTOGRAMS = st.lists(
    st.integers(0, 9) | st.integers(0, 10**6), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def validate_and_group_sequences(chunks, window):
    """Group chunks by sequence, asserting that IDs and offsets are contiguous and each sequence fits the window."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group)
        for _, group in itertools.groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    assert [sequence[0].sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence in sequences:
        *offsets, total_length = itertools.accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [
            chunk.offset for chunk in sequence
        ] == offsets and total_length <= window
    return sequences


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_finds_all_exact_fit_combinations(depth):
    lengths = [1, 2, 3, 5, 6, 9, 12]
    candidates = itertools.combinations_with_replacement([*lengths[::-1], 0], depth)
    actual = find_exact_fit_combinations(np.array(lengths), 12, depth).tolist()
    assert sorted(map(tuple, actual)) == sorted(
        candidate for candidate in candidates if sum(candidate) == 12
    )


@settings(max_examples=200)
@given(HISTOGRAMS)
def test_fit_satisfies_optimality_conditions(histogram):
    combinations = find_exact_fit_combinations(
        np.flatnonzero(histogram), len(histogram) - 1, 3
    )
    selected, repeat_counts = fit_repeat_counts(
        combinations, histogram, np.ones(len(histogram))
    )
    length_counts = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=1
    )
    neg_gradient = length_counts @ (
        histogram[1:] - repeat_counts @ length_counts[selected]
    )
    assert (
        (repeat_counts > 0).all()
        and (neg_gradient < 0.25).all()
        and (np.abs(neg_gradient[selected]) < 1e-4).all()
    )


def test_fit_satisfies_optimality_conditions_for_large_histogram():
    histogram = np.append(0, np.random.default_rng(16).integers(1, 10**6, 256))
    combinations = find_exact_fit_combinations(np.flatnonzero(histogram), 256, 3)
    selected, repeat_counts = fit_repeat_counts(combinations, histogram, np.ones(257))
    residual = histogram - np.bincount(
        combinations[selected].ravel(), np.repeat(repeat_counts, 3), 257
    )
    neg_gradient = np.append(0, residual[1:])[combinations].sum(axis=1)
    assert len(selected) > 128 and (repeat_counts > 0).all()
    assert (neg_gradient < 0.25).all() and (np.abs(neg_gradient[selected]) < 1e-2).all()


@settings(max_examples=200)
@given(HISTOGRAMS)
def test_plan_packs_every_chunk_exactly_once(histogram):
    packed_counts = np.zeros_like(histogram)
    for chunk_counts, repeats in plan_packs(histogram):
        assert repeats > 0 and sum(
            length * count for length, count in chunk_counts.items()
        ) < len(histogram)
        packed_counts[list(chunk_counts)] += repeats * np.array(
            list(chunk_counts.values())
        )
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.zeros(101, int)
    histogram[[40, 30]] = 10**10, 2 * 10**10
    assert plan_packs(histogram) == [Pack({40: 1, 30: 2}, 10**10)]


@settings(max_examples=200)
@given(HISTOGRAMS, st.sampled_from([0, 0.01, 0.2]))
def test_splitting_bounds_padding_and_preserves_all_tokens(histogram, max_padding):
    cuts, packs = plan_cuts(histogram, max_padding)

    def apply_cuts(length):
        return (
            apply_cuts(cuts[length]) + apply_cuts(length - cuts[length])
            if length in cuts
            else [length]
        )

    unpacked_counts = np.zeros_like(histogram)
    window = len(histogram) - 1
    for length, count in enumerate(histogram):
        np.add.at(unpacked_counts, apply_cuts(length), count)
    for chunk_counts, repeats in packs:
        unpacked_counts[list(chunk_counts)] -= repeats * np.array(
            list(chunk_counts.values())
        )
    assert not unpacked_counts.any()
    min_sequences = np.ceil(histogram @ np.arange(window + 1) / window)
    assert sum(pack.repeats for pack in packs) * (1 - max_padding) <= min_sequences


def test_splits_only_chunks_without_complementary_length():
    histogram = np.zeros(1025, int)
    histogram[[600, 424]] = 10**9
    assert plan_cuts(histogram, 0.01) == ({}, [Pack({600: 1, 424: 1}, 10**9)])
    histogram[[1024, 424]] = 10**9, 0
    assert plan_cuts(histogram, 0.01)[0] == {600: 512}


def test_splits_poorly_fitting_duplicates_to_reduce_padding(spark, tokenizer_dir):
    rng = random.Random(15)
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    duplicate_text = " " + " ".join("abcdefghijklmnopqr" * 2)
    texts = [
        None,
        "",
        *[duplicate_text] * 300,
        duplicate_text + " s" * 64,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(50)),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    chunks = (
        pack_documents(docs_df, tokenizer_path, window=64)
        .orderBy("doc_id", "start")
        .collect()
    )
    # Without splitting, each 37-token duplicate would need its own 64-token sequence.
    assert (
        sum(chunk.length for chunk in chunks)
        / (64 * len(validate_and_group_sequences(chunks, 64)))
        > 0.985
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for text, (_, doc_chunks) in zip(
        texts, itertools.groupby(chunks, lambda chunk: chunk.doc_id), strict=True
    ):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        token_ids = []
        for chunk in doc_chunks:
            assert (chunk.start, 4 * chunk.length, chunk.doc_tokens) == (
                len(token_ids),
                len(chunk.ids),
                len(expected),
            )
            token_ids += np.frombuffer(chunk.ids, "<u4").tolist()
        assert token_ids == expected
    assert pack_documents(make_documents_df(spark, []), tokenizer_path).collect() == []


def test_packs_skewed_lengths_with_low_padding(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 17, pmod(hash(id), 128) + 1) AS length"
    )
    packed_df = pack_chunks(
        with_clashing_columns(chunks_df).selectExpr("*", "'old' AS offset"),
        ["doc_id"],
        window=128,
    )
    rows = packed_df.select("doc_id", "length", "sequence_id", "offset").collect()
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    # Packing the 17-token chunks together, seven per sequence, leaves 0.9% of total capacity unused.
    assert (
        sum(row.length for row in rows)
        / (128 * len(validate_and_group_sequences(rows, 128)))
        > 0.988
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_preserve_document_token_ids(spark, tokenizer_dir, name):
    rng = random.Random(6)
    edge_cases = [
        None,
        "",
        " ",
        "a  b \n c <|endoftext|> d  e's ",
        " a" * 63,
        " a" * 64,
        generate_text(rng, 10_000),
    ]
    rows = [
        *enumerate(
            edge_cases + [generate_text(rng, rng.randint(1, 30)) for _ in range(200)]
        ),
        (7, "x"),
        (7, "x"),
        (None, "y"),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, rows), tokenizer_dir / name, window=64
        ),
        window=64,
    )
    chunks = packed_df.collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected_chunks = Counter()
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected_chunks.update(
            (doc_id, start, len(token_ids), token_ids[start : start + 64].tobytes())
            for start in range(0, len(token_ids), 64)
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
            for chunk in chunks
        )
        == expected_chunks
    )

    expected_sequences = []
    for sequence_id, sequence in enumerate(validate_and_group_sequences(chunks, 64)):
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in sequence), "<u4"
        ).tolist()
        padding = 0 if len(token_ids).bit_count() == 1 else 64 - len(token_ids)
        expected_sequences.append(
            (
                sequence_id,
                token_ids + [-1] * padding,
                [chunk.length for chunk in sequence],
            )
        )
    assert_same_rows(
        assemble_sequences(packed_df, window=64, pad_id=-1).collect(),
        expected_sequences,
    )


def test_handles_empty_input_and_invalid_lengths(spark, tokenizer_dir):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), tokenizer_dir / "byte_bpe_50k.json"
            )
        ).collect()
        == []
    )
    chunks_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS start, explode(array(NULL, 0, 9)) AS length"
    )
    assert pack_chunks(chunks_df).collect() == [(1, 0, 9, 0, 0)]
    with pytest.raises(ValueError, match="outside 1 to 8"):
        pack_chunks(chunks_df, window=8)
