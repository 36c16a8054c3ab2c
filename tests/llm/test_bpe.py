"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm.bpe import BytePairCodec
from parcelworks.llm.prefix_tokens import (
    PrefixEncoder,
    Vocabulary,
    encode_pieces,
    derive_merges,
    read_ranks,
)
from parcelworks.llm.words import WordEncoder
from parcelworks.sources.literal import create_local_df
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import assert_same_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0 　'-=.a0é日🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "tion",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranks(request, tokenizer_dir):
    return read_ranks(tokenizer_dir / f"{request.param}.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(*derive_merges(ranks))


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encode_whole(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300)
@given(
    st.lists(st.lists(TEXTS, max_size=4), max_size=4), st.sampled_from([0, 12, 10_000])
)
def test_cached_word_encoding_matches_full_text_encoding(
    vocabulary, encode, batches, memory_bytes
):
    def encode_runs(runs):
        return np.array([token for run in runs for token in encode(run)], np.int32)

    encoder = WordEncoder(encode_runs, vocabulary.lengths, memory_bytes)
    for texts in batches * 2:
        ids, offsets = encoder(pa.array(texts, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == list(map(encode, texts))


def test_encodes_only_new_and_evicted_words():
    cache_misses = []

    def encode_as_bytes(runs):
        cache_misses.append("".join(runs))
        return np.frombuffer(cache_misses[-1].encode(), np.uint8)

    encoder = WordEncoder(encode_as_bytes, np.ones(256, int), memory_bytes=8)
    for text in (" one two one", " two, six", " two one"):
        assert bytes(encoder(pa.array([text]))[0].tolist()).decode() == text
    assert cache_misses == [" one two", ", six", " one"]


@settings(max_examples=150)
@given(st.lists(TEXTS.filter(bool), max_size=8))
def test_encode_pieces_matches_tiktoken(vocabulary, encode_whole, pieces):
    expected = [token for piece in pieces for token in encode_whole(piece)]
    assert encode_pieces(vocabulary, pa.array(pieces, pa.string())).tolist() == expected


@settings(max_examples=150)
@given(TEXTS, TEXTS)
def test_prefix_encoder_returns_ids_for_any_prefix(
    vocabulary, encode_whole, prefix, suffix
):
    encoder = PrefixEncoder(vocabulary, prefix.encode())
    encoder.append(suffix.encode())
    assert encoder.ids() == encode_whole(prefix + suffix)
    assert encoder.ids(len(prefix.encode())) == encode_whole(prefix)


def test_replace_reencodes_only_near_the_edit(vocabulary, encode_whole):
    text = "the interesting thing about interest " * 200
    encoder = PrefixEncoder(vocabulary, text.encode())
    assert encoder.replace(3_000, 3_007, b"x y") < 200
    assert encoder.ids() == encode_whole(text[:3_000] + "x y" + text[3_007:])


def test_vocabulary_edge_cases():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    vocabulary = Vocabulary(*derive_merges(single_bytes | {b"abc": 300}))
    assert encode_pieces(vocabulary, pa.array(["abc", "abcd"])).tolist() == [
        300,
        *b"abcd",
    ]
    with pytest.raises(ValueError, match="merge order"):
        derive_merges(single_bytes | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="every byte"):
        derive_merges({b"a": 0})


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, encode):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "a",
        "a" * 30_000,
        generate_text(rng, 40_000),
        "".join(map(chr, range(0x800))),
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3_000)
    ]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    encoded_df = make_documents_df(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded_df.select(
        "doc_id", "ids", codec.decode("ids").cast("string")
    ).collect()
    assert_same_rows(
        actual, [(doc_id, encode(text or ""), text or "") for doc_id, text in rows]
    )
    assert make_documents_df(spark, []).select(codec.encode("text")).collect() == []


def test_append_and_replace_match_full_reencoding(spark, codec, encode):
    rng = random.Random(5)
    parts = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15))) for _ in range(4)]
        for _ in range(1_000)
    ]
    rows = [
        (encode(a + b + c), len(a.encode()), len((a + b).encode()), new)
        for a, b, c, new in parts
    ]
    df = create_local_df(
        spark, [*rows, (None,) * 4], "ids array<int>, start int, stop int, text string"
    )
    actual = df.select(
        codec.append("ids", "text"), codec.replace("ids", "start", "stop", "text")
    ).collect()
    assert_same_rows(
        actual,
        [
            *((encode(a + b + c + new), encode(a + new + c)) for a, b, c, new in parts),
            ([], []),
        ],
    )


def test_decode_skips_unknown_ids(spark, codec, encode):
    df = create_local_df(
        spark, [([-1, None, *encode("ok"), 10**9],), (None,)], "ids array<int>"
    )
    assert_same_rows(
        df.select(codec.decode("ids").cast("string")).collect(), [("ok",), ("",)]
    )
