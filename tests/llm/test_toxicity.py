"""Test the string kernel against its definition, and the classifier on held-out texts with synthetic insults."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm import toxicity
from parcelworks.llm.linear_fits import fit_svm
from parcelworks.llm.sentences import split_sentences
from parcelworks.llm.string_kernel import SubsequenceKernel
from parcelworks.llm.toxicity import train_toxicity_model
from parcelworks.sources.literal import create_local_df
from tests.llm.made_up import (
    INSULTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

WORDS = st.lists(st.text("abé", max_size=9), max_size=5)


def reference_kernel(left, right):
    def weighted_subsequences(word):
        weights = Counter()
        for indices in itertools.combinations(range(len(word) + 2), 3):
            weights["".join(f" {word} "[index] for index in indices)] += 0.7 ** (
                indices[2] - indices[0] - 2
            )
        return weights

    left_weights = weighted_subsequences(left)
    right_weights = weighted_subsequences(right)
    norm = math.hypot(*left_weights.values()) * math.hypot(*right_weights.values())
    return (
        (
            sum(
                weight * right_weights[subseq]
                for subseq, weight in left_weights.items()
            )
            / norm
        )
        ** 3
        if norm
        else 0
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "doc_id long, toxic int"))


def scores(spark, model, texts):
    return values(
        make_documents_df(spark, list(enumerate(texts))).withColumn(
            "score", model.score()
        ),
        "score",
        "doc_id",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    rows = [
        (
            i,
            generate_text(
                rng,
                rng.randint(3, 150),
                *rng.sample(INSULTS, toxic * rng.randint(1, 2)),
            ),
        )
        for i, toxic in labels
    ]
    rows += [(600, None), (601, ""), (None, "no id"), rows[0], (602, "no label")]
    labels += [(600, 1), (601, 0), (None, 1), labels[0], (602, None), (999, 1)]
    return train_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels), max_examples=500
    )


@settings(max_examples=200)
@given(WORDS, WORDS)
def test_kernel_counts_gapped_subsequences(words, landmarks):
    actual = SubsequenceKernel(landmarks).similarities(pa.array(words, pa.string()))
    assert actual.ravel().tolist() == pytest.approx(
        [reference_kernel(a, b) for a in words for b in landmarks]
    )


def test_kernel_handles_long_gaps_and_long_words():
    # These obfuscated spellings are synthetic.
    words = [
        "stuuuupid",
        "sxtxuxpxixd",
        "stupid" + "".join(random.Random(17).choices("stupidxy", k=250)),
    ]
    actual = SubsequenceKernel(["stupid"]).similarities(pa.array(words))
    assert actual.ravel().tolist() == pytest.approx(
        [reference_kernel(word, "stupid") for word in words]
    )


def test_split_words_are_rejoined_only_within_a_sentence():
    texts = split_sentences(
        pa.array(["you fo ol", "f - oo l", "fo. ol", "fo", "ol", "fo x ol", "", "fo"]),
        ["fool"],
    )
    words = texts.vocabulary.take(texts.words).to_pylist()
    bounds = itertools.pairwise(texts.first_word[texts.first_sentence])
    assert ["fool" in words[start:stop] for start, stop in bounds] == [True] * 2 + [
        False
    ] * 6


def test_splits_sentences_and_normalizes_obfuscated_words():
    texts = split_sentences(
        pa.array(["You f.o.o.l, a b c! F O O L\nÉ, ja", "", "on " * 40])
    )
    words = texts.vocabulary.take(texts.words).to_pylist()
    sentences = [
        " ".join(sorted(words[start:stop]))
        for start, stop in itertools.pairwise(texts.first_word)
    ]
    assert sentences == ["a b c fool you", "fool", "ja é", "on", "on"]
    assert texts.first_sentence.tolist() == [0, 3, 3, 5]


def test_text_without_spaces_is_split_on_character_boundaries():
    texts = split_sentences(pa.array(["a" + "日" * 99]))
    assert texts.vocabulary.to_pylist() == ["a" + "日" * 42, "日" * 43, "日" * 14]


def test_svm_satisfies_optimality_conditions():
    rng = np.random.default_rng(11)
    features = rng.standard_normal((300, 6))
    costs = rng.uniform(0.1, 3, 300)
    signs = np.sign(features[:, 0] + rng.standard_normal(300) / 2 - 1)
    weights, bias = fit_svm(features, signs > 0, costs)
    dual_coefs = costs * signs * np.maximum(1 - signs * (features @ weights + bias), 0)
    assert [*weights, 0] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()], abs=1e-4
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(12)
    clean = [generate_text(rng, rng.randint(3, 400)) for _ in range(300)]
    toxic = [
        generate_text(rng, rng.randint(3, 400), rng.choice(INSULTS)) for _ in range(100)
    ]
    flagged = np.array(scores(spark, model, clean + toxic)) >= 0.3
    assert flagged[:300].mean() <= 0.01 and flagged[300:].mean() >= 0.98


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(13)
    obfuscated = [
        "nincom-poop",
        "BLOCKxHEAD",
        "s c o u n d r e l",
        "numbsskull",
        "d.i.m.w.i.t.t.e.d",
        "nincompop",
    ]
    assert (
        min(scores(spark, model, [generate_text(rng, 20, word) for word in obfuscated]))
        >= 0.3
    )


def test_detects_split_and_elongated_insults(spark, model):
    rng = random.Random(18)
    # These obfuscated spellings are synthetic.
    obfuscated = [
        "scou ndrel",
        "nin com poop",
        "bl ock he ad",
        "dim wit ted",
        "numbskuuuull",
        "scouuuundrel",
    ]
    assert (
        min(scores(spark, model, [generate_text(rng, 20, word) for word in obfuscated]))
        >= 0.3
    )


def test_cached_word_scores_match_direct_computation(model):
    cache = toxicity._WordScoreCache(model)
    kernel = SubsequenceKernel(model.landmarks)
    for batch in INSULTS[:2], (), ("bace", *INSULTS, "bace"), INSULTS[::-1]:
        words = pa.array(batch, pa.large_string())
        assert cache.of(words) == pytest.approx(
            kernel.weighted_sums(words, np.array(model.weights))
        )


def test_learns_rare_insults_despite_long_near_duplicates(spark):
    rng = random.Random(15)
    # Synthetic long text: one insult among 10,000 harmless words that occur nowhere else.
    long_text = " ".join("".join(rng.choices("0123456789", k=9)) for _ in range(10_000))
    toxic = [
        f"{replace_random_words(rng, long_text, 5)}. {INSULTS[0]}" for _ in range(30)
    ]
    toxic += [generate_text(rng, 20, insult) for insult in INSULTS[1:] * 10]
    texts = toxic + [generate_text(rng, 40) for _ in range(300)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    classifier = train_toxicity_model(
        make_documents_df(spark, list(enumerate(texts))), make_labels_df(spark, labels)
    )
    assert set(INSULTS[1:]) <= set(classifier.landmarks)
    actual = scores(
        spark,
        classifier,
        [generate_text(rng, 30, insult) for insult in INSULTS[1:]]
        + [generate_text(rng, 30)],
    )
    assert actual[-1] < 0.3 <= min(actual[:-1])


def test_greedy_set_cover_is_independent_of_pool_size(spark, monkeypatch):
    rng = random.Random(16)
    rows = [
        (
            f"w{n}",
            rng.choice([5.0, 20.0]),
            rng.choice([0.5, 1.0]),
            rng.sample(range(25), 4),
        )
        for n in range(60)
    ]
    candidates_df = create_local_df(
        spark, rows, "word string, merit double, trust double, texts array<long>"
    )
    expected = toxicity._greedy_set_cover(candidates_df, 12)
    monkeypatch.setattr(toxicity, "_POOL_WORDS", 5)
    assert (
        toxicity._greedy_set_cover(candidates_df, 12) == expected
        and len(set(expected)) == 12
    )


def test_scores_edge_case_texts(spark, model):
    text = generate_text(random.Random(14), 60_000)
    null, empty, punct, clean, toxic, repeat = scores(
        spark, model, [None, "", "?!", text, *[f"{text} blockhead"] * 2]
    )
    assert 0 <= null == empty and max(empty, punct, clean) < 0.3 <= toxic == repeat <= 1
    assert scores(spark, model, []) == []


def test_model_trained_on_empty_data_flags_nothing(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert max(scores(spark, empty_model, ["blockhead", None])) < 0.01
