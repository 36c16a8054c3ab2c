"""Synthetic test corpora. All words, insults and vectors are generated or hand-picked for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelworks.sources.literal import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id",
    "row",
    "key",
    "kept",
    "digest",
    "spans",
    "node",
    "length",
    "score",
    "slot",
    "vector",
    "a.b",
)
INSULTS = ("nincompoop", "blockhead", "dimwitted", "scoundrel", "numbskull")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zü ß 日 🙂".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int, *injected_words: str) -> str:
    """Generate sentences of random words, with ``injected_words`` inserted at random positions."""
    tokens = [word + "." * (rng.random() < 0.12) for word in words(rng, num_words)]
    for word in injected_words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        (tokens[index],) = words(rng, 1)
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add null columns to test for name collisions in the operators, and split into several partitions."""
    null_columns = [
        lit(None).cast("string").alias(name)
        for name in CLASHING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *null_columns).repartition(3)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def make_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_invalid_vectors(first_id: int, dimension: int) -> list[tuple]:
    corrupted = [
        [value] + [1.0] * (dimension - 1)
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return list(enumerate([None, [], [0.0] * dimension, *corrupted], first_id))
