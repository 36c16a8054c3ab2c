"""Deterministic train, validation and test splits.

Rows are assigned by a hash of their key, so the assignment is independent of row order and
partitioning, and is stable across task retries. No rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import quoted

SPLIT_COLUMN = "split"
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"
DIGEST_COLUMN = "_digest"
DEFAULT_SEED = 42

_DIGEST_LENGTH = 32
# Three passes are enough to distinguish ten trillion digests.
_FIRST_PASS_DIGITS = 3
_LATER_PASS_DIGITS = 4
_DIGEST_UPPER_BOUND = "g"


class DatasetSplits(NamedTuple):
    """The train, validation and test splits as separate DataFrames."""

    train: DataFrame
    validate: DataFrame
    test: DataFrame


def exact_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    validate: float = 0.2,
    test: float = 0.2,
) -> DataFrame:
    """Add a ``split`` column with exactly the given fractions. Keys must be unique and non-null."""
    return split_by_digest(df.select("*", shuffle_digest(key, seed)), validate, test)


def shuffle_digest(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the ``_digest`` column, a pseudorandom sort key: the MD5 of ``<seed>:<key>``."""
    return expr(
        f"md5(concat('{seed:d}:', CAST({quoted(key)} AS STRING))) AS {DIGEST_COLUMN}"
    )


def split_by_digest(
    df: DataFrame, validate: float = 0.2, test: float = 0.2
) -> DataFrame:
    """Apply `exact_split` using a materialized `shuffle_digest` column, replacing it with ``split``.

    In digest order, the test split takes the first rows and the validation split takes its
    fraction of the remainder. Both sizes are rounded up.
    """
    validate_fraction, test_fraction = _validate_fractions(validate, test)
    prefix_counts = _count_prefixes(df, [""])
    num_rows = sum(count for _, count in prefix_counts)
    num_test = math.ceil(num_rows * test_fraction)
    num_validate = math.ceil(
        (num_rows - num_test) * validate_fraction / (1 - test_fraction)
    )
    test_end, validate_end = _find_digest_boundaries(
        df, prefix_counts, [num_test, num_test + num_validate]
    )
    split_expr = (
        f"CASE WHEN {DIGEST_COLUMN} < '{test_end}' THEN '{TEST}'"
        f" WHEN {DIGEST_COLUMN} < '{validate_end}' THEN '{VALIDATE}' ELSE '{TRAIN}' END"
    )
    return df.selectExpr(
        f"* EXCEPT ({DIGEST_COLUMN})", f"{split_expr} AS {SPLIT_COLUMN}"
    )


def stable_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    validate: float = 0.2,
    test: float = 0.2,
) -> DataFrame:
    """Add a ``split`` column by hashing each row's key independently.

    The fractions are approximate, but a row keeps its split when other rows are added or removed.
    """
    _validate_fractions(validate, test)
    uniform_expr = (
        f"shiftrightunsigned(xxhash64({seed:d}L, {quoted(key)}), 11) / {2**53}D"
    )
    split_expr = (
        f"CASE WHEN {uniform_expr} < {test}D THEN '{TEST}'"
        f" WHEN {uniform_expr} < {test + validate}D THEN '{VALIDATE}' ELSE '{TRAIN}' END"
    )
    return df.selectExpr("*", f"{split_expr} AS {SPLIT_COLUMN}")


def separate_splits(df: DataFrame) -> DatasetSplits:
    """Return one DataFrame per split, with the ``split`` column dropped."""
    return DatasetSplits(
        *(
            df.filter(f"{SPLIT_COLUMN} = '{name}'").drop(SPLIT_COLUMN)
            for name in DatasetSplits._fields
        )
    )


def _validate_fractions(validate: float, test: float) -> tuple[Fraction, Fraction]:
    if min(validate, test) < 0 or validate + test >= 1:
        raise ValueError(
            f"The shares {validate} and {test} must leave some rows for training"
        )
    return Fraction(str(validate)), Fraction(str(test))


def _find_digest_boundaries(
    df: DataFrame, prefix_counts: Sequence[tuple[str, int]], ranks: Sequence[int]
) -> list[str]:
    """For each rank, find a boundary string with exactly that many digests sorting before it.

    Each pass extends the boundary by a few hex digits, counting only the digests with that prefix.
    """
    boundaries = [("", rank) for rank in ranks]
    while True:
        boundaries = [
            _extend_prefix(prefix, offset, prefix_counts) if offset else (prefix, 0)
            for prefix, offset in boundaries
        ]
        unresolved = [
            prefix
            for prefix, offset in boundaries
            if offset and len(prefix) < _DIGEST_LENGTH
        ]
        if not unresolved:
            return [prefix for prefix, _ in boundaries]
        prefix_counts = _count_prefixes(df, unresolved)


def _extend_prefix(
    prefix: str, offset: int, prefix_counts: Sequence[tuple[str, int]]
) -> tuple[str, int]:
    """Return the longer prefix of the digest at ``offset`` in ``prefix``, and the remaining offset."""
    for extended_prefix, count in prefix_counts:
        if extended_prefix.startswith(prefix):
            if offset < count:
                return extended_prefix, offset
            offset -= count
    return _DIGEST_UPPER_BOUND, 0


def _count_prefixes(df: DataFrame, prefixes: Sequence[str]) -> list[tuple[str, int]]:
    """Count the digests matching any of ``prefixes``, grouped and sorted by a longer prefix."""
    length = (
        len(prefixes[0]) + _LATER_PASS_DIGITS if prefixes[0] else _FIRST_PASS_DIGITS
    )
    counts_df = (
        df.filter(
            " OR ".join(
                f"startswith({DIGEST_COLUMN}, '{prefix}')" for prefix in prefixes
            )
        )
        .groupBy(expr(f"substr({DIGEST_COLUMN}, 1, {length})"))
        .count()
    )
    return sorted(map(tuple, counts_df.collect()))
