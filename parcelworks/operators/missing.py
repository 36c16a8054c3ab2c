"""Count, prune and fill missing values. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from parcelworks.functions.sqltext import as_double, column, quoted, sql_string_literal
from parcelworks.operators.columns import (
    get_float_columns,
    remove_columns,
    require_columns,
)
from parcelworks.operators.ordering import with_row_number, sort_key
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import cached, materialize

_log = logging.getLogger(__name__)

_BITS_PER_WORD = 63


@dataclass(frozen=True)
class NonNullCounts:
    """A table's row count and the number of non-missing values in each column."""

    rows: int
    filled: Mapping[str, int]

    def missing(self, name: str) -> int:
        """Return the number of missing values in a column."""
        return self.rows - self.filled[name]

    def percent_missing(self, name: str) -> float | None:
        """Return the percentage of missing values in a column, or None if the table is empty."""
        return 100 * self.missing(name) / self.rows if self.rows else None


@dataclass(frozen=True)
class PruningRule:
    """The columns to keep and drop, and the minimum number of non-missing values per row."""

    kept: tuple[str, ...]
    dropped: tuple[str, ...]
    min_filled: int

    @classmethod
    def from_counts(
        cls, counts: NonNullCounts, column_share: float, row_share: float
    ) -> PruningRule:
        """Keep columns at least ``column_share`` complete, and rows at least ``row_share`` complete in them.

        Both thresholds are converted to counts using half-to-even rounding.
        """
        if not (0 <= column_share <= 1 and 0 <= row_share <= 1):
            raise ValueError(
                f"Shares must lie between 0 and 1, got {column_share} and {row_share}"
            )
        min_count = round(column_share * counts.rows)
        kept_columns = tuple(
            name for name, count in counts.filled.items() if count >= min_count
        )
        dropped_columns = tuple(
            name for name in counts.filled if name not in kept_columns
        )
        _log.info(
            "Too sparse to keep, in %d rows: %s",
            counts.rows,
            ", ".join(dropped_columns) or "no column",
        )
        return cls(kept_columns, dropped_columns, round(row_share * len(kept_columns)))

    @property
    def max_missing(self) -> int:
        """The maximum number of missing values allowed per row across the kept columns."""
        return len(self.kept) - self.min_filled

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the sparse columns and the sparse rows."""
        filtered_df = df.dropna(
            thresh=self.min_filled, subset=[quoted(name) for name in self.kept]
        )
        return filtered_df.drop(*self.dropped)


@dataclass(frozen=True)
class NullMask:
    """A per-row bitmask of which ``columns`` are missing, stored in internal integer columns.

    A table stored with its mask can be counted and pruned by reading only the mask, even after
    the missing values have been filled or the source columns dropped.
    """

    columns: tuple[str, ...]

    @property
    def mask_columns(self) -> list[str]:
        """The names of the columns that `mark` adds, one per 63 source columns."""
        return list(self._bits(self.columns))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the bitmask columns."""
        exprs_by_word: dict[str, list[str]] = {word: [] for word in self.mask_columns}
        for name, is_missing in _is_missing_exprs(df, self.columns).items():
            word, bit = self._bit(name)
            exprs_by_word[word].append(f"IF({is_missing}, {bit}L, 0L)")
        return df.selectExpr(
            "*",
            *(
                f"{' | '.join(exprs)} AS {word}"
                for word, exprs in exprs_by_word.items()
            ),
        )

    def count_filled(self, marked_df: DataFrame) -> NonNullCounts:
        """Return the non-missing counts as of when the mask was added."""
        count_exprs = (
            f"count_if({word} & {bit}L = 0)"
            for word, bit in map(self._bit, self.columns)
        )
        row_count, *non_null_counts = marked_df.selectExpr(
            "count(*)", *count_exprs
        ).first()
        return NonNullCounts(row_count, dict(zip(self.columns, non_null_counts)))

    def lacks_at_most(self, max_missing: int, columns: Iterable[str]) -> Column:
        """Return a predicate for rows with at most ``max_missing`` of ``columns`` marked missing."""
        count_exprs = [
            f"bit_count({word} & {mask}L)" for word, mask in self._bits(columns).items()
        ]
        return F.expr(f"{' + '.join(count_exprs) or 0} <= {max_missing}")

    def _bit(self, name: str) -> tuple[str, int]:
        word_index, bit_index = divmod(self.columns.index(name), _BITS_PER_WORD)
        return f"_gaps{word_index}", 1 << bit_index

    def _bits(self, columns: Iterable[str]) -> dict[str, int]:
        masks: dict[str, int] = {}
        for word, bit in map(self._bit, columns):
            masks[word] = masks.get(word, 0) | bit
        return masks


def count_filled(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    counted: NonNullCounts | None = None,
) -> NonNullCounts:
    """Count the rows and the non-missing values in each of ``columns`` (default: all) in one pass.

    Columns already in ``counted``, from an earlier pass over the same rows, are not rescanned.
    """
    names = df.columns if columns is None else columns
    row_count, non_null_counts = (
        (counted.rows, dict(counted.filled)) if counted else (None, {})
    )
    exprs = _nan_to_null_exprs(
        df, [name for name in names if name not in non_null_counts]
    )
    if exprs or row_count is None:
        row_count, *counts = df.selectExpr(
            "count(*)", *(f"count({expr})" for expr in exprs.values())
        ).first()
        non_null_counts.update(zip(exprs, counts))
    return NonNullCounts(row_count, {name: non_null_counts[name] for name in names})


def materialize_with_counts(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, NonNullCounts]:
    """Materialize ``df`` and collect non-missing counts for ``columns`` during the write."""
    exprs = _nan_to_null_exprs(df, columns)
    observation = Observation()
    counts = struct(
        F.count("*"), *(F.expr(f"count({expr})") for expr in exprs.values())
    )
    materialized_df = materialize(df.observe(observation, counts.alias("counts")))
    row_count, *non_null_counts = observation.get["counts"]
    return materialized_df, NonNullCounts(row_count, dict(zip(exprs, non_null_counts)))


def count_missing_by_column(
    df: DataFrame, first: int = 1, last: int | None = None
) -> DataFrame:
    """Count missing values per column, for positions ``first`` to ``last`` (1-based, inclusive)."""
    if first < 1:
        raise ValueError(f"Column positions start at 1, got {first}")
    names = df.columns[first - 1 : last]
    counts = count_filled(df, names)
    return create_local_df(
        df.sparkSession,
        [
            (name, position, counts.missing(name), counts.percent_missing(name))
            for position, name in enumerate(names, first)
        ],
        "column_name string, position int, num_rows_missing bigint, percent_rows_missing double",
    )


def count_missing_by_row(df: DataFrame, key: str) -> DataFrame:
    """Count missing values per row, including the key column, and number rows by descending count."""
    counts_df = df.selectExpr(
        quoted(key), f"{_missing_count_sql(df, df.columns)} AS num_cols_missing"
    )
    order_by = [sort_key("num_cols_missing", ascending=False), sort_key(key)]
    with cached(counts_df):
        numbered_df = with_row_number(counts_df, order_by)
    return numbered_df.selectExpr(
        quoted(key),
        "num_cols_missing",
        f"100 * num_cols_missing / {len(df.columns)} AS percent_cols_missing",
        "position",
    )


def list_missing(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For each row, return the number of ``columns`` checked and the sorted names of those missing."""
    name_exprs = ", ".join(
        f"IF({is_missing}, {sql_string_literal(name)}, NULL)"
        for name, is_missing in _is_missing_exprs(df, sorted(columns)).items()
    )
    return df.selectExpr(
        quoted(key),
        f"{len(columns)} AS num_columns",
        f"array_compact(CAST(array({name_exprs}) AS ARRAY<STRING>)) AS missing_columns",
    )


def prune_sparse(
    df: DataFrame,
    remove: Iterable[str] = (),
    column_share: float = 0.5,
    row_share: float = 0.75,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Drop the columns in ``remove``, then sparse columns, then rows sparse in the remaining columns.

    Columns in ``carry``, such as a row ID, pass through and are excluded from both thresholds.
    """
    selected_df = remove_columns(df, remove)
    counts = count_filled(remove_columns(selected_df, carry))
    return PruningRule.from_counts(counts, column_share, row_share).apply(selected_df)


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with constants or column expressions. Absent columns are skipped."""
    existing_columns = set(df.columns)
    predicates = _is_missing_exprs(
        df, [name for name in fill_values if name in existing_columns]
    )
    return df.withColumns(
        {
            name: when(F.expr(is_missing), fill_values[name]).otherwise(column(name))
            for name, is_missing in predicates.items()
        }
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate for rows of ``df`` with no missing values in ``columns``."""
    predicates = _is_missing_exprs(df, columns).values()
    return F.expr(
        " AND ".join(f"NOT {is_missing}" for is_missing in predicates) or "true"
    )


def _nan_to_null_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression for each column that converts NaN to null."""
    require_columns(df, columns)
    float_columns = set(get_float_columns(df))
    return {
        name: as_double(name) if name in float_columns else quoted(name)
        for name in columns
    }


def _is_missing_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    return {
        name: f"({expr} IS NULL)"
        for name, expr in _nan_to_null_exprs(df, columns).items()
    }


def _missing_count_sql(df: DataFrame, columns: Sequence[str]) -> str:
    flags = ", ".join(_is_missing_exprs(df, columns).values())
    return f"bigint(size(array_remove(array({flags}), false)))"
