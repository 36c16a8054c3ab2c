"""One-hot encoding for columns of any cardinality, with category levels fitted once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    isnotnull,
    lit,
    when,
)

from parcelworks.functions.sqltext import column, quoted
from parcelworks.operators.columns import get_string_columns
from parcelworks.operators.joins import join_lookups
from parcelworks.operators.ordering import with_row_number, sort_key

# Minimum and maximum number of indicator cells (rows times indicators) per task.
_MIN_TASK_CELLS = 2**22
_MAX_TASK_CELLS = 2**27


@dataclass(frozen=True)
class CategoryLevels:
    """One-hot indicators for string columns, indexed from 0 by column and then by code point.

    ``table`` stays distributed, with one row per indicator: ``column_number``, ``level`` and
    ``position``. Nulls, dropped levels and values unseen during fitting are encoded as all zeros.
    """

    columns: tuple[str, ...]
    table: DataFrame
    size: int

    def with_positions(
        self, df: DataFrame, output_names: Mapping[str, str]
    ) -> DataFrame:
        """For each encoded column in ``output_names``, add the position of its active indicator."""
        lookups = {
            source: self.table.filter(
                f"column_number = {self.columns.index(source)}"
            ).selectExpr(f"level AS {quoted(source)}", f"position AS {quoted(name)}")
            for source, name in output_names.items()
        }
        return join_lookups(df, lookups)

    def with_hot_lists(self, df: DataFrame) -> DataFrame:
        """Add ``hot_names`` and ``hot_positions``, a sparse encoding that lists the active indicators."""
        positions = self._position_columns()
        names = [
            when(isnotnull(position), concat(lit(f"{source}_"), column(source)))
            for source, position in positions.items()
        ]
        array_columns = {
            "hot_names": array_compact(array(*names)),
            "hot_positions": array_compact(array(*positions.values())),
        }
        return (
            self.with_positions(df, positions)
            .withColumns(array_columns)
            .drop(*positions.values())
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 column ``<column>_<level>`` for every indicator, regardless of cardinality.

        Write cost scales with rows times indicators, which the input file size does not reflect,
        so large results are repartitioned evenly before the indicator columns are added.
        Above a few thousand indicators, `with_hot_lists` is a much smaller and faster equivalent.
        """
        positions = self._position_columns()
        levels = sorted(
            self.table.select("position", "column_number", "level").collect()
        )
        indicator_exprs = [
            f"CAST(_position{index} <=> {position} AS INT)"
            for position, index, _ in levels
        ]
        names = [f"{self.columns[index]}_{level}" for _, index, level in levels]
        indexed_df = self.with_positions(df, positions)
        if not df.isStreaming:
            indexed_df = _repartition_by_cell_count(
                indexed_df, cells=df.count() * self.size
            )
        encoded_df = indexed_df.selectExpr(*map(quoted, df.columns), *indicator_exprs)
        return encoded_df.toDF(*df.columns, *names)

    def _position_columns(self) -> dict[str, str]:
        return {
            source: f"_position{index}" for index, source in enumerate(self.columns)
        }


def fit_category_levels(
    df: DataFrame, columns: Sequence[str] | None = None, drop_first: bool = False
) -> CategoryLevels:
    """Fit levels from the distinct values of ``columns`` (default: all string columns), matched exactly."""
    names = tuple(get_string_columns(df) if columns is None else columns)
    values_expr = f"CAST(array({', '.join(map(quoted, names))}) AS ARRAY<STRING>)"
    distinct_df = (
        df.selectExpr(f"posexplode({values_expr}) AS (column_number, level)")
        .filter("level IS NOT NULL")
        .distinct()
    )
    levels_df = with_row_number(
        distinct_df, [sort_key("column_number"), sort_key("level")], start=0
    )
    position_ranges = (
        levels_df.groupBy("column_number")
        .agg(F.min("position"), F.count("*"))
        .collect()
    )
    size = sum(count for _, _, count in position_ranges)
    if drop_first and position_ranges:
        first_positions = [first for _, first, _ in position_ranges]
        dropped_before = " + ".join(
            f"CAST(position > {first} AS INT)" for first in first_positions
        )
        levels_df = levels_df.filter(~col("position").isin(first_positions)).selectExpr(
            "column_number", "level", f"position - ({dropped_before}) AS position"
        )
        size -= len(first_positions)
    return CategoryLevels(names, levels_df, size)


def _repartition_by_cell_count(df: DataFrame, cells: int) -> DataFrame:
    """Repartition evenly for ``cells`` output cells. Partition counts above the core count are a multiple of it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * math.ceil(cells / _MAX_TASK_CELLS / cores), cells // _MIN_TASK_CELLS
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df
