"""Data profiling: column summaries and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from parcelworks.functions.sqltext import quoted
from parcelworks.operators.columns import get_numeric_columns, get_string_columns
from parcelworks.operators.joins import join_lookups
from parcelworks.operators.missing import NonNullCounts, count_filled
from parcelworks.operators.quantiles import compute_quantiles_from_index
from parcelworks.operators.shape import VARIANCE_AGGREGATES, DistributionShape
from parcelworks.operators.value_index import ValueIndex
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import materialize

_STATISTICS = (
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
)


def classify_columns(df: DataFrame, counted: NonNullCounts | None = None) -> DataFrame:
    """Return each column's type category (e.g. ``integer``, ``float``, ``text``) and completeness."""
    counts = count_filled(df, counted=counted)
    rows = [
        (
            field.name,
            _classify_type(field.dataType),
            counts.rows,
            counts.filled[field.name],
        )
        for field in df.schema
    ]
    schema = "column_name string, kind string, num_rows bigint, num_filled bigint"
    return create_local_df(df.sparkSession, rows, schema)


def profile_columns(df: DataFrame, counted: NonNullCounts | None = None) -> DataFrame:
    """Return one row per column with its type, the table shape, missing counts and numeric statistics.

    ``kind`` is ``text``, ``number``, or the name of any other type. Quartiles are exact. Non-numeric
    columns require a separate pass unless their counts are supplied in ``counted``.
    """
    numeric_counts, statistics = _describe_columns(df, get_numeric_columns(df))
    non_numeric_counts = count_filled(
        df, [name for name in df.columns if name not in numeric_counts], counted
    )
    counts = NonNullCounts(
        non_numeric_counts.rows, {**non_numeric_counts.filled, **numeric_counts}
    )
    column_types = dict(df.dtypes) | dict.fromkeys(get_string_columns(df), "text")
    column_types |= dict.fromkeys(statistics, "number")
    rows = [
        (
            name,
            column_type,
            counts.rows,
            len(column_types),
            counts.filled[name],
            counts.missing(name),
            counts.percent_missing(name),
            *statistics.get(name, [None] * len(_STATISTICS)),
        )
        for name, column_type in column_types.items()
    ]
    schema = (
        "column_name string, kind string, num_rows bigint, num_columns int, num_filled bigint,"
        " num_rows_missing bigint, percent_rows_missing double, "
    )
    schema += ", ".join(f"{name} double" for name in _STATISTICS)
    return create_local_df(df.sparkSession, rows, schema)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count occurrences of each value, including null, in ``columns`` (default: all string columns).

    ``frequency_rank`` is 1 plus the number of the column's values that are more frequent.
    """
    names = [
        quoted(name)
        for name in (get_string_columns(df) if columns is None else columns)
    ]
    counts_df = materialize(
        df.selectExpr(*(f"CAST({name} AS STRING) AS {name}" for name in names))
        .unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("num_rows"))
    )
    # Column cardinality can be high, but n rows have fewer than sqrt(2n) distinct frequencies.
    # Ranking the frequencies keeps the window partitions small.
    cumulative_count_sql = (
        "sum(count) OVER (PARTITION BY column_name ORDER BY num_rows DESC)"
    )
    join_key_sql = "concat(num_rows, ' in ', column_name) AS frequency"
    ranks_df = (
        counts_df.groupBy("column_name", "num_rows")
        .count()
        .selectExpr(
            join_key_sql, f"1 + {cumulative_count_sql} - count AS frequency_rank"
        )
    )
    return join_lookups(
        counts_df.selectExpr("*", join_key_sql), {"frequency": ranks_df}
    ).drop("frequency")


def _classify_type(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return "float" if data_type.scale else "integer"
    if isinstance(data_type, NumericType):
        return "integer" if isinstance(data_type, IntegralType) else "float"
    return "text" if isinstance(data_type, StringType) else data_type.simpleString()


def _describe_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, tuple]]:
    """Compute each column's non-missing count and summary statistics from a single `ValueIndex`."""
    counts, statistics = {}, {}
    if columns:
        index = ValueIndex.of_columns(df, columns, VARIANCE_AGGREGATES)
        shapes = [
            DistributionShape.pooled(index.buckets(series))
            for series in range(len(columns))
        ]
        index.drop_totals()
        all_quartiles = compute_quantiles_from_index(
            index, len(columns), (0.25, 0.5, 0.75)
        )
        for name, shape, quartiles in zip(columns, shapes, all_quartiles):
            counts[name] = shape.n
            statistics[name] = (
                shape.mean,
                shape.sample_std,
                shape.low,
                *quartiles.values,
                shape.high,
            )
    return counts, statistics
