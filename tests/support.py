"""Test helpers for building small DataFrames, running the SQL definitions and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from parcelworks.definitions import load_sql_statement


def table(spark: SparkSession, partitions: int = 3, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with the given columns and number of partitions."""
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(sql: str, source_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``source_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def defined(name: str, source_dir: Path | str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(load_sql_statement(name), source_dir)


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-7
) -> None:
    """Assert that rows match in any order, comparing floats with relative tolerance ``rel``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _is_close(a, b, rel) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fetched_plans(spark: SparkSession, action: str = "collect") -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame on which ``action`` is called within the context."""
    df_class, plans = type(spark.range(0)), []
    original_action = getattr(df_class, action)

    def capture_plan(df: DataFrame) -> object:
        plans.append(get_physical_plan(df))
        return original_action(df)

    with patch.object(df_class, action, capture_plan):
        yield plans


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in arrow_table.schema
    ]


def _iter_rows(arrow_table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in arrow_table.columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error does not affect which rows are compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-10)
    return a == b
