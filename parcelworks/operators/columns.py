"""Select, drop and clean columns by name, position or type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from parcelworks.functions.sqltext import quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"Unknown columns: {', '.join(missing)}")


def remove_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises an error for unknown names."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends in ``suffix``."""
    return df.drop(*(name for name in df.columns if name.endswith(suffix)))


def get_string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _get_columns_by_type(df, (StringType,), exclude)


def get_numeric_columns(
    df: DataFrame, exclude: Iterable[str] = (), include_boolean: bool = False
) -> list[str]:
    """Return the numeric (and optionally boolean) column names in schema order."""
    types = (NumericType, BooleanType) if include_boolean else (NumericType,)
    return _get_columns_by_type(df, types, exclude)


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the floating-point column names in schema order."""
    return _get_columns_by_type(df, (DoubleType, FloatType), ())


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls. Whitespace-only strings are unchanged."""
    string_columns = set(get_string_columns(df))
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if name in string_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _get_columns_by_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]
