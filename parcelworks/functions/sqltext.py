"""Helpers for building Spark SQL expression strings.

Operators that apply the same formula to dozens of columns build it as SQL. Each formula then costs
one JVM call instead of several per arithmetic operator.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return col(quoted(name))


def as_double(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def sql_string_literal(value: str) -> str:
    """Format a SQL string literal. Strings with special characters are hex-encoded to avoid escaping."""
    if re.fullmatch(r"[\w ,.-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def literal(value: bool | int | float | str | None) -> str:
    """Format a Python scalar as a SQL literal."""
    if isinstance(value, str):
        return sql_string_literal(value)
    if isinstance(value, float):
        return double_literal(value)
    if value is None or isinstance(value, int):
        return "NULL" if value is None else f"({value})"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def double_array(values: Iterable[float]) -> str:
    """Build SQL for a non-empty double array. The values parse as one token and are constant-folded."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"CAST(split('{values_csv}', ',') AS ARRAY<DOUBLE>)"
