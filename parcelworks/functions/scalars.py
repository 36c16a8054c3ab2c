"""Row-level expressions for recoding, flagging and parsing codes and dates."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnan, lit
from pyspark.sql.types import StringType

from parcelworks.functions.sqltext import column, literal, quoted


def recode(col_name: str, mapping: Mapping[Any, Any]) -> Column:
    """Recode a column using a small ``mapping``. Unmapped values become null."""
    if not mapping:
        return lit(None)
    key_sql = quoted(col_name)
    if all(isinstance(key, int) for key in mapping):
        # Databases may return integer codes as doubles or decimals.
        key_sql = f"IF({key_sql} = try_cast({key_sql} AS BIGINT), try_cast({key_sql} AS BIGINT), NULL)"
    entries = ", ".join(literal(part) for entry in mapping.items() for part in entry)
    return expr(f"try_element_at(map({entries}), {key_sql})")


def exceeds_threshold(value: Column, threshold: float) -> Column:
    """Check whether a value exceeds ``threshold``. Null and NaN evaluate to false."""
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def is_in_year(df: DataFrame, col_name: str, year: int) -> Column:
    """Check whether a date falls in ``year``, in a form that supports predicate pushdown.

    String dates are matched on their year prefix, without trimming or parsing.
    """
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return column(col_name).startswith(f"{year:04d}")
    start, end = (lit(f"{y:04d}-01-01").cast(data_type) for y in (year, year + 1))
    return (column(col_name) >= start) & (column(col_name) < end)


def month_and_day(col_name: str) -> Column:
    """Extract the substring after the year from a ``yyyy-MM-dd`` date."""
    return expr(f"substr(CAST({quoted(col_name)} AS STRING), 6)")


def month_number(col_name: str) -> Column:
    """Return the month of a ``yyyy-MM-dd`` date, or null if the month is not two digits."""
    month = f"substr(CAST({quoted(col_name)} AS STRING), 6, 2)"
    return expr(f"IF({month} RLIKE '^[0-9][0-9]', CAST({month} AS BIGINT), NULL)")


def is_valid_date(col_name: str) -> Column:
    """Check for a valid date in strict ``yyyy-MM-dd`` format (years 1 to 9999). Never returns null."""
    col_sql = quoted(col_name)
    return expr(
        f"coalesce(length({col_sql}) = 10 AND {col_sql} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
        f" AND {col_sql} >= '0001' AND try_cast({col_sql} AS DATE) IS NOT NULL, false)"
    )


def pad_right(col_name: str, width: int, pad: str = "0") -> Column:
    """Right-pad a string to ``width`` characters. Unlike ``rpad``, this never truncates."""
    col_sql = quoted(col_name)
    return expr(
        f"rpad({col_sql}, greatest(length({col_sql}), {width}), {literal(pad)})"
    )


def to_decimal_string(col_name: str) -> Column:
    """Format a finite double as the shortest round-trip string with a decimal point and no exponent.

    A plain cast formats 60371066.461001 as ``6.0371066461001E7``.
    """
    col_sql = quoted(col_name)
    # Fast path: a round-trip decimal of up to 15 digits is unique. This covers codes with 8 integer
    # digits and 7 fractional digits, and needs only integer arithmetic.
    scaled = f"CAST(rint({col_sql} * 1e7) AS BIGINT)"
    fits_fast_path = f"{col_sql} >= 0 AND {col_sql} < 1e8 AND rint({col_sql} * 1e7) / 1e7 = {col_sql}"
    fast_path_sql = (
        f"concat({scaled} DIV 10000000, '.', right(string({scaled} DIV 1000000), 1),"
        f" trim(TRAILING '0' FROM right(string({scaled} + 1000000), 6)))"
    )
    return expr(
        f"CASE WHEN {fits_fast_path} THEN {fast_path_sql}"
        f" WHEN abs({col_sql}) < double('inf') THEN {_shortest_decimal_sql(col_sql)} END"
    )


def _shortest_decimal_sql(col_sql: str) -> str:
    """Build SQL that finds a double's shortest round-trip digits and inserts the decimal point."""
    candidates = ", ".join(
        f"format_string('%.{precision}e', abs({col_sql}))" for precision in (14, 15, 16)
    )
    lossless = (
        f"filter(array({candidates}), attempt -> double(attempt) = abs({col_sql}))"
    )
    # A double has at most 324 zeros between its significant digits and the decimal point.
    padded = "concat(repeat('0', 324), replace(substring_index(form, 'e', 1), '.'), repeat('0', 324))"
    fixed_point = f"overlay({padded} PLACING '.' FROM 326 + int(substring_index(form, 'e', -1)) FOR 0)"
    trimmed = f"regexp_extract({fixed_point}, '^0*([0-9]+[.][0-9]+?)0*$', 1)"
    return f"concat(IF({col_sql} < 0, '-', ''), transform({lossless}, form -> {trimmed})[0])"
