"""CSV I/O that preserves text verbatim, and type inference for exports without a schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from parcelworks.functions.sqltext import quoted
from parcelworks.operators.columns import require_columns
from parcelworks.operators.missing import NonNullCounts

# RFC 4180 quoting with a header. Only empty fields are null, and whitespace is preserved.
# Multiline files are not splittable, so cap each file at a size that one task can process.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "maxRecordsPerFile": "500000",
}

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "decimal(38,0)", "double", "string")
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TYPE_INDEX_SQL = f"""
    CASE WHEN NOT field RLIKE r'{_NUMBER_PATTERN}' THEN 3
         WHEN contains(field, '.') OR contains(field, 'e') OR contains(field, 'E') THEN 2
         WHEN length(field) > 38 THEN 2
         WHEN length(field) > 18 AND try_cast(field AS BIGINT) IS NULL THEN 1
         ELSE 0 END
"""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory. Nulls and empty strings both become empty fields."""
    df.write.options(**CSV_OPTIONS).csv(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    overrides: Mapping[str, str] | None = None,
    multiline: bool = True,
    return_counts: bool = False,
) -> DataFrame | tuple[DataFrame, NonNullCounts | None]:
    """Read CSV files with a header.

    Without a ``schema``, column types are inferred in a single pass over the data, except for
    columns given an explicit type in ``overrides``.

    With ``return_counts``, also return the non-null counts from that pass, or None if it was skipped.
    The counts exclude columns overridden to a non-string type, since a cast can introduce nulls.

    Disable ``multiline`` if no field contains a line break, so Spark can split large files across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multiline)
    if schema is not None:
        if overrides:
            raise ValueError("Give either a schema or type overrides, not both")
        typed_df = reader.schema(schema).csv(str(path))
        return (typed_df, None) if return_counts else typed_df
    raw_df = reader.csv(str(path))
    overrides = overrides or {}
    require_columns(raw_df, overrides)
    types, counts = infer_types(raw_df if return_counts else raw_df.drop(*overrides))
    types |= overrides
    typed_df = raw_df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in raw_df.columns
        )
    )
    if counts:
        retained_columns = [
            name for name in counts.filled if overrides.get(name, "string") == "string"
        ]
        counts = NonNullCounts(
            counts.rows, {name: counts.filled[name] for name in retained_columns}
        )
    return (typed_df, counts) if return_counts else typed_df


def infer_types(raw_df: DataFrame) -> tuple[dict[str, str], NonNullCounts | None]:
    """Infer the narrowest type for each raw string column and count its non-null values in one pass.

    Spark's built-in inference follows Java's number syntax, which parses a code such as ``010D`` as
    the number 10. Here only plain decimal notation is numeric. All-null columns default to ``string``.
    """
    if not raw_df.columns:
        return {}, None
    # Keep nulls in the first column so that its count equals the total row count.
    column_stats = (
        raw_df.selectExpr("posexplode(array(*)) AS (place, field)")
        .filter("field IS NOT NULL OR place = 0")
        .groupBy("place")
        .agg(count("*"), count("field"), expr(f"max({_TYPE_INDEX_SQL})"))
        .collect()
    )
    num_rows = 0
    non_null_counts = dict.fromkeys(raw_df.columns, 0)
    types = dict.fromkeys(raw_df.columns, "string")
    for column_index, num_fields, num_non_null, type_index in column_stats:
        name = raw_df.columns[column_index]
        num_rows = max(num_rows, num_fields)
        if num_non_null:
            non_null_counts[name], types[name] = num_non_null, _TYPES[type_index]
    return types, NonNullCounts(num_rows, non_null_counts)
