"""Small in-memory DataFrames for names, parameters and fitted statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from Python rows.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size
    and reading them does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type.names)
    arrow_table = pa.table(
        [pa.array(values) for values in columns], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type)
