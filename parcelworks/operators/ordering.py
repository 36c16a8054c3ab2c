"""Global ordering and row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from parcelworks.functions.sqltext import column, quoted
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import materialize


def sort_key(name: str, ascending: bool = True) -> Column:
    """Return an ascending or descending sort expression with nulls last."""
    return (
        column(name).asc_nulls_last() if ascending else column(name).desc_nulls_last()
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add unique, consecutive row numbers ordered by ``order_by``. Ties are broken arbitrarily.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is
    materialized to keep the numbering stable, and the partition sizes give the global offsets.
    """
    # Salt with the input partition ID so that large groups of ties can span several partitions.
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets, position = [], start
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, position - min_row_id))
        position += row_count
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    return partitioned_df.join(broadcast(offsets_df), "_range").selectExpr(
        *map(quoted, df.columns), f"_serial + _shift AS {quoted(name)}"
    )
