"""Deduplicate to the latest record per key, over a full table or through incremental upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelworks.functions.sqltext import column, quoted
from parcelworks.sources.ranged import RangedTable
from parcelworks.sources.scratch import cached


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Nulls sort lowest. The remaining columns break ties, so the result is deterministic.
    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    fields = ", ".join(
        quoted(name) for name in dict.fromkeys([*order_by, *df.columns]) if name != key
    )
    latest_df = df.groupBy(column(key)).agg(expr(f"max(struct({fields})) AS _latest"))
    return latest_df.selectExpr(
        *(
            quoted(name) if name == key else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def upsert_latest(
    table: RangedTable,
    batch_df: DataFrame,
    order_by: Sequence[str],
    batch_number: int | None = None,
) -> None:
    """Upsert a batch into a table that stores the latest row per key.

    New keys are inserted, and existing rows are replaced only by later ones. The upsert is
    idempotent and independent of batch order, so an interrupted merge is safe to retry.
    Only files whose key range is affected by the batch are read and rewritten.
    """
    with cached(batch_df):
        table.merge(
            batch_df,
            lambda df: get_latest_per_key(df, table.key, order_by),
            batch_number,
        )
