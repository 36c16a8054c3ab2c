"""Histogram-based index for order statistics on large numeric columns.

Quantiles, ranking and iterative trimming all map ranks to values or values to ranks. A
`ValueIndex` serves these lookups from exact counts per value bucket. The first aggregation groups
values by their leading bits; each later one splits only the buckets a lookup still depends on.
No pass sorts or shuffles the input rows, and the data collected to the driver is bounded by the
number of buckets rather than the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from parcelworks.functions.sqltext import as_double, double_array, quoted
from parcelworks.sources.literal import create_local_df

# Veltkamp splitting rounds a double to its 8 leading bits while preserving sort order. Cast to a
# float, the result has at most 2^16 distinct values.
_SPLITTER = f"{2**45 + 1}D"
_LEADING_BITS = f"CAST(nanvl(_value * {_SPLITTER} - (_value * {_SPLITTER} - _value), _value) AS FLOAT)"

BUCKETS_PER_PASS = 2**17
_MIN_PARTS = 16
_MAX_PARTS = 2**14
# To allow for skew, split buckets this many times finer than a uniform distribution would need.
_OVERSPLIT_FACTOR = 64
# Scan up to this many buckets with the same leading bits linearly; use binary search beyond that.
_MAX_SCANNED_BUCKETS = 128


def stack_series(
    df: DataFrame, columns: Sequence[str], wanted: Sequence[int] | None = None
) -> DataFrame:
    """Unpivot ``columns`` into ``_series`` (the column index) and ``_value``, dropping nulls.

    If ``wanted`` is given, only the columns at those indices are read.
    """
    series_ids = range(len(columns)) if wanted is None else wanted
    values_sql = ", ".join(as_double(columns[series_id]) for series_id in series_ids)
    if len(series_ids) == 1:
        stacked_df = df.selectExpr(
            f"{series_ids[0]} AS _series", f"{values_sql} AS _value"
        )
    else:
        stacked_df = df.selectExpr(
            f"posexplode(array({values_sql})) AS (_place, _value)"
        ).selectExpr(
            f"array({', '.join(map(str, series_ids))})[_place] AS _series", "_value"
        )
    return stacked_df.where("_value IS NOT NULL")


def with_interval(
    values_df: DataFrame, intervals: pd.DataFrame, name: str
) -> DataFrame:
    """Add the index of the last interval in the row's ``_series`` with ``low <= _value``.

    ``intervals`` must be sorted by ``_series`` and ``low``, and cover every series looked up.
    Each binary search step is a projection, since Spark compiles projections but interprets lambdas.
    """
    offsets = intervals["_series"].searchsorted(range(intervals["_series"].max() + 2))
    offsets_expr = f"array({', '.join(map(str, offsets))})"
    input_columns = list(map(quoted, values_df.columns))
    # A non-nullable index avoids a null check, into which the optimizer would inline every step.
    start_expr = f"coalesce({offsets_expr}[_series], 0) AS {name}"
    search_df = values_df.selectExpr(
        "*",
        f"{double_array(intervals['low'])} AS _lows",
        f"{offsets_expr}[_series + 1] AS _end",
        start_expr,
    )
    for power in reversed(range(int(np.diff(offsets).max() - 1).bit_length())):
        probe_expr = f"{name} + {2**power}"
        step_expr = f"IF({probe_expr} < _end AND _lows[{probe_expr}] <= _value, {probe_expr}, {name})"
        search_df = search_df.withColumn(name, expr(step_expr))
    return search_df.selectExpr(*input_columns, name)


class ValueIndex:
    """Sorted, disjoint buckets with exact counts for one or more series of values.

    Build one with `of_columns` or `of_series`. The input is scanned once per pass, so cache it if it
    is expensive to compute. ``totals`` defines additional per-bucket SQL aggregates of ``_value``.
    """

    def __init__(
        self,
        read_values: Callable[[Sequence[int] | None], DataFrame],
        totals: Mapping[str, str] | None,
    ):
        self._read = read_values
        self._aggregates = {
            "low": "min(_value)",
            "high": "max(_value)",
            "rows": "count(*)",
            **(totals or {}),
        }
        self._keep(self._count(self._values(None)))

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        totals: Mapping[str, str] | None = None,
    ) -> ValueIndex:
        """Index the non-null values of ``columns``, using each column's position as its series ID."""
        return cls(partial(stack_series, df, columns), totals)

    @classmethod
    def of_series(
        cls, values_df: DataFrame, totals: Mapping[str, str] | None = None
    ) -> ValueIndex:
        """Index a long-format DataFrame with an integer ``_series`` and a non-null double ``_value``."""

        def read_values(wanted: Sequence[int] | None) -> DataFrame:
            return (
                values_df
                if wanted is None
                else values_df.where(col("_series").isin(wanted))
            )

        return cls(read_values, totals)

    def series(self) -> list[int]:
        """Return the IDs of the non-empty series."""
        return list(self._by_series)

    def buckets(self, series: int) -> pd.DataFrame:
        """Return a series' sorted buckets: ``low``, ``high``, ``rows``, ``start`` and any ``totals``.

        ``low`` and ``high`` are observed values. ``start`` is the number of values below ``low``.
        """
        return self._by_series.get(series, self._all.iloc[:0])

    def size(self, series: int) -> int:
        """Return the number of values in a series."""
        return int(self.buckets(series)["rows"].sum())

    def locate(self, series: int, rank: int) -> int:
        """Return the index, within a series, of the bucket containing the zero-based ``rank``."""
        return int(self.buckets(series)["start"].searchsorted(rank, side="right")) - 1

    def drop_totals(self) -> None:
        """Drop the ``totals`` aggregates, so later passes compute only counts and bounds."""
        totals = [
            name for name in self._aggregates if name not in ("low", "high", "rows")
        ]
        self._aggregates = {
            name: sql for name, sql in self._aggregates.items() if name not in totals
        }
        self._keep(self._all.drop(columns=totals))

    def split(self, bucket_keys: Iterable[tuple[int, int]]) -> None:
        """Split buckets, given as (series, bucket index) pairs, into finer ones in a single pass."""
        labels = {self._by_series[series].index[idx] for series, idx in bucket_keys}
        self._split(self._all.loc[sorted(labels)], _MAX_PARTS)

    def split_down_to(self, max_rows: int) -> None:
        """Split until every bucket has at most ``max_rows`` rows or a single distinct value."""
        while not (
            oversized := self._all.query(f"rows > {max_rows} and low < high")
        ).empty:
            self._split(
                oversized, _OVERSPLIT_FACTOR * (oversized["rows"] // max_rows + 1)
            )

    def ranges(self, max_rows: int) -> pd.DataFrame:
        """Partition each series into contiguous ranges of fewer than ``2 * max_rows`` values.

        A value that occurs more than ``max_rows`` times cannot be split, so it gets its own range,
        flagged ``heavy``. The other columns are ``_series``, ``low``, ``start``, ``rows`` and the
        ``totals`` aggregates, which must be additive.
        """
        self.split_down_to(max_rows)
        buckets = self._all.assign(heavy=self._all["rows"] > max_rows)
        range_keys = pd.DataFrame(
            {"series": buckets["_series"], "at": buckets["start"] // max_rows}
        )
        is_range_start = buckets["heavy"] | range_keys.ne(range_keys.shift()).any(
            axis="columns"
        )
        sum_aggs = {
            name: "sum" for name in self._aggregates if name not in ("low", "high")
        }
        first_aggs = dict.fromkeys(["_series", "low", "start", "heavy"], "first")
        return (
            buckets.groupby(is_range_start.cumsum())
            .agg(first_aggs | sum_aggs)
            .reset_index(drop=True)
        )

    def _split(self, buckets: pd.DataFrame, max_parts: int | pd.Series) -> None:
        """Split buckets into equal-width sub-buckets, allocated from a `BUCKETS_PER_PASS` budget."""
        weights = np.sqrt(buckets["rows"]) / np.sqrt(buckets["rows"]).sum()
        num_parts = (
            np.minimum(weights * BUCKETS_PER_PASS, max_parts)
            .clip(lower=_MIN_PARTS)
            .astype(int)
        )
        # The min and max get their own sub-buckets so that every split makes progress. Small
        # buckets are split into one sub-bucket per distinct value.
        sub_bucket_expr = (
            "CASE _value WHEN _low THEN -1 WHEN _high THEN _parts + 1"
            " ELSE floor((_value - _low) / (_high - _low) * _parts) END"
        )
        values_df = self._values_inside(buckets.assign(parts=num_parts))
        sub_buckets = self._count(
            values_df, "_low", sub_bucket_expr, "IF(_rows <= _parts, _value, 0)"
        )
        if sub_buckets["rows"].sum() != buckets["rows"].sum():
            raise RuntimeError(
                "The table changed between two passes; store it before indexing it"
            )
        self._keep(
            pd.concat([self._all.drop(buckets.index)[sub_buckets.columns], sub_buckets])
        )

    def _values_inside(self, buckets: pd.DataFrame) -> DataFrame:
        """Return the values in ``buckets`` with their ``_low``, ``_high``, ``_rows`` and ``_parts``."""
        values_df = self._values(sorted(set(buckets["_series"])))
        bucket_metadata = buckets[
            ["_series", "_leading", "low", "high", "rows", "parts"]
        ]
        buckets_df = create_local_df(
            values_df.sparkSession,
            bucket_metadata.reset_index(drop=True).itertuples(),
            "_number int, _of int, _near float, _low double, _high double, _rows bigint, _parts int",
        )
        if buckets.groupby(["_series", "_leading"]).size().max() > _MAX_SCANNED_BUCKETS:
            values_df = with_interval(values_df, buckets, "_interval")
            join_condition = "_interval = _number"
        else:
            # A single integer join key uses Spark's fastest hash table, so compare the series in a
            # form that does not become a second key. Adding 0 makes -0.0 and 0.0 hash the same.
            join_condition = "xxhash64(_series, _leading + 0F) = xxhash64(_of, _near + 0F) AND _series - _of = 0"
        return values_df.join(
            broadcast(buckets_df),
            expr(f"{join_condition} AND _value BETWEEN _low AND _high"),
        )

    def _values(self, series: Sequence[int] | None) -> DataFrame:
        return self._read(series).selectExpr("*", f"{_LEADING_BITS} AS _leading")

    def _count(self, values_df: DataFrame, *group_keys: str) -> pd.DataFrame:
        aggregates_sql = ", ".join(
            f"{sql} AS `{name}`" for name, sql in self._aggregates.items()
        )
        aggregated_df = values_df.groupBy(
            *map(expr, ["_series", "_leading", *group_keys])
        ).agg(expr(f"struct({aggregates_sql}) AS totals"))
        return (
            aggregated_df.selectExpr("_series", "_leading", "totals.*")
            .toArrow()
            .to_pandas()
        )

    def _keep(self, buckets: pd.DataFrame) -> None:
        buckets = buckets.sort_values(["_series", "low"], ignore_index=True)
        buckets["start"] = buckets.groupby("_series")["rows"].cumsum() - buckets["rows"]
        self._all = buckets
        self._by_series = {
            int(series): series_buckets
            for series, series_buckets in buckets.groupby("_series")
        }
