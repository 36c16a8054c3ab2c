"""Many-to-one and lookup joins that handle skewed join keys."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from parcelworks.functions.scalars import recode
from parcelworks.functions.sqltext import column, quoted
from parcelworks.operators.columns import get_string_columns
from parcelworks.session import get_parallelism

_log = logging.getLogger(__name__)

# Thresholds for the three join strategies: inlined literals, broadcast join and salted join.
MAX_INLINE_ROWS = 128
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
HOT_KEY_MIN_ROWS = 10_000

# Maximum number of keys in an IN filter, which the scan can use to skip row groups.
LISTED_KEYS = 1_000

_SALTS_PER_TASK = 4
_SAMPLES_PER_HOT_KEY = 50
_BYTES_PER_FIELD = 16
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> dict[Any, float]:
    """Estimate, by sampling, the row counts of the most frequent keys with about ``min_rows`` rows or more.

    The estimates only affect partitioning, never results. At most a few keys per task are returned.
    Any other key holds only a fraction of one task's share of the rows and needs no salting.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_counts = (
        df.selectExpr(f"{quoted(key)} AS key")
        .sample(fraction=fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(f"key IS NOT NULL AND count >= {min_rows * fraction}")
    )
    top_keys = sample_counts.orderBy(desc("count")).take(
        _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    )
    return {value: count / fraction for value, count in top_keys}


def join_many_to_one(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key; ``how`` is inner or left.

    Each hot key is salted across a number of tasks based on its frequency, and its row in
    ``lookup`` is replicated for each salt. Null keys, which never match, are also salted. The
    salt is a hash of the whole row, so select and filter ``df`` before this join, not after it.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type {how!r}; use 'inner' or 'left'")
    hot_rows = hot_rows or HOT_KEY_MIN_ROWS
    hot_keys = find_hot_keys(df, key, hot_rows)
    if not hot_keys and how == "inner":
        return df.join(lookup, key)

    max_salts = _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    keys_by_salt_count: dict[int, list[Any]] = {}
    for value, rows in hot_keys.items():
        keys_by_salt_count.setdefault(
            min(_SALTS_PER_TASK << math.ceil(rows / hot_rows).bit_length(), max_salts),
            [],
        ).append(value)
    _log.info(
        "Spreading %d hot values of %s over up to %d salts",
        len(hot_keys),
        key,
        max(keys_by_salt_count, default=1),
    )
    num_salts = when(column(key).isNull(), max_salts)
    for count, values in keys_by_salt_count.items():
        num_salts = num_salts.when(column(key).isin(values), count)
    num_salts = num_salts.otherwise(1)
    # The input partition ID distinguishes duplicate rows and is stable across task retries.
    salt = pmod(expr("xxhash64(struct(*), spark_partition_id())"), num_salts).cast(
        "int"
    )
    salted_df = df.withColumn("_salt", when(num_salts > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join ``lookups``, a mapping of join key to lookup table, without dropping or duplicating rows.

    Lookup sizes are estimated first. Those within ``broadcast_bytes`` are broadcast, and larger
    ones use a salted shuffle join. Raises ``ValueError`` if a lookup has duplicate keys.
    """
    column_order = list(df.columns)
    for (key, lookup), size in zip(
        lookups.items(), _validate_and_measure_lookups(lookups)
    ):
        column_order += [name for name in lookup.columns if name != key]
        if size <= broadcast_bytes:
            df = df.join(broadcast(lookup), key, "left")
        else:
            df = join_many_to_one(df, lookup, key, "left")
    return df.selectExpr(*map(quoted, column_order))


def join_code_descriptions(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `join_lookups`, for lookups that map integer codes to string descriptions.

    Lookups with at most `MAX_INLINE_ROWS` rows in total are inlined as literals in one projection,
    avoiding a broadcast and a join for each. Otherwise this falls back to `join_lookups`.
    """
    description_columns = {
        key: _get_description_column(lookup, key) for key, lookup in lookups.items()
    }
    if not lookups or None in description_columns.values():
        return join_lookups(df, lookups)
    tagged_lookups = [
        lookup.selectExpr(
            str(index), f"bigint({quoted(key)})", quoted(description_columns[key])
        )
        for index, (key, lookup) in enumerate(lookups.items())
    ]
    rows = reduce(DataFrame.union, tagged_lookups).coalesce(1).take(MAX_INLINE_ROWS + 1)
    if len(rows) > MAX_INLINE_ROWS:
        return join_lookups(df, lookups)

    descriptions = {}
    for index, (key, name) in enumerate(description_columns.items()):
        pairs = [
            (code, text)
            for lookup_index, code, text in rows
            if lookup_index == index and code is not None
        ]
        if len(dict(pairs)) < len(pairs):
            raise _duplicate_key_error(key)
        descriptions[name] = recode(key, dict(pairs)).cast("string")
    return df.withColumns(descriptions)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` with a match in ``other``, whose keys are deduplicated before the shuffle."""
    return df.join(other.select(column(key)).distinct(), key, "left_semi")


def prefilter_by_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows that could match a key in ``other``, allowing predicate pushdown.

    Uses an IN filter for small key sets and a min/max range otherwise. The join result is unchanged.
    """
    keys = other.select(column(key).alias("key")).dropna()
    smallest_keys = [
        row.key for row in keys.distinct().orderBy("key").take(LISTED_KEYS + 1)
    ]
    if len(smallest_keys) <= LISTED_KEYS:
        return df.filter(column(key).isin(smallest_keys))
    return df.filter(
        column(key).between(smallest_keys[0], keys.agg(F.max("key")).first()[0])
    )


def _get_description_column(lookup: DataFrame, key: str) -> str | None:
    """Return the string column's name if the lookup has only that column and an integer key, else None."""
    types = dict(lookup.dtypes)
    string_columns = get_string_columns(lookup)
    return (
        string_columns[0]
        if len(types) == 2 and string_columns and types[key] in _INTEGER_TYPES
        else None
    )


def _validate_and_measure_lookups(lookups: Mapping[str, DataFrame]) -> list[int]:
    """Estimate the size in bytes of flat lookups and validate key uniqueness in a single query."""
    if not lookups:
        return []
    tagged_lookups = [
        lookup.selectExpr(
            f"{index} AS number",
            f"string({quoted(key)}) AS key",
            f"{_row_bytes_sql(lookup)} AS bytes",
        )
        for index, (key, lookup) in enumerate(lookups.items())
    ]
    by_key = reduce(DataFrame.union, tagged_lookups).groupBy("number", "key")
    by_lookup = by_key.agg(
        F.sum("bytes").alias("bytes"), F.count("key").alias("rows")
    ).groupBy("number")
    sizes = [0] * len(lookups)
    for index, size, max_rows_per_key in by_lookup.agg(
        F.sum("bytes"), F.max("rows")
    ).collect():
        if max_rows_per_key > 1:
            raise _duplicate_key_error(list(lookups)[index])
        sizes[index] = size
    return sizes


def _duplicate_key_error(key: str) -> ValueError:
    return ValueError(f"The lookup for {key} has a key more than once")


def _row_bytes_sql(table: DataFrame) -> str:
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name in get_string_columns(table)
    ]
    return " + ".join([f"{_BYTES_PER_FIELD * len(table.columns)}L", *length_exprs])
