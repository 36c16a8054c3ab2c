"""Consistent sharding with a Maglev hashing lookup table.

Each shard has its own permutation of a prime number of slots, and shards claim their next free slot
in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts differ by at most one between
shards, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from parcelworks.functions.sqltext import column

TABLE_SLOTS = 65_537


def build_lookup_table(
    shards: int | Sequence[int], num_slots: int = TABLE_SLOTS
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or a sequence of active shard ids.

    With at least 100 slots per shard, the allocation is balanced to within 1%.
    """
    shard_ids = sorted(range(shards) if isinstance(shards, int) else set(shards))
    if num_slots < 2 or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, which {num_slots} is not")
    if not 0 < len(shard_ids) <= num_slots:
        raise ValueError(f"Need between 1 and {num_slots} shards")
    slot_to_shard: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard_id, _slot_permutation(shard_id, num_slots)) for shard_id in shard_ids]
    )
    for shard_id, permutation in itertools.islice(round_robin, num_slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard_id
    return [slot_to_shard[slot] for slot in range(num_slots)]


def assign_shards(
    df: DataFrame,
    key_col: str = "doc_id",
    shards: int | Sequence[int] = 256,
    num_slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column with a broadcast join to the `build_lookup_table` result, avoiding a shuffle.

    The shard depends only on the key's string value, so equal keys and duplicate rows go to the
    same shard, as do all null keys. An existing ``shard`` column is replaced, and all other columns
    pass through unchanged regardless of their contents. Empty input returns no rows.
    """
    shard_ids = split(
        lit(",".join(map(str, build_lookup_table(shards, num_slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_ids).alias("slot", "shard")
    )
    slot = pmod(xxhash64(column(key_col).cast("string")), lit(num_slots)).cast("int")
    passthrough_cols = [column(name) for name in df.columns if name.lower() != "shard"]
    keyed_df = df.select(slot.alias("slot"), struct(*passthrough_cols).alias("row"))
    return keyed_df.join(broadcast(lookup_df), "slot").select("row.*", "shard")


def write_shards(
    df: DataFrame,
    path: str,
    key_col: str = "doc_id",
    shards: int | Sequence[int] = 256,
    num_slots: int = TABLE_SLOTS,
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple tasks."""
    sharded_df = assign_shards(df, key_col, shards, num_slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(str(path))


def _slot_permutation(shard_id: int, num_slots: int) -> Iterator[int]:
    """Return a permutation of all slots, seeded only by the shard id."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    stride = int.from_bytes(digest[8:16], "big") % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))
