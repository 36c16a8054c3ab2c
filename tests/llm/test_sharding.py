"""Test lookup table balance and stability, and the assignment of rows to shards."""

from collections import Counter

import pytest

from parcelworks.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.made_up import make_documents_df
from tests.support import assert_same_rows, get_physical_plan


def test_slots_are_balanced_across_shards():
    slots_per_shard = Counter(build_lookup_table(100))
    assert sorted(slots_per_shard) == list(range(100)) and set(
        slots_per_shard.values()
    ) == {655, 656}
    assert build_lookup_table([3, 1, 2, 1], 101) == build_lookup_table([1, 2, 3], 101)


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table([shard for shard in range(50) if shard != 7])
    assert 7 not in after
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(3, 100), (0, 101), (102, 101)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle_or_python_udf(spark):
    sharded_df = assign_shards(spark.range(20_000), "id", 10, 1_009)
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "RDD")
    )
    lookup_table = build_lookup_table(10, 1_009)
    rows = sharded_df.selectExpr("pmod(xxhash64(string(id)), 1009)", "shard").collect()
    assert all(lookup_table[slot] == shard for slot, shard in rows)
    assert list(Counter(shard for _, shard in rows).values()) == pytest.approx(
        [2_000] * 10, rel=0.1
    )


def test_write_shards_preserves_columns_and_colocates_edge_case_rows_by_key(
    spark, tmp_path
):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 100_000)]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS shard")
    write_shards(docs_df, tmp_path / "out", shards=64)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        written_df.columns == docs_df.columns
        and written_df.select("doc_id", "shard").distinct().count() == 3
    )
    assert_same_rows(written_df.select("doc_id", "text").collect(), rows)
    assert assign_shards(make_documents_df(spark, [])).collect() == []
