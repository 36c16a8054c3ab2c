"""Tests for column selection, skew-safe joins, and latest-record deduplication and upserts."""

import itertools
import re

import pytest

from parcelworks.operators import columns, joins
from parcelworks.operators.latest import get_latest_per_key, upsert_latest
from parcelworks.plans import acquisition, sales
from parcelworks.sources.ranged import RangedTable
from tests.support import (
    assert_same_rows,
    assert_same_table,
    defined,
    max_partition_fraction,
    get_physical_plan,
    table,
    values,
)


def test_selects_columns_by_type_and_name(spark):
    df = table(spark, id=[1], size=[1.5], old=[True], name=["a"], size_outliers=[False])
    assert columns.get_string_columns(df) == ["name"]
    assert columns.get_numeric_columns(df) == ["id", "size"]
    assert columns.get_numeric_columns(df, ["id"], include_boolean=True) == [
        "size",
        "old",
        "size_outliers",
    ]
    assert columns.drop_by_suffix(df, "_outliers").columns == [
        "id",
        "size",
        "old",
        "name",
    ]
    with pytest.raises(ValueError, match="sise"):
        columns.remove_columns(df, ["id", "sise"])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_skewed_join_balances_partitions_and_preserves_rows(spark, conf, how, hot_key):
    conf("spark.sql.autoBroadcastJoinThreshold", -1)
    conf("spark.sql.adaptive.enabled", False)
    fact_df = spark.range(30_000).selectExpr(
        "id", f"IF(id < 15000, {hot_key}, id) AS key"
    )
    dim_df = spark.range(29_000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.join_many_to_one(fact_df, dim_df, "key", how, hot_rows=1_000)
    assert_same_rows(joined_df.collect(), fact_df.join(dim_df, "key", how).collect())
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    "job",
    [
        sales.spearman_test,
        sales.mann_whitney_test,
        sales.kruskal_test,
        sales.regression_metrics,
        sales.approx_trim_outliers,
    ],
)
def test_salted_joins_preserve_column_pruning_and_filter_pushdown(
    spark, conf, monkeypatch, awkward_dir, job
):
    counts_nulls = job is sales.approx_trim_outliers
    expected = (
        job(spark, awkward_dir).toArrow()
        if counts_nulls
        else defined(job.__name__, awkward_dir)
    )
    plans = []

    def salted_join(*args):
        joined_df = joins.join_many_to_one(*args, hot_rows=50)
        plans.append(get_physical_plan(joined_df))
        return joined_df

    conf("spark.sql.maxMetadataStringLength", 1_000)
    monkeypatch.setattr(acquisition, "join_many_to_one", salted_join)
    assert_same_table(job(spark, awkward_dir), expected)
    (plan,) = plans
    pushed_filters, read_schema = re.search(
        r"predictions_2017.*PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    assert "_salt" in plan and read_schema == "struct<parcelid:bigint,logerror:double>"
    assert ("IsNotNull(logerror)" in pushed_filters) != counts_nulls


@pytest.fixture
def coded(spark):
    return table(spark, id=range(4), code=[1, 2, 99, None])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookups_are_broadcast_only_within_size_limit(
    spark, conf, coded, limit, strategy
):
    conf("spark.sql.autoBroadcastJoinThreshold", -1)
    lookups = {"code": table(spark, code=[1, 2], name=["one", None])}
    joined_df = joins.join_lookups(coded, lookups, broadcast_bytes=limit)
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.columns == ["id", "code", "name"]
    assert values(joined_df, "name") == ["one", None, None, None]


@pytest.mark.parametrize("size", [0, 3, joins.MAX_INLINE_ROWS + 1])
def test_lookups_are_inlined_only_within_row_limit(spark, coded, size):
    lookup_df = spark.range(size).selectExpr("id AS code", "concat('no. ', id) AS name")
    joined_df = joins.join_code_descriptions(coded, {"code": lookup_df})
    assert ("Join" in get_physical_plan(joined_df)) == (size > joins.MAX_INLINE_ROWS)
    assert values(joined_df, "name") == [
        f"no. {code}" if code < size else None for code in (1, 2, 99)
    ] + [None]


@pytest.mark.parametrize("size", [joins.MAX_INLINE_ROWS, joins.MAX_INLINE_ROWS + 1])
def test_duplicate_lookup_keys_are_rejected_at_any_size(spark, coded, size):
    lookup_df = spark.range(size).selectExpr(
        "greatest(id, 1) AS code", "string(id) AS name"
    )
    with pytest.raises(ValueError, match="code has a key more than once"):
        joins.join_code_descriptions(coded, {"code": lookup_df})


@pytest.mark.parametrize(
    ("limit", "pushed", "kept"),
    [(3, "In(code", 3), (2, "LessThanOrEqual(code,99)", 99)],
)
def test_batch_key_filter_is_pushed_down_to_scan(
    spark, conf, monkeypatch, tmp_path, coded, limit, pushed, kept
):
    conf("spark.sql.maxMetadataStringLength", 1_000)
    monkeypatch.setattr(joins, "LISTED_KEYS", limit)
    spark.range(500).toDF("code").write.parquet(str(tmp_path / "codes"))
    filtered_df = joins.prefilter_by_keys(
        spark.read.parquet(str(tmp_path / "codes")), coded, "code"
    )
    assert pushed in get_physical_plan(filtered_df) and filtered_df.count() == kept


def test_semi_join_does_not_duplicate_matched_rows(spark, coded):
    assert values(
        joins.semi_join(coded, table(spark, code=[2, 2, 5, None]), "code"), "id"
    ) == [1]


def test_latest_per_key_returns_entire_latest_row(spark):
    df = table(
        spark,
        key=[1, 1, 1, 1, 2, 2, 3, 3],
        day=["01-05", "06-01", "06-01", "06-01", None, "", None, None],
        id=[9, 2, 3, 3, 8, 4, 5, 6],
        price=[1.0, 2.0, None, None, 4.0, 5.0, 6.0, 7.0],
    )
    expected = [(1, "06-01", 3, None), (2, "", 4, 5.0), (3, None, 6, 7.0)]
    assert_same_rows(get_latest_per_key(df, "key", ["day", "id"]).collect(), expected)


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        table(spark, key=[1, 2], day=[5, 5]),
        table(spark, key=[1, 3], day=[9, 1]),
        table(spark, key=[2], day=[4]),
    ]
    for i, permutation in enumerate(
        itertools.islice(itertools.permutations(batches), 0, 6, 2)
    ):
        target = RangedTable(spark, tmp_path / str(i), "key", file_rows=2)
        for batch_df in (*permutation, permutation[0]):
            upsert_latest(target, batch_df, ["day"])
        assert_same_rows(target.read().collect(), [(1, 9), (2, 5), (3, 1)])


def test_small_upsert_rewrites_only_affected_file(spark, tmp_path):
    target = RangedTable(spark, tmp_path, "key", file_rows=100)
    upsert_latest(
        target,
        spark.range(1_000).selectExpr("nullif(id, 0) AS key", "5L AS day"),
        ["day"],
    )
    files_before = set(target.read().inputFiles())
    upsert_latest(target, table(spark, key=[456], day=[9]), ["day"])
    files_after = set(target.read().inputFiles())
    assert (
        len(files_before) == 10
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )

    upsert_latest(target, table(spark, key=[None, 456, 999], day=[6, 7, 4]), ["day"])
    assert target.read().count() == 1_000
    assert_same_rows(target.read().filter("day != 5").collect(), [(None, 6), (456, 9)])


def test_small_upserts_do_not_accumulate_small_files(spark, tmp_path):
    target = RangedTable(spark, tmp_path, "key", file_rows=100)
    for key in range(4):
        upsert_latest(target, table(spark, key=[key], day=[1]), ["day"])
    assert target.read().count() == 4 and len(target.read().inputFiles()) == 1
    assert len(list(tmp_path.glob("files-*"))) == 2
