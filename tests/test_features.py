"""Test dataset splitting, feature scaling, one-hot encoding and polynomial terms."""

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from parcelworks.operators import scaling, splits
from parcelworks.operators.encoding import fit_category_levels
from parcelworks.operators.polynomial import generate_monomials, with_polynomial_terms
from tests.support import get_physical_plan, table, values


@given(rows=st.integers(0, 3_000), partitions=st.integers(1, 7))
@example(rows=1, partitions=1)
@example(rows=2, partitions=2)
@example(rows=11, partitions=3)
@example(rows=50_000, partitions=4)
def test_exact_split_follows_hash_order(spark, rows, partitions):
    sorted_keys = sorted(
        range(rows), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    test_size = math.ceil(rows / 5)
    split_names = (
        ["test"] * test_size
        + ["validate"] * math.ceil((rows - test_size) / 4)
        + ["train"] * rows
    )
    split_df = splits.exact_split(spark.range(0, rows, 1, partitions), "id")
    assert dict(split_df.collect()) == dict(zip(sorted_keys, split_names))


def test_exact_split_supports_custom_fractions_without_shuffle(spark):
    split_df = splits.exact_split(
        spark.range(100), "id", seed=1, validate=0.07, test=0.3
    )
    assert [df.count() for df in splits.separate_splits(split_df)] == [63, 7, 30]
    assert "Exchange" not in get_physical_plan(split_df)
    with pytest.raises(ValueError):
        splits.exact_split(spark.range(100), "id", validate=0.5, test=0.5)


def test_stable_split_preserves_assignments_and_proportions_on_subsets(spark):
    all_assignments = dict(splits.stable_split(spark.range(20_000), "id").collect())
    subset_assignments = dict(
        splits.stable_split(spark.range(0, 10_000, 2, 3), "id").collect()
    )
    assert subset_assignments.items() <= all_assignments.items()
    for assignments in (all_assignments, subset_assignments):
        sizes = Counter(assignments.values())
        n = len(assignments)
        for name, fraction in {"train": 0.6, "validate": 0.2, "test": 0.2}.items():
            assert abs(sizes[name] - n * fraction) < 5 * math.sqrt(
                n * fraction * (1 - fraction)
            )


@pytest.mark.parametrize(
    ("fit", "scaled"),
    [
        (scaling.fit_minmax, 2.0),
        (scaling.fit_standard, 3 * math.sqrt(2)),
        (scaling.fit_robust, 5.5),
    ],
)
def test_fitted_scalers_transform_new_data(spark, fit, scaled):
    train_df = table(
        spark,
        x=[1.0, 2.0, 3.0, 10.0, None],
        name=["a"] * 5,
        flat=[0.1] * 5,
        unknown=[math.nan] * 5,
    )
    test_df = table(
        spark, 1, x=[19.0, None], name=["a", "b"], flat=[0.1, 2.1], unknown=[1.0, 2.0]
    )
    result_df = fit(train_df).transform(test_df)
    assert result_df.columns == ["x_s", "name", "flat_s", "unknown_s"]
    assert values(result_df, "x_s", "name") == pytest.approx([scaled, None])
    assert values(result_df, "flat_s", "name") == [0, 2]
    assert values(result_df, "unknown_s", "name") == [None, None]


def test_booleans_are_scaled_as_numbers(spark):
    df = table(spark, id=[0, 1], flag=[False, True])
    assert values(scaling.fit_standard(df, ["flag"]).transform(df), "flag_s") == [-1, 1]


@pytest.fixture
def labelled(spark):
    return table(spark, id=range(4), c=["b", "a", None, "B.`x"], d=["", "z", "z", "z"])


def test_indicators_are_appended_after_input_columns(labelled):
    encoded_df = fit_category_levels(labelled).with_indicators(labelled)
    assert encoded_df.columns == ["id", "c", "d", "c_B.`x", "c_a", "c_b", "d_", "d_z"]
    assert [row[3:] for row in sorted(encoded_df.collect())] == [
        (0, 0, 1, 1, 0),
        (0, 1, 0, 0, 1),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 0, 1),
    ]


def test_sparse_encoding_lists_active_indicators(labelled):
    sparse_df = fit_category_levels(labelled).with_hot_lists(labelled)
    assert values(sparse_df, "hot_positions") == [[2, 3], [1, 4], [4], [0, 4]]
    assert values(sparse_df, "hot_names")[1:3] == [["c_a", "d_z"], ["d_z"]]


def test_dropped_and_unseen_levels_set_no_indicators(spark, labelled):
    levels = fit_category_levels(labelled, drop_first=True)
    test_df = table(spark, id=range(3), c=["B.`x", "new", "b"], d=["", "z", None])
    assert levels.size == 3
    assert values(levels.with_hot_lists(test_df), "hot_positions") == [[], [2], [1]]


def test_one_hot_encoding_supports_high_cardinality(spark):
    df = spark.range(5_100).selectExpr("format_string('%04d', id) AS code")
    (row,) = (
        fit_category_levels(df).with_indicators(df.filter("code = '5050'")).collect()
    )
    assert len(row) == 5_101 and [
        name for name, value in row.asDict().items() if value == 1
    ] == ["code_5050"]


def test_large_one_hot_output_is_evenly_partitioned(spark):
    df = spark.range(2_000_000, numPartitions=1).selectExpr("string(id % 200) AS code")
    encoded_df = (
        fit_category_levels(df)
        .with_indicators(df)
        .selectExpr("spark_partition_id() AS task", "1 AS row", "code_7")
    )
    _, row_counts, code_7_counts = zip(
        *encoded_df.groupBy("task").sum("row", "code_7").collect()
    )
    assert (sum(row_counts), sum(code_7_counts)) == (2_000_000, 10_000)
    assert max(row_counts) < 700_000 and max(row_counts) - min(row_counts) <= 1


def test_polynomial_terms(spark):
    df = table(spark, id=range(3), a=[2, 0, 1], b=[3.0, 5.0, None])
    expected = [[1, 2, 3, 4, 6, 9], [1, 0, 5, 0, 0, 25], None]
    assert values(with_polynomial_terms(df, ["a", "b"], 2), "terms") == expected
    assert len(generate_monomials("abcdefg", 4)) == math.comb(11, 4)
