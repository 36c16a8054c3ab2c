"""Test missing-value handling, outlier detection and trimming."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelworks.operators import missing, outliers, value_index
from parcelworks.operators.outliers import TailQuantiles
from parcelworks.operators.shape import trim_until_acceptable
from tests.brute_force import trim_iteratively
from tests.support import assert_same_rows, table, values


@pytest.fixture
def gappy(spark):
    columns = {
        "id": [1, 2, 3, 4, 5],
        "b.x": [1.0, 2.0, None, math.nan, None],
        "c": ["", None, None, None, None],
    }
    return table(spark, **columns)


@pytest.fixture
def one_outlier(spark):
    return table(spark, id=range(6), x=[1.0, 2.0, 3.0, 10.0, None, math.nan])


def test_missing_values_by_column(gappy):
    expected = [("id", 1, 0, 0.0), ("b.x", 2, 3, 60.0), ("c", 3, 4, 80.0)]
    assert_same_rows(missing.count_missing_by_column(gappy).collect(), expected)
    assert_same_rows(
        missing.count_missing_by_column(gappy, first=2, last=2).collect(), expected[1:2]
    )


def test_missing_values_by_row(gappy):
    report_df = missing.count_missing_by_row(gappy, "id")
    assert values(report_df, "num_cols_missing") == [0, 1, 2, 2, 2]
    assert values(report_df, "position") == [5, 4, 1, 2, 3]
    missing_columns_df = missing.list_missing(gappy, "id", ["c", "b.x"])
    assert values(missing_columns_df, "missing_columns")[:3] == [
        [],
        ["c"],
        ["b.x", "c"],
    ]


def test_prune_sparse_rounds_both_thresholds_half_to_even(gappy):
    # Half of five rows rounds to 2, which keeps b.x. Three quarters of two columns rounds to 2.
    assert_same_rows(missing.prune_sparse(gappy).collect(), [(1, 1.0), (2, 2.0)])


def test_prune_sparse_options(gappy):
    assert missing.prune_sparse(gappy, remove=["b.x"]).count() == 5
    assert (
        missing.prune_sparse(gappy, row_share=0.5, carry=["c"]).columns == gappy.columns
    )
    with pytest.raises(ValueError, match="nope"):
        missing.prune_sparse(gappy, remove=["nope"])
    with pytest.raises(ValueError, match="between 0 and 1"):
        missing.prune_sparse(gappy, column_share=50)


def test_fill_missing_with_constants_and_expressions(gappy):
    filled_df = missing.fill_missing(
        gappy, {"b.x": col("id") * 10, "c": "None", "absent": 0}
    )
    assert filled_df.dtypes == gappy.dtypes
    assert values(filled_df, "b.x") == [1, 2, 30, 40, 50]
    assert values(filled_df, "c") == ["", "None", "None", "None", "None"]


def test_null_mask_supports_more_than_64_columns(spark):
    wide_df = table(
        spark,
        id=range(3),
        **{f"c{i}": [1, None if i == 64 else 1, None] for i in range(70)},
    )
    mask = missing.NullMask(tuple(wide_df.columns))
    mask_df = mask.mark(wide_df).select("id", *mask.mask_columns)
    assert mask.count_filled(mask_df) == missing.count_filled(wide_df)
    assert values(mask_df.filter(mask.lacks_at_most(1, wide_df.columns)), "id") == [
        0,
        1,
    ]
    assert values(mask_df.filter(mask.lacks_at_most(0, ["c0", "c64"])), "id") == [0]


def test_flags_only_values_strictly_outside_fences(one_outlier):
    fences = outliers.fit_fences(one_outlier, ["x"])
    assert_same_rows(
        outliers.build_fence_report(one_outlier, fences).collect(),
        [("x", 4, 1.75, 4.75, -2.75, 9.25, 0, 1)],
    )
    flags = values(outliers.with_outlier_flags(one_outlier, fences), "x_outliers")
    assert flags == [False, False, False, True, False, False]
    assert outliers.trim_to_fences(one_outlier, ["x"], k=1.75).count() == 6


def test_zero_iqr_keeps_only_the_quartile_value(spark):
    df = table(spark, id=range(7), x=[0, 1, 1, 1, 1, 1, 2])
    assert values(outliers.trim_to_fences(df), "x") == [1] * 5


def test_trim_tails_drops_missing_values_and_values_at_cutoff(one_outlier):
    assert values(
        outliers.trim_tails(one_outlier, [TailQuantiles("x", 0.005, 0.99)]), "x"
    ) == [2, 3]
    assert values(
        outliers.trim_tails(one_outlier, [TailQuantiles("x", lower=0)]), "x"
    ) == [2, 3, 10]


def test_tail_cutoffs_are_fitted_sequentially_on_remaining_rows(spark):
    df = table(spark, id=range(9), y=range(9))
    cutoffs = outliers.fit_tail_cutoffs(
        df, [TailQuantiles("id", upper=0.625), TailQuantiles("y", upper=0.5)]
    )
    expected = [(1, "id", None, 5.0, 9, 5), (2, "y", None, 2.0, 5, 2)]
    assert_same_rows(outliers.build_tail_cutoff_report(df, cutoffs).collect(), expected)


@pytest.mark.parametrize("buckets_per_pass", [64, value_index.BUCKETS_PER_PASS])
def test_trim_until_acceptable_matches_iterative_reference(
    spark, monkeypatch, buckets_per_pass
):
    monkeypatch.setattr(value_index, "BUCKETS_PER_PASS", buckets_per_pass)
    rng, size = np.random.default_rng(2), 6_000
    columns = {
        "both": rng.standard_cauchy(size),
        "tied": np.round(rng.pareto(1.2, size)) + 1e6,
        "hopeless": np.exp(rng.pareto(4, size) * 9),
        "wiped_out": np.r_[np.zeros(size - 1), 1.0],
        "constant": np.ones(size),
    }
    tails = [
        TailQuantiles("both", 0.001, 0.999),
        *(TailQuantiles(name, upper=0.999) for name in list(columns)[1:]),
    ]
    expected = [
        row
        for tail in tails
        for row in trim_iteratively(columns[tail.column], tail, max_cuts=30)
    ]
    assert_same_rows(
        trim_until_acceptable(table(spark, **columns), tails, max_cuts=30).collect(),
        expected,
    )
