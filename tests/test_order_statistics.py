"""Tests for global quantiles, ranks and row numbers."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelworks.operators import ranks, value_index
from parcelworks.operators.ordering import with_row_number, sort_key
from parcelworks.operators.quantiles import Quantiles, compute_quantiles
from parcelworks.operators.value_index import ValueIndex
from tests.support import (
    max_partition_fraction,
    get_physical_plan,
    table,
    to_pandas,
    values,
)

QUANTILE_LEVELS = (0, 0.005, 0.25, 0.5, 0.75, 0.9965, 1)


@pytest.fixture(scope="module")
def hard_columns():
    """Adversarial distributions that break various naive bucketing strategies."""
    rng, size = np.random.default_rng(1), 20_000
    return {
        "normal": rng.normal(size=size),
        "heavy tails": rng.standard_cauchy(size) ** 5,
        "a.third.tied": np.where(rng.random(size) < 1 / 3, 0.3, rng.random(size)),
        "narrow": 6e13 + rng.integers(0, 5_000, size),
        "neighbours": 1 + rng.integers(0, 50, size) * 2.0**-52,
        "extremes": rng.choice(
            [-1.7e308, -1e300, -5e-324, -0.0, 0.0, 1e-310, 1e39, 1e300], size
        ),
        "constant": np.full(size, 0.1),
    }


@pytest.fixture
def small_passes(monkeypatch):
    """Use fewer buckets per pass so the test data is bucketed as coarsely as a very large table."""
    monkeypatch.setattr(value_index, "BUCKETS_PER_PASS", 16)


def test_quantiles_interpolate(spark):
    df = table(spark, x=[10.0, 1.0, None, 3.0, math.nan, 2.0], nothing=[math.nan] * 6)
    assert compute_quantiles(df, ["x", "nothing"], (0.25, 0.5, 0.75)) == {
        "x": Quantiles(4, (1.75, 2.5, 4.75)),
        "nothing": Quantiles(0, (None, None, None)),
    }
    with pytest.raises(ValueError):
        compute_quantiles(df, ["x"], [1.5])


def test_quantiles_are_exact_on_adversarial_distributions(
    spark, hard_columns, small_passes
):
    actual = compute_quantiles(
        table(spark, **hard_columns), list(hard_columns), QUANTILE_LEVELS
    )
    for name, samples in hard_columns.items():
        assert actual[name].values == pytest.approx(
            np.quantile(samples, QUANTILE_LEVELS), rel=1e-12, abs=0
        ), name


def test_infinities_sort_beyond_finite_extremes(spark):
    df = table(
        spark,
        x=[-math.inf] * 2 + [-1e308, -1e300, 1e300, 1e305, 1e308] + [math.inf] * 2,
    )
    assert compute_quantiles(df, ["x"], (0, 0.25, 0.625, 1))["x"].values == (
        -math.inf,
        -1e308,
        1e305,
        math.inf,
    )


@given(st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=60), st.floats(0, 1))
def test_arbitrary_quantile_matches_numpy(spark, samples, probability):
    (actual,) = compute_quantiles(table(spark, x=samples), ["x"], [probability])[
        "x"
    ].values
    assert actual == pytest.approx(
        np.quantile(samples, probability), abs=1e-14 * max(map(abs, samples))
    )


def test_approx_quantiles_are_within_rank_error(spark, hard_columns, small_passes):
    actual = compute_quantiles(
        table(spark, **hard_columns),
        list(hard_columns),
        QUANTILE_LEVELS,
        rank_error=0.01,
    )
    for name, samples in hard_columns.items():
        assert list(actual[name].values) == sorted(actual[name].values)
        for probability, value in zip(QUANTILE_LEVELS, actual[name].values):
            assert (samples < value).mean() <= probability + 0.01 and (
                samples <= value
            ).mean() >= probability - 0.01


def test_quantiles_raise_when_input_changes_between_passes(spark):
    nondeterministic_df = spark.range(1_000).selectExpr(
        "id + unix_micros(current_timestamp()) AS x"
    )
    with pytest.raises(RuntimeError, match="changed"):
        compute_quantiles(nondeterministic_df, ["x"], [0.5])


def test_ranges_are_balanced_except_for_heavy_hitters(spark, hard_columns):
    ranges = ValueIndex.of_columns(
        table(spark, **hard_columns), list(hard_columns)
    ).ranges(500)
    assert (ranges.groupby("_series")["rows"].sum() == 20_000).all()
    assert ranges.loc[~ranges["heavy"], "rows"].max() < 1_000
    assert ranges.query("_series == 2 and heavy")["low"].tolist() == [0.3]


def test_splits_hundreds_of_oversized_buckets_with_common_bit_prefix(spark):
    clustered = (
        1e9 + np.repeat(np.arange(500.0), 20) + np.tile(np.arange(20) * 1e-5, 500)
    )
    index = ValueIndex.of_columns(
        table(spark, other=-clustered, clumps=clustered), ["other", "clumps"]
    )
    index.split_down_to(1)
    assert index.buckets(1)["low"].tolist() == clustered.tolist()


def test_ties_get_average_rank(spark):
    df = table(
        spark, id=range(9), x=[5.0, 6.0, 7.0, 8.0, 7.0, None, 0.0, -0.0, math.nan]
    )
    assert values(ranks.with_average_rank(df, "x"), "avg_rank") == [
        3,
        4,
        5.5,
        7,
        5.5,
        None,
        1.5,
        1.5,
        None,
    ]


@pytest.mark.parametrize(
    "name", ["heavy tails", "a.third.tied", "narrow", "extremes", "constant"]
)
def test_ranks_match_pandas(spark, hard_columns, monkeypatch, name):
    monkeypatch.setattr(ranks, "MIN_RANGE_ROWS", 1)
    ranked_df = ranks.with_average_rank(
        table(spark, **{name: hard_columns[name]}), name
    )
    actual = to_pandas(ranked_df)
    assert len(actual) == 20_000 and (actual["avg_rank"] == actual[name].rank()).all()
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_signed_zeros_tie_among_many_heavy_hitters(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MIN_RANGE_ROWS", 1)
    actual = to_pandas(
        ranks.with_average_rank(
            table(spark, x=[-0.0, *np.arange(-15.0, 15.0)] * 100), "x"
        )
    )
    assert (actual["avg_rank"] == actual["x"].rank()).all()


def test_multiple_rankings_share_one_shuffle(spark):
    series_df = spark.range(10_000).selectExpr(
        "0 AS _series", "sqrt(id) AS _value", "id"
    )
    ranked_df = ranks.rank_series(series_df, {"of_all": "1", "of_odd": "id & 1"})
    assert get_physical_plan(ranked_df).count("Exchange") == 1


def test_ranking_spreads_heavy_hitter_across_partitions(spark, conf):
    conf("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 80_000, 1, 8).selectExpr("IF(id & 1 = 0, 40001, id) AS x")
    assert (
        max_partition_fraction(ranks.with_average_rank(df, "x").where("avg_rank > 0"))
        < 0.25
    )


def test_row_number_sorts_nulls_last_in_both_directions(spark):
    df = table(spark, id=range(5), name=["b", None, "a", "\U0001f3e0", "Ｈ"])
    assert values(with_row_number(df, [sort_key("name")]), "position") == [
        2,
        5,
        1,
        4,
        3,
    ]
    assert values(
        with_row_number(df, [sort_key("name", ascending=False)], start=0), "position"
    ) == [2, 4, 3, 0, 1]


def test_row_number_spreads_duplicate_keys_across_partitions(spark, conf):
    conf("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 40_000, 1, 16).selectExpr("IF(id & 1 = 0, 777, id) AS x")
    numbered_df = with_row_number(df, [sort_key("x")])
    actual = to_pandas(numbered_df).sort_values("position")
    assert actual["position"].tolist() == list(range(1, 40_001))
    assert pd.Index(actual["x"]).is_monotonic_increasing
    assert max_partition_fraction(numbered_df) < 0.3
