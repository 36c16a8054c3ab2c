"""Test the statistics operators: hypothesis tests, correlations, trend lines, profiles and chart tables."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from parcelworks.functions.tails import ALTERNATIVES
from parcelworks.operators import charts, ranks, reduction, t_tests
from parcelworks.operators.correlation import (
    approx_spearman_pairs,
    pearson_matrix,
    rank_by_correlation,
)
from parcelworks.operators.profile import profile_columns, value_counts
from parcelworks.operators.rank_tests import kruskal_wallis, mann_whitney, spearman
from parcelworks.operators.trends import fit_trend_lines
from tests.support import assert_same_rows, table, values


def test_spearman_matches_known_values(spark):
    df = table(spark, x=[1, 2, 3, 4, 5, None], y=[5, 6, 7, 8, 7, 1])
    p = 0.0885870053
    expected = [
        ("x", alternative, 5, 0.8207826817, p_value)
        for alternative, p_value in zip(ALTERNATIVES, [p, 1 - p / 2, p / 2])
    ]
    assert_same_rows(spearman(df, "y", ["x"], ALTERNATIVES).collect(), expected)


def test_spearman_handles_perfect_and_undefined_correlations(spark):
    df = table(
        spark,
        y=[1, 2, 3],
        down=[9, 5, 1],
        flat=[4, 4, 4],
        few=[1, 2, None],
        none=[math.nan] * 3,
    )
    actual = spearman(df, "y", df.columns[1:], ["less"]).drop("alternative").collect()
    assert_same_rows(
        actual,
        [
            ("down", 3, -1.0, 0.0),
            ("flat", 3, None, None),
            ("few", 2, None, None),
            ("none", 0, None, None),
        ],
    )
    with pytest.raises(ValueError, match="alternative"):
        spearman(df, "y", ["down"], ["bigger"])


def test_kruskal_wallis_matches_known_values(spark):
    df = table(
        spark, y=range(1, 11), group=[*"aaabbb", "", "", "", None], single=[1] * 10
    )
    expected = [("group", 3, 9, 7.2, math.exp(-3.6)), ("single", 1, 10, None, None)]
    assert_same_rows(kruskal_wallis(df, "y", ["group", "single"]).collect(), expected)


def test_mann_whitney_matches_known_values(spark):
    df = table(spark, y=[1, 2, 3, 4], high=[False, None, True, True], never=[False] * 4)
    actual = (
        mann_whitney(df, "y", ["high", "never"])
        .drop("against", "alternative")
        .collect()
    )
    assert_same_rows(
        actual, [("high", 2, 4, 6.0, 0.474549), ("never", 0, 4, None, None)], rel=1e-5
    )


def test_rank_tests_handle_heavy_ties_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MIN_RANGE_ROWS", 1)
    rng, size = np.random.default_rng(3), 3_000
    y = np.where(rng.random(size) < 1 / 3, 0.0, rng.normal(size=size).round(2))
    x = np.where(
        rng.random(size) < 0.2, np.nan, (y + rng.normal(size=size)).round(1).clip(0)
    )
    flag = rng.random(size) < 0.3 + 0.1 * np.sign(y)
    df = table(spark, x=x, y=y, flag=flag)
    complete_pdf = pd.DataFrame({"x": x, "y": y}).dropna()

    assert spearman(df, "y", ["x"]).first().r == pytest.approx(
        complete_pdf.rank().corr().iat[0, 1]
    )

    n = len(complete_pdf)
    tie_counts = complete_pdf["y"].value_counts()
    grouped_ranks = complete_pdf["y"].rank().groupby(complete_pdf["x"])
    h = 12 / n / (n + 1) * (
        grouped_ranks.sum() ** 2 / grouped_ranks.size()
    ).sum() - 3 * (n + 1)
    corrected_h = h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))
    assert kruskal_wallis(df, "y", ["x"]).first().h_statistic == pytest.approx(
        corrected_h
    )

    expected_u = [
        ((np.sign(y[flag, None] - reference) + 1) / 2).sum()
        for reference in (y, y[~flag])
    ]
    assert (
        values(
            mann_whitney(df, "y", ["flag"], ["all", "rest"]), "u_statistic", "against"
        )
        == expected_u
    )


def test_group_t_tests_match_known_values(spark):
    df = table(
        spark,
        group=[*"aaaabccc", None, "a"],
        y=[1, 2, 3, 4, -10, 0.1, 0.1, 0.1, -0.3, None],
    )
    expected = [
        ("a", 4, 2.5, 0.0, 3.872983, 0.0304663),
        ("b", 1, -10.0, 0.0, None, None),
        ("c", 3, 0.1, 0.0, None, None),
    ]
    assert_same_rows(
        t_tests.group_t_tests(df, "group", "y").collect(), expected, rel=1e-5
    )


def test_merged_moments_match_full_dataset_moments(spark):
    df = spark.range(300).selectExpr("id", "id DIV 70 AS group", "sqrt(id) AS y")
    partial_moments = [
        t_tests.compute_group_moments(df.where(predicate), "group", "y")
        for predicate in ("id < 100", "id >= 100")
    ]
    full_moments = t_tests.compute_group_moments(df, "group", "y")
    assert_same_rows(
        t_tests.merge_moments(*partial_moments, "group").collect(),
        full_moments.collect(),
    )


def test_correlations_use_pairwise_complete_rows(spark, conf, monkeypatch):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(reduction, "FAN_IN", 4)
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (2_000, 4)).cumsum(axis=1), columns=[*"abcd"], dtype=float
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0.1, 0.5, 0.97])
    pdf["flat_where_d"] = np.where(pdf["d"].notna(), 0.1, rng.normal(size=2_000) * 1e6)
    df = table(spark, 9, **pdf.assign(b=pdf["b"] + 1e10))

    actual = {
        (row[0], row[1]): row[2:] for row in pearson_matrix(df, df.columns).collect()
    }
    expected = pdf.corr().replace({np.nan: None})
    for a, b in itertools.product(pdf, repeat=2):
        assert actual[a, b] == pytest.approx(
            (len(pdf[[a, b]].dropna()), expected.at[a, b]), abs=1e-7
        )
    assert actual["d", "flat_where_d"][1] is None


def test_correlations_are_ranked_by_signed_value(spark):
    df = table(
        spark, a=[1, 2, 3], down=[3, 2, 1], flat=[1, 1, 1], weak=[False, True, True]
    )
    ranking_df = rank_by_correlation(df, df.columns).where("column_name = 'a'")
    assert values(ranking_df, "other_column", "position") == [
        "a",
        "weak",
        "down",
        "flat",
    ]


def test_approx_spearman_stays_within_error_bound(spark):
    rng, size = np.random.default_rng(5), 20_000
    base = rng.normal(size=size)
    pdf = pd.DataFrame(
        {
            "narrow": 3e7 + base,
            "skewed": np.exp(5 * (base + rng.normal(size=size))),
            "few": (base + rng.normal(size=size) > 1).astype(float),
            "nearly_constant": np.where(base > 3, 1 + rng.random(size) * 1e-9, 1.0),
        }
    )
    exact = pdf.rank().corr()
    pairs = approx_spearman_pairs(table(spark, **pdf), list(pdf), error=0.05).collect()
    assert len(pairs) == 6
    assert all(n == size and abs(r - exact.at[a, b]) < 0.05 for a, b, n, r in pairs)


def test_trend_lines_per_group(spark):
    df = table(
        spark,
        group=[*"aaaabbcc"],
        x=[1, 2, 3, None, 1, 2, 5, 5],
        y=[3, 4, 8, 9, 0.1, 0.1, 1, 2],
    )
    expected = [
        ("a", 3, 2.5, 0.0, 25 / 28),
        ("b", 2, 0.0, 0.1, 1.0),
        ("c", 2, None, None, None),
    ]
    assert_same_rows(fit_trend_lines(df, "x", "y", ["group"]).collect(), expected)


def test_profile_handles_mixed_column_types(spark):
    df = table(
        spark,
        x=[1, 2, 3, 10],
        once=[None, None, None, 7.0],
        name=["a", " ", None, "None"],
        flag=[True] * 4,
    )
    assert_same_rows(
        profile_columns(df).drop("num_rows", "num_columns").collect(),
        [
            (
                "x",
                "number",
                4,
                0,
                0.0,
                4.0,
                math.sqrt(50 / 3),
                1.0,
                1.75,
                2.5,
                4.75,
                10.0,
            ),
            ("once", "number", 1, 3, 75.0, 7.0, None, *[7.0] * 5),
            ("name", "text", 3, 1, 25.0, *[None] * 7),
            ("flag", "boolean", 4, 0, 0.0, *[None] * 7),
        ],
    )


def test_value_counts_assigns_same_rank_to_ties(spark):
    counts_df = value_counts(
        table(spark, c=["a", "a", "a", None, None, "", "", "A"])
    ).drop("column_name")
    assert_same_rows(
        counts_df.collect(), [("a", 3, 1), (None, 2, 2), ("", 2, 2), ("A", 1, 4)]
    )


def test_histograms_include_max_in_last_bin_and_keep_empty_bins(spark):
    df = table(spark, x=[0, 5, 10, None], flat=[3, 3, 3, 3], none=[math.nan] * 4)
    expected = [
        ("x", 0, 0.0, 5.0, 1),
        ("x", 1, 5.0, 10.0, 2),
        ("flat", 0, 2.5, 3.0, 0),
        ("flat", 1, 3.0, 3.5, 4),
    ]
    assert_same_rows(charts.compute_histograms(df, df.columns, 2).collect(), expected)


def test_pair_density_and_category_distribution(spark):
    df = table(spark, y=[0, 1, 9, 10], x=[0, 10, 10, None], kind=["a", "a", "a", "b"])
    assert_same_rows(
        charts.compute_pair_density(df, "y", ["x"], 2).collect(),
        [("x", 0, 0, 1), ("x", 1, 0, 1), ("x", 1, 1, 1)],
    )
    distribution_df = charts.compute_category_distribution(df, "kind", "y", 2)
    assert_same_rows(
        distribution_df.collect(),
        [("a", 0, 2, 2 / 3), ("a", 1, 1, 1 / 3), ("b", 1, 1, 1.0)],
    )


def test_boundary_points_are_assigned_to_northeast_grid_cell(spark):
    df = table(spark, lat=[10, 9, None], lon=[-10, -11, 0])
    assert_same_rows(
        charts.group_by_grid_cell(df, "lat", "lon", 10).count().collect(),
        [(1, -1, 1), (0, -2, 1)],
    )
