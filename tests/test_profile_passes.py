"""Test that profiling the sold parcels computes each statistic only once."""

import pytest

from parcelworks.operators import missing
from parcelworks.plans.roll_profile import profile_acquired_properties
from tests.support import assert_same_table, defined, fetched_plans, table


@pytest.mark.parametrize("source", ["awkward_dir", "empty_dir"])
def test_row_and_string_counts_need_no_extra_pass(spark, request, source):
    source_dir = request.getfixturevalue(source)
    with fetched_plans(spark) as plans:
        profile_df = profile_acquired_properties(spark, source_dir)
    assert_same_table(profile_df, defined("profile_acquired_properties", source_dir))
    assert not any("count(" in plan for plan in plans)


def test_computes_only_reported_moments_and_only_in_first_pass(spark, awkward_dir):
    with fetched_plans(spark, "toArrow") as plans:
        profile_acquired_properties(spark, awkward_dir)
    first_plan, *later_plans = plans
    assert later_plans and not any("var_pop" in plan for plan in later_plans)
    assert (
        "var_pop" in first_plan
        and "skewness" not in first_plan
        and "kurtosis" not in first_plan
    )


def test_write_time_counts_match_scan_for_nulls_blanks_and_duplicates(spark):
    df = table(
        spark,
        id=[1, 1, None, 2],
        text=["", "", None, "None"],
        x=[1.0, 1.0, None, float("nan")],
    )
    materialized_df, counts = missing.materialize_with_counts(df, df.columns)
    assert (
        counts
        == missing.count_filled(materialized_df)
        == missing.NonNullCounts(4, {"id": 3, "text": 3, "x": 2})
    )
