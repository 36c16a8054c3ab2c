"""Test that the log-error study collects table sizes and chart bounds during writes, without extra scans."""

from unittest.mock import Mock

import pytest

from parcelworks.operators import charts, summaries
from parcelworks.plans.error_study import run_logerror_study
from parcelworks.sources.stored import StoredTable, keep_measured
from tests.made_up import make_home, make_sale, write_sources
from tests.support import assert_same_table, defined, table

CHARTS = ("logerror_pair_density", "logerror_by_air_conditioning")


@pytest.fixture
def fitting_passes(monkeypatch):
    """Spy on stack_series to count the passes that compute column statistics."""
    spy = Mock(wraps=summaries.stack_series)
    monkeypatch.setattr(summaries, "stack_series", spy)
    return spy


@pytest.fixture
def all_trimmed_dir(tmp_path_factory):
    """Write identical homes, each with a duplicated sale; quantile trimming removes them all."""
    parcels = [make_home(i) for i in range(3)]
    sales = [make_sale(i, i) for i in range(3)]
    return write_sources(tmp_path_factory.mktemp("equal"), parcels, sales * 2)


@pytest.mark.parametrize("source", ["awkward_dir", "empty_dir", "all_trimmed_dir"])
def test_logerror_study_does_not_rescan_tables_for_sizes_or_bins(
    spark, request, monkeypatch, tmp_path, fitting_passes, source
):
    source_dir = request.getfixturevalue(source)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "count",
            Mock(side_effect=AssertionError("A table was counted")),
        )
        table_sizes = run_logerror_study(spark, source_dir, str(tmp_path)).collect()
    assert fitting_passes.call_count == 1

    assert len(table_sizes) == 9
    for name, num_rows, num_columns in table_sizes:
        stored_df = StoredTable(spark, tmp_path / name).read()
        assert (stored_df.count(), len(stored_df.columns)) == (num_rows, num_columns)
        if name in CHARTS:
            assert_same_table(stored_df, defined(name, source_dir))


def test_charts_rebuilt_from_stored_split_use_same_bins(spark, awkward_dir, tmp_path):
    table_sizes = run_logerror_study(spark, awkward_dir, str(tmp_path)).collect()
    for name in CHARTS:
        next((tmp_path / name).rglob("_SUCCESS")).unlink()
    assert (
        run_logerror_study(spark, awkward_dir, str(tmp_path)).collect() == table_sizes
    )
    for name in CHARTS:
        assert_same_table(
            StoredTable(spark, tmp_path / name).read(), defined(name, awkward_dir)
        )


def test_row_count_includes_nulls_and_duplicates_and_is_preserved_on_reuse(
    spark, tmp_path
):
    build = Mock(return_value=table(spark, id=[1, 1, None, 7]))
    initial, reused = (
        keep_measured(spark, str(tmp_path), "ids", build, totals={"top": "max(id)"})
        for _ in range(2)
    )
    assert (initial.rows, initial.totals, reused.rows, reused.totals) == (
        4,
        {"top": 7},
        4,
        {},
    )
    assert build.call_count == 1


def test_fit_bins_scans_only_columns_without_precomputed_bounds(spark, fitting_passes):
    df = table(
        spark, x=[1.0, None, 3.0], y=[5.0, 5.0, None], nothing=[float("nan")] * 3
    )
    bounds = {"x": (1.0, 3.0), "nothing": (None, None), "other": (0.0, 1.0)}
    bins = charts.fit_bins(df, df.columns, ends=bounds)
    fitting_passes.assert_called_once_with(df, ["y"])
    assert bins == charts.fit_bins(df, df.columns)
