"""Test the audit and summary reports on small inputs against hand-computed results."""

import pytest

from parcelworks.jobs import JOBS
from parcelworks.sources.stored import StoredTable
from tests.made_up import make_home, make_sale, write_sources
from tests.support import assert_same_rows, assert_same_table, defined


def make_property_with_tax_values(parcel_id, total_value, structure_value):
    return make_home(
        parcel_id,
        taxvaluedollarcnt=total_value,
        structuretaxvaluedollarcnt=structure_value,
    )


def test_source_quality_report_counts_failures_per_check(spark, tmp_path):
    parcels = [
        make_home(1),
        make_home(2, longitude=None, fips=6999, regionidzip=None),
        make_home(3, regionidzip=100_000.0, roomcnt=4.0, storytypeid=77),
        make_home(4, roomcnt=None, airconditioningtypeid=3),
    ]
    sales = [make_sale(1, 1)] * 3 + [
        make_sale(2, 1),
        make_sale(3, 9),
        make_sale(4, 2, date="2017-02-30"),
    ]
    sales += [make_sale(5, 3, date=None), make_sale(6, 3, date=None)]
    report = JOBS["source_quality_report"](
        spark, write_sources(tmp_path, parcels, sales)
    ).collect()
    assert len(report) == 15
    assert {name: (failed, checked) for name, checked, failed in report if failed} == {
        "repeated_sale": (2, 8),
        "unknown_parcel": (1, 8),
        "bad_date": (3, 8),
        "same_day_sale": (4, 8),
        "no_location": (1, 4),
        "bad_zip": (2, 4),
        "bad_county": (1, 4),
        "too_few_rooms": (1, 4),
        "unknown_storytype": (1, 4),
    }


def test_rejection_reason_is_first_failed_check(spark, tmp_path):
    null_fields = dict.fromkeys(
        [
            "bathroomcnt",
            "bedroomcnt",
            "roomcnt",
            "yearbuilt",
            "taxamount",
            "fips",
            "regionidzip",
        ]
    )
    parcels_by_reason = {
        "no_sale": make_home(0, latitude=None),
        "no_latitude": make_home(1, latitude=None, unitcnt=2.0),
        "not_single_unit": make_home(2, propertylandusetypeid=246, regionidzip=None),
        "sparse_row": make_home(3, **null_fields),
        "bad_zip": make_home(4, regionidzip=100_000.0, yearbuilt=None),
        "incomplete": make_home(5, fips=6999),
        "no_rooms": make_home(6, roomcnt=0.0, bedroomcnt=0.0, bathroomcnt=0.0),
        "logerror_tail": make_property_with_tax_values(7, 9e6, 9e6),
        "value_tail": make_property_with_tax_values(8, 5e6, 1e3),
        "structure_tail": make_property_with_tax_values(9, 4e5, 3e5),
    }
    parcels = [
        *parcels_by_reason.values(),
        make_property_with_tax_values(10, 3e5, 1e5),
        make_property_with_tax_values(11, 2e5, 2e5),
        make_property_with_tax_values(12, 1e5, 1e4),
    ]
    sales = [
        make_sale(
            n, n, {7: -1.0, 12: 1.0}.get(n, 0.0), "2017-06-01" if n else "2016-06-01"
        )
        for n in range(13)
    ]
    rejected_df = JOBS["rejected_parcels"](
        spark, write_sources(tmp_path, parcels, sales)
    )
    assert_same_rows(
        rejected_df.collect(), [*enumerate(parcels_by_reason), (12, "logerror_tail")]
    )


def test_compare_trim_methods_reports_statistics_per_method(spark, tmp_path):
    # The IQR fences are -1 and 7. Quantile trimming drops both log-error extremes, then the two highest-valued remaining homes.
    errors = [1.0, 2.0, 3.0, 4.0, 10.0]
    parcels = [make_property_with_tax_values(n, 1e5 + n, 1e4 + n) for n in range(5)]
    source = write_sources(
        tmp_path, parcels, [make_sale(n, n, error) for n, error in enumerate(errors)]
    )
    report_df = (
        JOBS["compare_trim_methods"](spark, source)
        .filter("column_name = 'logerror'")
        .drop("column_name")
    )
    expected = [
        ("none", 5, 100.0, 4.0, 36 / 10**1.5, 278.8 / 100 - 3, True),
        ("iqr", 4, 80.0, 2.5, 0.0, -1.36, True),
        ("quantile", 1, 20.0, 2.0, None, None, False),
    ]
    assert_same_rows(report_df.collect(), expected)


def test_error_summary_aggregates_by_zip_and_month(spark, tmp_path):
    parcels = [
        make_home(1),
        make_home(2),
        make_home(3, regionidzip=96002.0),
        make_home(4, regionidzip=None),
    ]
    sales = [
        make_sale(1, 1, 0.3),
        make_sale(1, 1, 0.3),
        make_sale(2, 2, -0.1),
        make_sale(3, 1, 0.4, "2017-07-31"),
        make_sale(4, 3, -0.2),
    ]
    sales += [
        make_sale(5, 4, 9.0),
        make_sale(6, 1, None),
        make_sale(7, 1, 9.0, "2016-06-01"),
        make_sale(8, 1, 9.0, "2017-13-01"),
    ]
    summary_df = JOBS["zip_month_error_summary"](
        spark, write_sources(tmp_path, parcels, sales)
    )
    expected = [
        (96001.0, 6, 2, 0.1, 0.2, 0.1),
        (96001.0, 7, 1, 0.4, 0.4, 0.1),
        (96002.0, 6, 1, -0.2, 0.2, 0.1),
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_pruned_table_preserves_raw_values(spark, tmp_path):
    invalid_home = make_home(
        2,
        regionidzip=123_456.0,
        fips=6999,
        garagecarcnt=None,
        roomcnt=0.0,
        heatingorsystemtypeid=7,
    )
    sparse_home = make_home(
        3, garagecarcnt=None, bathroomcnt=None, bedroomcnt=None, yearbuilt=None
    )
    parcels = [make_home(1), invalid_home, sparse_home, make_home(4, unitcnt=2.0)]
    source = write_sources(
        tmp_path / "in", parcels, [make_sale(n, n) for n in range(5)]
    )
    pruned_df = JOBS["pruned_single_unit_table"](
        spark, source, str(tmp_path / "out"), column_share=0.6, row_share=0.9
    )

    lookups = ("architecturalstyle", "buildingclass", "story", "typeconstruction")
    dropped_columns = sorted(
        [
            "garagecarcnt",
            *(name + suffix for name in lookups for suffix in ("desc", "typeid")),
        ]
    )
    selected_columns = "parcelid regionidzip fips roomcnt heatingorsystemdesc garagecarcnt dropped_columns".split()
    expected = [
        (1, 96001.0, 6037, 6.0, "Central"),
        (2, 123456.0, 6999, 0.0, 'Floor, "old"'),
    ]
    assert len(pruned_df.columns) == 33
    assert_same_rows(
        pruned_df.select(selected_columns).collect(),
        [(*row, None, dropped_columns) for row in expected],
    )
    assert StoredTable(spark, tmp_path / "out").read().columns == [
        c for c in pruned_df.columns[:-1] if c not in dropped_columns
    ]


def test_clean_homes_are_stored_without_outlier_flags(spark, awkward_dir, tmp_path):
    JOBS["quarantine_outlier_homes"](spark, awkward_dir, str(tmp_path))
    assert_same_table(
        StoredTable(spark, tmp_path / "clean").read(),
        defined("trim_outliers_iqr", awkward_dir),
    )


@pytest.mark.parametrize(
    ("remove", "columns"), [(["id"], 33), (["id", "parcelid"], 32)]
)
def test_missing_value_report_identifies_rows_when_key_is_dropped(
    spark, tmp_path, remove, columns
):
    source = write_sources(tmp_path, [make_home(1), make_home(2, fips=None)], [])
    report_df = JOBS["handle_missing_values"](spark, source, remove)
    assert_same_rows(report_df.collect(), [(1, columns, []), (2, columns, ["fips"])])
