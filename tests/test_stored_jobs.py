"""Test output reuse, rebuilds and failure handling in jobs that persist their results."""

import pyarrow.parquet as pq
import pytest

from parcelworks.cli import main
from parcelworks.jobs import JOBS
from parcelworks.plans.acquisition import (
    acquire_properties,
    cached_extract,
    read_acquired,
)
from parcelworks.plans.error_study import run_logerror_study
from parcelworks.plans.preparation import (
    SparseColumnError,
    prepare_properties_keyed,
    wrangle_properties,
)
from parcelworks.plans.sales import merge_sales_loads
from parcelworks.plans.tables import ROLL, read_sales
from parcelworks.plans.valuation import score_property_roll
from parcelworks.sources.ranged import RangedTable
from parcelworks.sources.stored import StoredTable
from tests.made_up import append_sales_file, make_home, make_sale, write_sources
from tests.support import (
    assert_same_rows,
    assert_same_table,
    defined,
    get_physical_plan,
    values,
)


def simulate_interrupted_write(table_dir):
    """Simulate a partial write by deleting a _SUCCESS marker and one part file."""
    next(table_dir.rglob("_SUCCESS")).unlink()
    next(table_dir.rglob("part-*")).unlink()


@pytest.mark.parametrize(
    "job", [cached_extract, acquire_properties, wrangle_properties]
)
def test_cached_extract_is_reused_when_sources_are_missing(
    spark, awkward_dir, tmp_path, job
):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(
        job(spark, str(tmp_path / "no sources"), str(tmp_path)), first_result
    )


def test_new_session_locates_cached_extract_from_config(spark, awkward_dir):
    first_files, second_files = (
        cached_extract(session, awkward_dir).inputFiles()
        for session in (spark, spark.newSession())
    )
    assert first_files and sorted(first_files) == sorted(second_files)


def test_partially_written_extract_is_rebuilt(spark, awkward_dir, tmp_path):
    first_result = cached_extract(spark, awkward_dir, str(tmp_path)).toArrow()
    assert next(tmp_path.rglob("part-*.csv")).read_text().startswith("parcelid,id,")
    simulate_interrupted_write(tmp_path)
    assert_same_table(cached_extract(spark, awkward_dir, str(tmp_path)), first_result)


def test_extract_cache_is_keyed_by_source_files_and_year(spark, tmp_path):
    source = write_sources(
        tmp_path, [make_home(1)], [make_sale(1, 1), make_sale(2, 1, date="2016-12-31")]
    )
    assert values(acquire_properties(spark, source), "transaction_id") == [1]
    assert values(acquire_properties(spark, source, year=2016), "transaction_id") == [2]
    append_sales_file(source, [make_sale(3, 1)])
    assert values(acquire_properties(spark, source), "transaction_id") == [3]


def test_source_scan_uses_predicate_pushdown_and_column_pruning(spark, conf, small_dir):
    conf("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(
        read_acquired(spark, small_dir).select("parcelid", "logerror")
    )
    assert (
        "StringStartsWith(transactiondate,2017)" in plan
        and "IsNotNull(latitude)" in plan
    )
    assert "ReadSchema: struct<parcelid:bigint,latitude:double>" in plan


def test_wrangle_properties_imputes_room_counts_and_derives_features(spark, tmp_path):
    cases = [(0, 3, 2.5, 1987), (0, 3, 3.5, 1988), (8, 3, 2, 2000), (0, 0, 0.5, 2000)]
    columns = ("roomcnt", "bedroomcnt", "bathroomcnt", "yearbuilt")
    parcels = [
        make_home(parcel_id, **dict(zip(columns, case)))
        for parcel_id, case in enumerate(cases)
    ]
    source = write_sources(
        tmp_path, parcels, [make_sale(i, i, date="2017-03-09") for i in range(4)]
    )
    homes_df = wrangle_properties(spark, source)
    assert_same_rows(
        homes_df.select("roomcnt", "age", "old_home").collect(),
        [(5.0, 30.0, True), (7.0, 29.0, False), (8.0, 17.0, False)],
    )
    assert homes_df.select(
        "rtb_tract", "trx_month", "trx_date"
    ).distinct().collect() == [(1066.46, 3, "03-09")]


@pytest.mark.parametrize("job", [wrangle_properties, prepare_properties_keyed])
def test_sparse_column_error_lists_pruned_required_columns(spark, tmp_path, job):
    parcels = [make_home(i, garagecarcnt=None, yearbuilt=None) for i in range(5)]
    source = write_sources(tmp_path, parcels, [make_sale(i, i) for i in range(5)])
    with pytest.raises(SparseColumnError, match="yearbuilt, garagecarcnt"):
        job(spark, source)


def test_logerror_study_resumes_after_interrupted_writes(spark, awkward_dir, tmp_path):
    table_sizes = run_logerror_study(spark, awkward_dir, str(tmp_path)).collect()
    simulate_interrupted_write(tmp_path / "split_analysis_sets")
    simulate_interrupted_write(tmp_path / "zip_logerror_t_tests")
    assert (
        run_logerror_study(spark, str(tmp_path / "no sources"), str(tmp_path)).collect()
        == table_sizes
    )

    assert len(table_sizes) == 9
    for name, num_rows, num_columns in table_sizes:
        stored_df, expected = StoredTable(spark, tmp_path / name).read(), defined(
            name, awkward_dir
        )
        assert expected.shape == (num_rows, num_columns)
        compared_columns = [
            column for column in stored_df.columns if column != "position"
        ]
        assert_same_table(
            stored_df.select(compared_columns), expected.select(compared_columns)
        )


def test_value_study_and_its_jobs_run_from_cached_extract_only(
    spark, awkward_dir, tmp_path
):
    extract_dir, output_dir, missing_dir = (
        str(tmp_path / name) for name in ("extract", "out", "no sources")
    )
    cached_extract(spark, awkward_dir, extract_dir)
    scores = JOBS["run_value_study"](
        spark, missing_dir, extract_dir, output_dir
    ).collect()
    simulate_interrupted_write(tmp_path / "out" / "evaluate_holdout")
    assert_same_rows(
        JOBS["run_value_study"](spark, missing_dir, extract_dir, output_dir).collect(),
        scores,
    )

    def read_output(name):
        return StoredTable(spark, f"{output_dir}/{name}").read()

    for (
        name
    ) in "value_trend_report value_location_report value_distribution build_model_table mean_baseline".split():
        assert_same_table(read_output(name), defined(name, awkward_dir))
    assert_same_table(
        read_output("evaluate_final_models"),
        JOBS["evaluate_final_models"](spark, awkward_dir).toArrow(),
    )
    assert_same_table(
        read_output("model_search"),
        JOBS["model_search"](spark, missing_dir, extract_dir=extract_dir).toArrow(),
    )
    t_tests_df = JOBS["zip_logerror_t_tests"](
        spark, missing_dir, extract_dir=extract_dir
    )
    assert_same_table(t_tests_df, defined("zip_logerror_t_tests", awkward_dir))

    split_sizes = (
        defined("split_analysis_sets", awkward_dir).to_pandas()["split"].value_counts()
    )
    lasso = read_output("evaluate_final_models").where("model = 'lasso'").first()
    assert len({row[:3] for row in scores}) == len(scores) == 18 and all(
        row.n == split_sizes[row.split] for row in scores
    )
    assert (
        "final",
        "lasso",
        "validate",
        split_sizes["validate"],
        lasso.rmse_v,
        lasso.r2_v,
    ) in scores
    assert (
        read_output("model_search_glm").count() == 166
        and read_output("predicted_vs_actual").count() == 2 * split_sizes["test"]
    )


def test_cli_forwards_year_and_extract_dir(spark, tmp_path):
    sales = [
        make_sale(1, 1),
        make_sale(2, 2, date="2016-12-31"),
        make_sale(3, 3, date="2016-01-01"),
    ]
    source = write_sources(
        tmp_path / "in", [make_home(1), make_home(2), make_home(3)], sales
    )
    target = str(tmp_path / "homes")
    main(
        [
            "trim_outliers_iqr",
            source,
            "--year",
            "2016",
            "--extract-dir",
            str(tmp_path),
            "--save",
            target,
        ]
    )
    assert_same_rows(
        spark.read.parquet(target).select("parcelid", "age").collect(),
        [(2, 36.0), (3, 36.0)],
    )
    assert (tmp_path / "2016.parquet").is_dir()


def test_stored_model_is_reused_without_refitting(spark, awkward_dir, tmp_path):
    first_result = score_property_roll(
        spark, awkward_dir, str(tmp_path / "out")
    ).toArrow()
    parcels = pq.read_table(f"{awkward_dir}/{ROLL}.parquet").to_pylist()
    source_without_sales = write_sources(tmp_path / "source", parcels, [])
    assert_same_table(
        score_property_roll(spark, source_without_sales, str(tmp_path / "out")),
        first_result,
    )


def test_incremental_loads_upsert_latest_sale_per_parcel(spark, awkward_dir, tmp_path):
    sales_df = read_sales(spark, awkward_dir)
    late_df, early_df, overlapping_df = (
        sales_df.where(predicate)
        for predicate in ("id >= 700", "id < 300", "id BETWEEN 200 AND 800")
    )
    merge_sales_loads(
        RangedTable(spark, tmp_path, "parcelid", file_rows=64), [late_df, early_df]
    )
    merged_df = merge_sales_loads(
        RangedTable(spark, tmp_path, "parcelid", file_rows=64),
        [overlapping_df, early_df],
    )
    assert_same_table(merged_df, defined("latest_sales_of_year", awkward_dir))


def test_cli_forwards_options_and_saves_result(spark, small_dir, tmp_path):
    target = str(tmp_path / "terms")
    main(
        [
            "polynomial_features",
            small_dir,
            "--columns",
            "roomcnt",
            "--degree",
            "3",
            "--save",
            target,
        ]
    )
    saved_df = spark.read.parquet(target)
    assert saved_df.selectExpr("max(size(terms))").first() == (4,)


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "wrangle_properties" in capsys.readouterr().out
