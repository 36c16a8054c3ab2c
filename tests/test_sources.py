"""Test CSV and JDBC sources, stored tables and scratch storage."""

import itertools
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from parcelworks.plans.acquisition import extract_from_database
from parcelworks.plans.error_study import zip_logerror_t_tests
from parcelworks.plans.preparation import wrangle_properties
from parcelworks.plans.roll_profile import profile_csv_export
from parcelworks.plans.tables import SALES, SOURCE_TABLES
from parcelworks.sources.csv import read_csv, write_csv
from parcelworks.sources.database import Database
from parcelworks.sources.folders import OwnedFolder
from parcelworks.sources.parquet import compute_fingerprint, read_table
from parcelworks.sources.scratch import cached, materialize, scratch_scope, get_work_dir
from parcelworks.sources.stored import StoredTable
from tests.made_up import (
    EDGE_CASE_STRINGS,
    append_sales_file,
    make_home,
    make_sale,
    write_sources,
)
from tests.support import (
    assert_same_table,
    defined,
    fetched_plans,
    get_physical_plan,
    table,
    values,
)


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    special_chars = 'a ,"\\\r\n\t#\x00\x1a\x85\ufeff'
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        *map("".join, itertools.product(special_chars, repeat=3)),
        *special_chars,
    ]
    df = table(spark, first=strings, id=range(len(strings)), last=strings)
    write_csv(df, tmp_path / "out")
    reloaded_df = read_csv(spark, tmp_path / "out", df.schema)
    assert (
        values(reloaded_df, "first")
        == values(reloaded_df, "last")
        == [text or None for text in strings]
    )


def test_csv_round_trip_preserves_float_precision(spark, tmp_path):
    numbers = [0.1 + 0.2, 60371066.461001, -1e-300, 6.0371066461001e13, None]
    write_csv(table(spark, id=range(5), x=numbers), tmp_path / "out")
    assert values(read_csv(spark, tmp_path / "out"), "x") == numbers


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    lines = [
        "whole,huge,late_point,exponent,code,day,word,blank,nothing,forced",
        "007,1,1,1,0100,2017-01-01,1,1,,6037",
        '-9223372036854775808,99999999999999999999,2.,1e5,010D,2017-01-02,NaN," ",,6059',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    typed_df = read_csv(spark, tmp_path / "export.csv", overrides={"forced": "string"})
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "double",
        "double",
    ] + ["string"] * 6
    assert values(typed_df, "code", "whole") == ["010D", "0100"]
    with pytest.raises(ValueError, match="misspelt"):
        read_csv(spark, tmp_path / "export.csv", overrides={"misspelt": "string"})


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(
    spark, conf, tmp_path
):
    conf("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "export.csv").write_text(
        "id,name\n" + "".join(f'{n},"a, b"\n' for n in range(5_000))
    )
    export_df = read_csv(spark, tmp_path / "export.csv", multiline=False)
    assert export_df.select(spark_partition_id()).distinct().count() > 3
    assert values(export_df, "id") == list(range(5_000))


def test_csv_profile_treats_code_columns_as_text(spark, tmp_path):
    (tmp_path / "roll.csv").write_text(
        'parcelid,fips,roomcnt,buildingclassdesc\n1,6037,2.0,\n2,,,"a\nb"\n'
    )
    assert profile_csv_export(spark, str(tmp_path)).collect() == [
        ("parcelid", "integer", 2, 2),
        ("fips", "text", 2, 1),
        ("roomcnt", "float", 2, 1),
        ("buildingclassdesc", "text", 2, 1),
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "records, expected",
    [
        ([], [("text", 0), ("text", 0), ("text", 0)]),
        ([",,", ",,"], [("text", 0), ("text", 0), ("text", 0)]),
        (
            [",1e999,NA", ",1e999,NA", '7,""," "', ",,"],
            [("integer", 1), ("float", 2), ("text", 3)],
        ),
        ([",NaN,6037", ",NULL,"], [("text", 0), ("text", 2), ("text", 1)]),
    ],
)
def test_csv_profile_handles_empty_and_duplicate_records_in_one_scan(
    spark, tmp_path, records, expected, multiline
):
    (tmp_path / "roll.csv").write_text("\n".join(["id,x,code", *records, ""]))
    with fetched_plans(spark) as plans:
        actual = profile_csv_export(
            spark, str(tmp_path), {"code": "string"}, multiline
        ).collect()
    assert actual == [
        (name, dtype, len(records), n)
        for name, (dtype, n) in zip(["id", "x", "code"], expected)
    ]
    assert sum("FileScan csv" in plan for plan in plans) == 1


@pytest.mark.parametrize("overrides", [{"x": "double"}, {"x": "double", "id": "int"}])
def test_csv_profile_counts_values_after_applying_numeric_overrides(
    spark, tmp_path, overrides
):
    (tmp_path / "roll.csv").write_text("id,x\n1,NaN\n,2\n1,\n")
    actual = profile_csv_export(spark, str(tmp_path), overrides).collect()
    assert actual == [("id", "integer", 3, 2), ("x", "float", 3, 1)]


@pytest.mark.parametrize("kind", ["string", "double"])
def test_csv_profile_fails_on_malformed_record_regardless_of_overrides(
    spark, tmp_path, kind
):
    # Deliberately malformed test data: the last record is missing a field.
    (tmp_path / "roll.csv").write_text("id,x\n1,2\n3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        profile_csv_export(spark, str(tmp_path), {"x": kind}, multiline=False)


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    """Load the synthetic source tables into an embedded, in-memory Derby database."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name in SOURCE_TABLES:
        read_table(spark, awkward_dir, name).write.jdbc(url, name)
    return Database(url, connections=3)


def test_database_extract_matches_file_extract(spark, database, awkward_dir):
    assert_same_table(
        extract_from_database(spark, database), defined("joined_extract", awkward_dir)
    )


def test_database_extract_uses_year_and_environment_config(
    spark, database, monkeypatch
):
    monkeypatch.setenv("PARCELWORKS_JDBC_URL", database.url)
    dates = values(extract_from_database(spark, year=2016), "transactiondate")
    assert {date[:4] for date in dates} == {"2016"}


def test_wrangle_properties_accepts_jdbc_url(spark, database, awkward_dir):
    assert_same_table(
        wrangle_properties(spark, database.url),
        defined("wrangle_properties", awkward_dir),
    )


def test_zip_t_tests_accept_database_source(spark, database, awkward_dir):
    assert_same_table(
        zip_logerror_t_tests(spark, database),
        defined("zip_logerror_t_tests", awkward_dir),
    )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database):
    sales_df = database.read(spark, SALES, slice_by="id")
    assert sales_df.select(spark_partition_id()).distinct().count() == 3
    assert "*StringStartsWith" in get_physical_plan(
        sales_df.filter("transactiondate LIKE '2017%'")
    )


def test_database_repr_hides_credentials(monkeypatch):
    # The URL and password are dummy values.
    monkeypatch.setenv("PARCELWORKS_JDBC_URL", "jdbc:mysql://db.example/roll")
    monkeypatch.setenv("PARCELWORKS_JDBC_PASSWORD", "made-up-password")
    database = Database.from_environment()
    assert database.options == {"password": "made-up-password"}
    assert "made-up" not in repr(database) and "example" not in repr(database)


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        stored_table.replace(
            spark.range(0, 9, 1, 3).selectExpr("10 DIV (8 - id) AS id")
        )
    assert values(stored_table.read(), "id") == [0, 1, 2]
    stored_table.replace(spark.range(1))
    assert values(StoredTable(spark, tmp_path).read(), "id") == [0]


def test_stored_table_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(1))
    reopened_table = StoredTable(spark, tmp_path)
    for num_rows in (2, 3, 4, 5):
        reopened_table.replace(spark.range(num_rows))
    assert [reopened_table.exists(version) for version in range(5)] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_read_all_unions_appended_writes(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        stored_table.read_all()
    stored_table.write(spark.range(2))
    stored_table.write(spark.range(2, 4))
    assert values(stored_table.read_all(), "id") == [0, 1, 2, 3]


def test_fingerprint_changes_when_source_files_change(spark, tmp_path):
    source = write_sources(tmp_path, [make_home(1)], [make_sale(1, 1)])
    initial_fingerprint = compute_fingerprint(spark, source, SOURCE_TABLES)
    assert compute_fingerprint(spark, source, SOURCE_TABLES) == initial_fingerprint
    append_sales_file(source, [make_sale(2, 1)])
    assert compute_fingerprint(spark, source, SOURCE_TABLES) != initial_fingerprint


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, tmp_path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(9))
    with scratch_scope():
        inner_file = Path(materialize(outer_df).inputFiles()[0].removeprefix("file:"))
        assert inner_file.exists() and inner_file.is_relative_to(
            get_work_dir(spark).removeprefix("file:")
        )
    assert not inner_file.exists() and outer_df.count() == 9


@pytest.mark.parametrize("master", ["yarn", "local[*]"])
def test_work_dir_is_resolved_from_config_only(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_work_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///w/"}
            )
        )
        == "hdfs:///w/parcelworks"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_work_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    with cached(spark.range(5)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory
