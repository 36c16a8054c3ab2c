"""Test that streaming jobs match batch results regardless of arrival order, failures or restarts."""

import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from parcelworks.sources import ranged
from parcelworks.sources.ranged import RangedTable
from parcelworks.sources.stored import StoredTable
from parcelworks.streaming import sales as streams
from parcelworks.streaming.batches import CheckpointMismatchError
from tests.made_up import (
    make_edge_case_tables,
    append_sales_file,
    make_home,
    make_sale,
    write_sources,
)
from tests.support import assert_same_rows, assert_same_table, defined, values

STREAMS = [
    streams.stream_extract_sales,
    streams.stream_acquire_properties,
    streams.stream_zip_t_tests,
]


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_late_and_duplicate_data_across_restarts(spark, tmp_path, job):
    parcels, sales = make_edge_case_tables()
    source = write_sources(tmp_path / "source", parcels, sales[600:])
    output = str(tmp_path / "out")
    append_sales_file(source, sales[300:700])
    assert_same_table(job(spark, source, output), defined(job.__name__, source))

    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        append_sales_file(source, sales[:400] + sales[-50:]),
        (one_year_ago, one_year_ago),
    )
    assert_same_table(job(spark, source, output), defined(job.__name__, source))
    assert_same_table(job(spark, source, output), defined(job.__name__, source))


@pytest.mark.parametrize("job", STREAMS)
@pytest.mark.parametrize(
    "stored_first", [False, True], ids=["before the write", "after the write"]
)
def test_failed_batch_is_written_exactly_once_after_restart(
    spark, tmp_path, monkeypatch, job, stored_first
):
    parcels, sales = make_edge_case_tables()
    source = write_sources(tmp_path / "source", parcels, sales[:500])
    output = str(tmp_path / "out")
    append_sales_file(source, sales[400:])
    original_write = StoredTable.write

    def failing_write(table, df, number=None):
        should_fail = number == 2 and table.path.endswith("table")
        if stored_first or not should_fail:
            original_write(table, df, number)
        if should_fail:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "write", failing_write)
        job(spark, source, output)
    assert_same_table(job(spark, source, output), defined(job.__name__, source))


@pytest.mark.parametrize("job", STREAMS)
def test_missing_table_or_checkpoint_raises_mismatch_error(spark, tmp_path, job):
    source = write_sources(
        tmp_path / "source", [make_home(1), make_home(2)], [make_sale(1, 1)]
    )
    output = tmp_path / "out"
    job(spark, source, str(output))
    append_sales_file(source, [make_sale(2, 2, 0.5)])
    for path in list(output.iterdir()):
        moved_path = path.rename(tmp_path / "away")
        with pytest.raises(CheckpointMismatchError):
            job(spark, source, str(output))
        moved_path.rename(path)
    assert_same_table(job(spark, source, str(output)), defined(job.__name__, source))


def test_single_new_sale_reads_and_rewrites_only_one_ledger_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranged, "FILE_ROWS", 50)
    source = write_sources(
        tmp_path / "source", [make_home(1)], [make_sale(2 * i, 1) for i in range(400)]
    )
    streams.stream_extract_sales(spark, source, str(tmp_path / "out"))
    ledger = RangedTable(spark, tmp_path / "out" / "ledger", "transaction_id")
    initial_files = set(ledger.read().inputFiles())
    scanned_files = []
    original_read_near = RangedTable.read_near

    def spy_read_near(table, batch_df):
        overlapping_df = original_read_near(table, batch_df)
        scanned_files.extend(overlapping_df.inputFiles())
        return overlapping_df

    monkeypatch.setattr(RangedTable, "read_near", spy_read_near)
    append_sales_file(source, [make_sale(333, 1), make_sale(334, 1)])
    assert (
        streams.stream_extract_sales(spark, source, str(tmp_path / "out")).count()
        == 401
    )
    assert (
        len(initial_files) == 8
        and len(scanned_files) == 1
        and initial_files - set(ledger.read().inputFiles()) == set(scanned_files)
    )


def test_outlier_alerts_reuse_initial_iqr_fences(spark, tmp_path):
    prior_year_sales = [
        make_sale(i, 1, error, "2016-05-05")
        for i, error in enumerate([1.0, 2.0, 3.0, 10.0])
    ]
    current_year_sales = [
        make_sale(10, 1, 9.25),
        make_sale(11, 1, 9.5),
        make_sale(12, 1, None),
    ]
    source = write_sources(
        tmp_path / "source",
        [make_home(1)],
        prior_year_sales + prior_year_sales[3:] * 5 + current_year_sales,
    )
    assert values(
        streams.stream_outlier_alerts(spark, source, str(tmp_path / "out")), "id"
    ) == [11]

    append_sales_file(
        source,
        [
            make_sale(5, 1, 500.0, "2016-06-06"),
            make_sale(11, 1, 9.5),
            make_sale(13, 1, -3.0),
        ],
    )
    alerts_df = streams.stream_outlier_alerts(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        alerts_df.select("id", "side", "fence").collect(),
        [(11, "high", 9.25), (13, "low", -2.75)],
    )


def test_scoring_reuses_initial_model(spark, tmp_path):
    parcels, sales = make_edge_case_tables()
    source = write_sources(tmp_path / "source", parcels, sales[:500])
    output = str(tmp_path / "out")
    initial_predictions = {
        row.parcelid: row.predicted
        for row in streams.stream_score_sales(spark, source, output).collect()
    }
    append_sales_file(source, sales)
    scored_rows = streams.stream_score_sales(spark, source, output).collect()
    assert sorted(row.transaction_id for row in scored_rows) == sorted(
        {row["id"] for row in sales}
    )
    assert all(
        row.predicted == initial_predictions[row.parcelid]
        for row in scored_rows
        if row.parcelid in initial_predictions
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    source = write_sources(tmp_path / "source", [make_home(1)], [])
    output = str(tmp_path / "out")
    next((tmp_path / "source").glob("*/*.parquet")).unlink()
    assert streams.stream_extract_sales(spark, source, output).count() == 0
    append_sales_file(source, [make_sale(1, 1)])
    assert streams.stream_extract_sales(spark, source, output).count() == 1


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    source = write_sources(tmp_path / "source", [make_home(1)], [make_sale(1, 1)])
    job_args = (spark, source, str(tmp_path / "out"), "200 milliseconds")
    stream_thread = threading.Thread(
        target=streams.stream_acquire_properties, args=job_args
    )
    table = RangedTable(spark, tmp_path / "out" / "table", "parcelid")
    stream_thread.start()
    try:
        deadline = time.monotonic() + 120
        while table.last_number() is None and time.monotonic() < deadline:
            time.sleep(0.1)
        append_sales_file(source, [make_sale(2, 1, date="2017-07-07")])
        spark.streams.active[0].processAllAvailable()
        assert values(table.read(), "transaction_id", "parcelid") == [2]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
