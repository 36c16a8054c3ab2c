"""Streaming jobs over incoming sales files, whose records may be late, duplicated or out of order.

Each job stores its checkpoint and table in ``output_dir`` and resumes from that checkpoint when
restarted. By default it processes all available files and returns the table. With a trigger
interval such as ``every="5 minutes"`` it runs until it is stopped.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from parcelworks.functions.scalars import is_in_year
from parcelworks.functions.sqltext import double_literal
from parcelworks.operators.joins import join_many_to_one, semi_join, prefilter_by_keys
from parcelworks.operators.latest import get_latest_per_key
from parcelworks.operators.outliers import IqrFence, fit_fences
from parcelworks.operators.t_tests import (
    compute_group_moments,
    merge_moments,
    t_tests_from_moments,
)
from parcelworks.plans.acquisition import (
    SALE_RECENCY_COLUMNS,
    add_lookup_descriptions,
    filter_sales_by_year,
)
from parcelworks.plans.rules import STUDY_YEAR, has_valid_zip, is_located
from parcelworks.plans.tables import (
    LOG_ERROR,
    PARCEL,
    SALE_DATE,
    SALE_ID,
    SALES,
    SALES_SCHEMA,
    ZIP,
    read_lookups,
    read_roll,
    read_sales,
)
from parcelworks.plans.valuation import stored_scorer, predict_parcel_values
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.parquet import stream_table
from parcelworks.sources.scratch import cached, get_path_or_scratch, materialize
from parcelworks.sources.stored import StoredTable
from parcelworks.streaming.batches import StreamedTable

FILES_PER_BATCH = 10_000


def stream_extract_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Append the year's deduplicated sales to the extract, enriched with parcel fields and descriptions."""
    roll_df = read_roll(spark, source_dir)
    lookups = read_lookups(spark, source_dir)

    def enrich_sales(sales: DataFrame) -> DataFrame:
        return add_lookup_descriptions(_join_parcels(sales, roll_df), lookups)

    sales = filter_sales_by_year(read_sales_stream(spark, source_dir), year)
    folder = get_path_or_scratch(spark, output_dir)
    return StreamedTable(sales, folder, every, once_per=SALE_ID).append(enrich_sales)


def stream_acquire_properties(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Upsert the year's latest sale for each parcel with coordinates. The output table is the only state."""
    locations_df = (
        read_roll(spark, source_dir)
        .filter(is_located())
        .select(PARCEL, "latitude", "longitude")
    )

    def get_latest_sales(sales: DataFrame) -> DataFrame:
        latest_df = materialize(get_latest_per_key(sales, PARCEL, SALE_RECENCY_COLUMNS))
        return prefilter_by_keys(locations_df, latest_df, PARCEL).join(
            latest_df, PARCEL
        )

    sales = filter_sales_by_year(read_sales_stream(spark, source_dir), year)
    table = StreamedTable(sales, get_path_or_scratch(spark, output_dir), every)
    return table.keep_latest(get_latest_sales, PARCEL, SALE_RECENCY_COLUMNS)


def stream_zip_t_tests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each zip code's t-test against the overall mean log error.

    The table stores each zip code's moments with its test result, so earlier sales are never reread.
    """
    parcel_zips_df = (
        read_roll(spark, source_dir).filter(has_valid_zip()).select(PARCEL, ZIP)
    )

    def update_t_tests(state_df: DataFrame | None, sales: DataFrame) -> DataFrame:
        moments_df = compute_group_moments(
            _join_parcels(sales, parcel_zips_df), ZIP, LOG_ERROR
        )
        if state_df is not None:
            moments_df = merge_moments(
                state_df.select(moments_df.columns), moments_df, ZIP
            )
        return t_tests_from_moments(materialize(moments_df), ZIP)

    log_errors_df = (
        read_sales_stream(spark, source_dir)
        .drop(SALE_DATE)
        .filter(isnotnull(LOG_ERROR))
    )
    folder = get_path_or_scratch(spark, output_dir)
    return (
        StreamedTable(log_errors_df, folder, every, once_per="id")
        .fold(update_t_tests)
        .selectExpr(
            ZIP,
            "n AS zip_count",
            "mean AS le_mean",
            "overall_mean",
            "t_test_t",
            "t_test_p",
        )
    )


def stream_outlier_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Emit an alert for each sale in ``year`` whose log error is outside the previous year's IQR fences.

    The fences are saved when the stream first starts and reused on later runs.
    """
    folder = get_path_or_scratch(spark, output_dir)
    fence = _get_or_create_fence(spark, source_dir, f"{folder}/fence", year - 1)
    is_low = fence.is_low(LOG_ERROR)

    def build_alerts(outliers_df: DataFrame) -> DataFrame:
        return outliers_df.selectExpr(
            "*",
            f"IF({is_low}, 'low', 'high') AS side",
            f"IF({is_low}, {double_literal(fence.lower)}, {double_literal(fence.upper)}) AS fence",
        )

    sales = read_sales_stream(spark, source_dir)
    outliers_df = sales.filter(is_in_year(sales, SALE_DATE, year)).filter(
        fence.is_outlier(LOG_ERROR)
    )
    return StreamedTable(outliers_df, folder, every, once_per="id").append(build_alerts)


def stream_score_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    preset: str = "small",
) -> DataFrame:
    """Predict the parcel value for each sale, using a model saved when the stream first starts."""
    folder = get_path_or_scratch(spark, output_dir)
    scorer = stored_scorer(spark, source_dir, f"{folder}/models", preset)
    roll_df = read_roll(spark, source_dir)

    def score_batch(sales: DataFrame) -> DataFrame:
        scored_df = predict_parcel_values(
            semi_join(prefilter_by_keys(roll_df, sales, PARCEL), sales, PARCEL), scorer
        )
        return join_many_to_one(sales, scored_df, PARCEL, "left").select(
            SALE_ID, PARCEL, "predicted"
        )

    sales = read_sales_stream(spark, source_dir).selectExpr(f"id AS {SALE_ID}", PARCEL)
    return StreamedTable(sales, folder, every, once_per=SALE_ID).append(score_batch)


def read_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the sales table's files as a stream, using its declared schema."""
    return stream_table(spark, source_dir, SALES, SALES_SCHEMA, FILES_PER_BATCH)


def _join_parcels(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Join a batch of sales to the roll, prefiltered by the batch's parcel IDs to limit the scan."""
    return join_many_to_one(sales, prefilter_by_keys(parcels, sales, PARCEL), PARCEL)


def _get_or_create_fence(
    spark: SparkSession, source_dir: str, path: str, year: int
) -> IqrFence:
    """Load the saved IQR fence, or fit and save one on the log errors of the year's deduplicated sales."""

    def fit_fence() -> DataFrame:
        sales = read_sales(spark, source_dir)
        log_errors_df = (
            sales.filter(is_in_year(sales, SALE_DATE, year))
            .select("id", LOG_ERROR)
            .distinct()
        )
        with cached(log_errors_df):
            fence = fit_fences(log_errors_df, [LOG_ERROR])[LOG_ERROR]
        schema = "count bigint, q1 double, q3 double, lower double, upper double"
        return create_local_df(spark, [astuple(fence)], schema)

    return IqrFence(*StoredTable(spark, path).read_or_build(fit_fence).first())
