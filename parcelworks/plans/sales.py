"""Sorting, ranking, statistical tests and summaries for the raw sales data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, isnotnull

from parcelworks.functions.scalars import month_number
from parcelworks.functions.tails import ALTERNATIVES
from parcelworks.models.metrics import score_predictions
from parcelworks.operators.latest import get_latest_per_key, upsert_latest
from parcelworks.operators.ordering import with_row_number, sort_key
from parcelworks.operators.outliers import (
    fit_tail_cutoffs,
    build_tail_cutoff_report,
    trim_tails,
)
from parcelworks.operators.rank_tests import (
    COMPARISONS,
    kruskal_wallis,
    mann_whitney,
    spearman,
)
from parcelworks.operators.ranks import with_average_rank
from parcelworks.operators.summaries import with_overall_mean
from parcelworks.plans import rules
from parcelworks.plans.acquisition import (
    SALE_RECENCY_COLUMNS,
    log_errors_with_parcels,
    filter_sales_by_year,
    sales_with_parcels,
)
from parcelworks.plans.rules import STUDY_YEAR
from parcelworks.plans.tables import (
    AREA,
    LOG_ERROR,
    PARCEL,
    SALE_DATE,
    VALUE,
    ZIP,
    read_roll,
    read_sales,
)
from parcelworks.sources.ranged import RangedTable
from parcelworks.sources.scratch import cached, materialize


def latest_sales_in_source_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest sale for each parcel across all years, numbered in source order."""
    sales = read_sales(spark, source_dir).select(PARCEL, "id", LOG_ERROR, SALE_DATE)
    return with_row_number(
        get_latest_per_key(sales, PARCEL, [SALE_DATE, "id"]), [sort_key("id")]
    )


def sort_sales_by_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number all sales by absolute log error, ascending with nulls last."""
    sales = read_sales(spark, source_dir).withColumn("abs_logerror", F.abs(LOG_ERROR))
    numbered_df = with_row_number(sales, [sort_key("abs_logerror"), sort_key("id")])
    return numbered_df.select("position", *sales.columns)


def average_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sales by log error, assigning ties their average rank."""
    return with_average_rank(
        read_sales(spark, source_dir).select("id", LOG_ERROR), LOG_ERROR
    )


def spearman_test(
    spark: SparkSession,
    source_dir: str,
    variables: Sequence[str] = (VALUE, "yearbuilt", AREA, "lotsizesquarefeet"),
) -> DataFrame:
    """Run one- and two-sided Spearman correlation tests between log error and parcel measures."""
    sales = log_errors_with_parcels(spark, source_dir, variables)
    return spearman(sales, LOG_ERROR, variables, ALTERNATIVES)


def mann_whitney_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on log error, comparing old homes and homes with a garage to other sales."""
    sales = log_errors_with_parcels(spark, source_dir, ["yearbuilt", "garagecarcnt"])
    flagged_df = sales.withColumns(rules.home_features())
    return mann_whitney(
        flagged_df, LOG_ERROR, rules.HOME_FLAGS, COMPARISONS, ALTERNATIVES
    )


def kruskal_test(
    spark: SparkSession,
    source_dir: str,
    groupings: Sequence[str] = (
        "fips",
        "heatingorsystemtypeid",
        ZIP,
        "propertyzoningdesc",
    ),
) -> DataFrame:
    """Run Kruskal-Wallis tests on log error by county, heating type, zip code and zoning."""
    return kruskal_wallis(
        log_errors_with_parcels(spark, source_dir, groupings), LOG_ERROR, groupings
    )


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the price estimates per county, using assessed value as a proxy for price."""
    sales = log_errors_with_parcels(spark, source_dir, ["fips", VALUE])
    estimates = sales.withColumn("estimate", col(VALUE) * exp(LOG_ERROR))
    return score_predictions(estimates, VALUE, "estimate", by=["fips"])


def zip_month_error_summary(
    spark: SparkSession, source_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Aggregate log error by zip code and month for sales in ``year``, and add the overall mean."""
    sales = (
        read_sales(spark, source_dir)
        .filter(col(SALE_DATE).startswith(f"{year}-") & isnotnull(LOG_ERROR))
        .select("id", PARCEL, LOG_ERROR, month_number(SALE_DATE).alias("trx_month"))
        .filter("trx_month BETWEEN 1 AND 12")
        .distinct()
    )
    # Pre-aggregate to limit skew: each parcel contributes at most 12 rows to the join.
    monthly_totals = sales.groupBy(PARCEL, "trx_month").agg(
        count("*").alias("sales"),
        F.sum(LOG_ERROR).alias("errors"),
        F.sum(F.abs(LOG_ERROR)).alias("sizes"),
    )
    parcel_zips = (
        read_roll(spark, source_dir).filter(rules.has_valid_zip()).select(PARCEL, ZIP)
    )
    summary = (
        monthly_totals.join(parcel_zips, PARCEL)
        .groupBy(ZIP, "trx_month")
        .agg(
            expr("sum(sales) AS num_sales"),
            expr("sum(errors) / sum(sales) AS mean_logerror"),
            expr("sum(sizes) / sum(sales) AS mean_abs_logerror"),
        )
    )
    return with_overall_mean(materialize(summary), "mean_logerror", "num_sales")


def approx_trim_outliers(
    spark: SparkSession, source_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Report the cutoffs and before/after row counts for each stage of `approx_trimmed_sales`."""
    sales = sales_with_parcels(
        spark, source_dir, rules.TRIMMED_MEASURES[1:], [LOG_ERROR]
    )
    with cached(sales.select(*rules.TRIMMED_MEASURES)) as measures_df:
        return build_tail_cutoff_report(
            measures_df, fit_tail_cutoffs(measures_df, rules.TAIL_STAGES, rank_error)
        )


def approx_trimmed_sales(
    spark: SparkSession, source_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Apply the three tail-trimming stages to the sales, approximating cutoffs to within ``rank_error``."""
    sales = materialize(
        sales_with_parcels(spark, source_dir, rules.TRIMMED_MEASURES[1:])
    )
    return trim_tails(sales, rules.TAIL_STAGES, rank_error)


def merge_sales_loads(
    table: RangedTable, batches: Iterable[DataFrame], year: int = STUDY_YEAR
) -> DataFrame:
    """Upsert sales batches into ``table`` in order, keeping each parcel's latest sale in ``year``."""
    for batch in batches:
        upsert_latest(table, filter_sales_by_year(batch, year), SALE_RECENCY_COLUMNS)
    return table.read()
