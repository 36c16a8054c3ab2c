"""Audit reports for data cleaning: source data quality, rejected parcels, and outlier trimming."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from parcelworks.functions.scalars import is_valid_date
from parcelworks.operators.joins import join_code_descriptions
from parcelworks.operators.outliers import (
    TailQuantiles,
    fit_fences,
    fit_tail_cutoffs,
    within_cutoffs,
    within_fences,
)
from parcelworks.operators.shape import (
    compute_shapes_by_selection,
    trim_until_acceptable,
)
from parcelworks.plans import rules
from parcelworks.plans.acquisition import (
    AcquisitionOptions,
    acquire_from_sources,
    filter_sales_by_year,
)
from parcelworks.plans.preparation import read_homes, screen_homes
from parcelworks.plans.roll_profile import union_errors_and_measures
from parcelworks.plans.tables import (
    LOG_ERROR,
    PARCEL,
    SALE_DATE,
    STRUCTURE_VALUE,
    VALUE,
    Sources,
)
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import scratch_scope

_TAIL_REASONS = {
    LOG_ERROR: "logerror_tail",
    VALUE: "value_tail",
    STRUCTURE_VALUE: "structure_tail",
}


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the data quality issues in the source tables that wrangling silently drops or repairs."""
    sources = Sources.read(spark, source_dir)
    return _build_check_report(_count_sales_check_failures(sources)).union(
        _build_check_report(_count_roll_check_failures(sources))
    )


def rejected_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each parcel excluded from the trimmed analysis table, with the first check it failed."""
    return audit_parcels(Sources.read(spark, source_dir)).filter("reason IS NOT NULL")


@scratch_scope()
def compare_trim_methods(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Compare no trimming, IQR fences and quantile cutoffs by rows retained and distribution shape."""
    homes = read_homes(spark, source_dir, rules.OUTLIER_MEASURES, **origin)
    methods = {
        "none": lit(True),
        "iqr": within_fences(fit_fences(homes, rules.OUTLIER_MEASURES)),
        "quantile": within_cutoffs(fit_tail_cutoffs(homes, rules.TAIL_STAGES)),
    }
    shapes = compute_shapes_by_selection(homes, rules.TRIMMED_MEASURES, methods)

    rows = []
    for (method, name), shape in shapes.items():
        total_count = shapes["none", name].n
        percent_kept = 100 * shape.n / total_count if total_count else None
        moments = shape.mean, shape.skew, shape.excess_kurtosis
        rows.append(
            (method, name, shape.n, percent_kept, *moments, shape.is_acceptable)
        )
    schema = (
        "method string, column_name string, n bigint, percent_kept double, mean_value double,"
        " skew double, excess_kurtosis double, shape_ok boolean"
    )
    return create_local_df(spark, rows, schema)


def trim_until_shape_holds(
    spark: SparkSession, source_dir: str, step: float = 0.001, max_cuts: int = 50
) -> DataFrame:
    """Find cutoffs by repeatedly trimming a tail fraction ``step`` until skew and kurtosis are acceptable.

    Log error is trimmed at both tails, and the two value columns at the upper tail only.
    """
    values = union_errors_and_measures(spark, source_dir, [VALUE, STRUCTURE_VALUE])
    tail_quantiles = [
        TailQuantiles(LOG_ERROR, lower=step, upper=1 - step),
        TailQuantiles(VALUE, upper=1 - step),
        TailQuantiles(STRUCTURE_VALUE, upper=1 - step),
    ]
    return trim_until_acceptable(values, tail_quantiles, max_cuts)


def audit_parcels(sources: Sources) -> DataFrame:
    """Return every parcel in the roll with its rejection ``reason``, or null if it was retained.

    Uses the same checks that wrangling and trimming apply.
    """
    screening = screen_homes(
        acquire_from_sources(sources), [PARCEL, *rules.TRIMMED_MEASURES]
    )
    cutoffs = fit_tail_cutoffs(screening.passed(), rules.TAIL_STAGES)
    tail_checks = {
        _TAIL_REASONS[cutoff.levels.column]: within_cutoffs([cutoff])
        for cutoff in cutoffs
    }
    candidate_results = screening.candidates.select(
        PARCEL, _first_failed_check({**screening.checks, **tail_checks})
    )

    sold_parcels = (
        filter_sales_by_year(sources.sales)
        .select(PARCEL)
        .distinct()
        .withColumn("_sold", lit(True))
    )
    eligibility_checks = {
        "no_sale": col("_sold"),
        "no_latitude": rules.is_located(),
        "not_single_unit": rules.is_single_unit(),
    }
    eligibility_results = sources.roll.join(sold_parcels, PARCEL, "left").select(
        PARCEL, _first_failed_check(eligibility_checks)
    )
    return eligibility_results.filter("reason IS NOT NULL").union(candidate_results)


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return a column with the name of the first check that evaluates to false or null."""
    failures = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    ]
    return coalesce(*failures).alias("reason")


def _count_sales_check_failures(sources: Sources) -> DataFrame:
    """Return one row of failure counts. Sales are aggregated per parcel before the join to the roll."""
    daily_counts = sources.sales.groupBy(PARCEL, SALE_DATE).agg(
        count("*").alias("records"), count_distinct("id").alias("sales")
    )
    parcel_counts = (
        daily_counts.withColumn("is_day", is_valid_date(SALE_DATE))
        .groupBy(PARCEL)
        .agg(
            expr("sum(records) AS records"),
            expr("sum(records - sales) AS repeats"),
            expr("sum(records) FILTER (WHERE NOT is_day) AS misdated"),
            expr(
                f"sum(records) FILTER (WHERE sales > 1 AND {SALE_DATE} IS NOT NULL) AS same_day"
            ),
        )
    )
    known_parcels = sources.roll.selectExpr(PARCEL, "true AS known")
    return parcel_counts.join(known_parcels, PARCEL, "left").selectExpr(
        "sum(records) AS num_checked",
        "sum(repeats) AS repeated_sale",
        "sum(records) FILTER (WHERE known IS NULL) AS unknown_parcel",
        "sum(misdated) AS bad_date",
        "sum(same_day) AS same_day_sale",
    )


def _count_roll_check_failures(sources: Sources) -> DataFrame:
    """Return one row of failure counts, computed in a single pass over the roll."""
    failure_conditions = {
        "no_location": expr("latitude IS NULL OR longitude IS NULL"),
        "bad_zip": ~rules.has_valid_zip().eqNullSafe(True),
        "bad_county": rules.county_name().isNull(),
        "too_few_rooms": expr("roomcnt < bathroomcnt + bedroomcnt"),
    }
    known_codes = {}
    for key, lookup in sources.lookups.items():
        known_codes[key] = lookup.selectExpr(key, f"'yes' AS known_{key}")
        is_unknown = f"{key} IS NOT NULL AND known_{key} IS NULL"
        failure_conditions[f"unknown_{key.removesuffix('id')}"] = expr(is_unknown)
    return join_code_descriptions(sources.roll, known_codes).agg(
        count("*").alias("num_checked"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )


def _build_check_report(counts: DataFrame) -> DataFrame:
    return counts.unpivot("num_checked", None, "check_name", "num_failed").selectExpr(
        "check_name",
        "coalesce(num_checked, 0) AS num_checked",
        "coalesce(num_failed, 0) AS num_failed",
    )
