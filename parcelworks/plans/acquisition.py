"""Ingest the source tables and produce one row per sold parcel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from parcelworks import __version__
from parcelworks.functions.scalars import is_in_year
from parcelworks.functions.sqltext import quoted
from parcelworks.operators.columns import empty_strings_to_null
from parcelworks.operators.joins import join_code_descriptions, join_many_to_one
from parcelworks.operators.latest import get_latest_per_key
from parcelworks.plans.rules import STUDY_YEAR, is_located
from parcelworks.plans.tables import (
    LOG_ERROR,
    PARCEL,
    SALE_DATE,
    SALE_ID,
    SOURCE_TABLES,
    Sources,
    read_roll,
    read_sales,
)
from parcelworks.sources.database import Database, resolve_database
from parcelworks.sources.parquet import compute_fingerprint
from parcelworks.sources.scratch import get_path_or_scratch, materialize, get_work_dir
from parcelworks.sources.stored import StoredTable

# Dates are compared as strings. Same-day ties are broken in favor of the sale recorded last.
SALE_RECENCY_COLUMNS = (SALE_DATE, SALE_ID)


class AcquisitionOptions(TypedDict, total=False):
    """Input selection options shared by all study and model jobs."""

    extract_dir: str | None
    """Directory to read or write the year's extract. If the extract exists, the sources are not read."""
    year: int
    """The sale year. Defaults to `STUDY_YEAR`."""


def extract_from_database(
    spark: SparkSession, database: Database | str | None = None, year: int = STUDY_YEAR
) -> DataFrame:
    """Build one year's extract from a database, by default the one configured in the environment.

    If only a URL is given, credentials also come from the environment. The year filter on sales is
    pushed down to the database, which serves plain partitioned reads; the joins run in Spark.
    """
    if not isinstance(database, Database):
        database = Database.from_environment(database)
    sources = Sources.read(spark, database)
    sales = materialize(
        sources.sales.filter(is_in_year(sources.sales, SALE_DATE, year))
    )
    return build_extract(replace(sources, sales=sales), year)


def cached_extract(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the year's extract from a CSV cache, which is written on the first run and then reused.

    The CSV does not distinguish empty strings from nulls, so both are read back as null. All other
    values round-trip exactly.
    """
    return get_or_create_extract(spark, source_dir, extract_dir, year, formats=["csv"])


def acquire_properties(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return each geolocated parcel sold in the year with its latest sale, from the stored extract."""
    return acquire_from_extract(
        get_or_create_extract(spark, source_dir, extract_dir, year)
    )


def read_acquired(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the `acquire_properties` rows. File sources skip the extract unless ``extract_dir`` is set."""
    if extract_dir or resolve_database(source_dir):
        return acquire_properties(spark, source_dir, extract_dir, year)
    return acquire_from_sources(Sources.read(spark, source_dir), year)


def get_or_create_extract(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
    formats: Sequence[str] = ("parquet", "csv"),
) -> DataFrame:
    """Read the extract in any of ``formats``, building it in the first if no complete one exists.

    An extract under ``extract_dir`` is reused as is, without reading the sources. If no directory is
    given, the extract is cached in the shared work directory, keyed by a fingerprint of the source
    files, so any change to the sources invalidates the cache.

    ``source_dir`` may also be a JDBC URL. Databases have no fingerprint, so their extracts are
    reused only when ``extract_dir`` is set.
    """
    if resolve_database(source_dir):
        cache_dir, build_fn = (
            get_path_or_scratch(spark, extract_dir),
            extract_from_database,
        )
    else:
        cache_dir, build_fn = (
            extract_dir or _shared_extract_dir(spark, source_dir),
            _build_extract_from_source,
        )
    tables = [
        StoredTable(spark, f"{cache_dir}/{year}.{file_format}", file_format)
        for file_format in formats
    ]
    table = next(filter(StoredTable.exists, tables), tables[0])
    return table.read_or_build(partial(build_fn, spark, source_dir, year))


def build_extract(sources: Sources, year: int = STUDY_YEAR) -> DataFrame:
    """Join every sale in the year to its parcel's attributes and lookup descriptions."""
    sales = filter_sales_by_year(sources.sales, year)
    return add_lookup_descriptions(
        join_many_to_one(sales, sources.roll, PARCEL), sources.lookups
    )


def acquire_from_extract(extract_df: DataFrame) -> DataFrame:
    """Deduplicate an extract to the latest sale for each geolocated parcel."""
    located_df = extract_df.filter(is_located())
    return empty_strings_to_null(
        get_latest_per_key(located_df, PARCEL, SALE_RECENCY_COLUMNS)
    )


def acquire_from_sources(sources: Sources, year: int = STUDY_YEAR) -> DataFrame:
    """Return the same rows as `acquire_from_extract`, for jobs that don't need a stored extract.

    Sales are deduplicated while the rows are still narrow, which makes the join one-to-one.
    """
    latest_sales_df = get_latest_per_key(
        filter_sales_by_year(sources.sales, year), PARCEL, SALE_RECENCY_COLUMNS
    )
    joined_df = sources.roll.filter(is_located()).join(latest_sales_df, PARCEL)
    return empty_strings_to_null(add_lookup_descriptions(joined_df, sources.lookups))


def filter_sales_by_year(sales: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Filter sales to one year, renaming ``id`` to avoid a collision with the roll's ``id``."""
    return sales.filter(is_in_year(sales, SALE_DATE, year)).selectExpr(
        PARCEL, f"id AS {SALE_ID}", LOG_ERROR, SALE_DATE
    )


def add_lookup_descriptions(
    joined_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add lookup descriptions to joined sale and parcel rows, and move the sale columns to the end."""
    enriched_df = join_code_descriptions(joined_df, lookups)
    sale_columns = [SALE_ID, LOG_ERROR, SALE_DATE]
    parcel_columns = [name for name in enriched_df.columns if name not in sale_columns]
    return enriched_df.selectExpr(*map(quoted, parcel_columns + sale_columns))


def sales_with_parcels(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str],
    sale_columns: Sequence[str] = ("id", LOG_ERROR, SALE_DATE),
) -> DataFrame:
    """Join sales from all dates to the roll, selecting ``sale_columns`` and the parcel ``columns``."""
    sales = read_sales(spark, source_dir).select(PARCEL, *sale_columns)
    return join_many_to_one(
        sales, read_roll(spark, source_dir).select(PARCEL, *columns), PARCEL
    )


def log_errors_with_parcels(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Like `sales_with_parcels`, but select only the non-null log errors from the sales."""
    log_errors_df = (
        read_sales(spark, source_dir)
        .select(PARCEL, LOG_ERROR)
        .filter(f"{LOG_ERROR} IS NOT NULL")
    )
    return join_many_to_one(
        log_errors_df, read_roll(spark, source_dir).select(PARCEL, *columns), PARCEL
    )


def _build_extract_from_source(
    spark: SparkSession, source_dir: str, year: int
) -> DataFrame:
    return build_extract(Sources.read(spark, source_dir), year)


def _shared_extract_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{get_work_dir(spark)}/extracts/{__version__}-{compute_fingerprint(spark, source_dir, SOURCE_TABLES)}"
