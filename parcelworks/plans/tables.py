"""The nine source tables: a tax roll of parcels, the parcels' sales, and seven lookup tables.

Any job that accepts a source directory also accepts a JDBC URL or a `Database`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelworks.sources.database import Database, resolve_database
from parcelworks.sources.parquet import read_table

ROLL = "properties_2017"
SALES = "predictions_2017"

# Maps each lookup table to its description column. The join key is the table name plus "id".
LOOKUPS = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}
SOURCE_TABLES = (ROLL, SALES, *LOOKUPS)

SALES_SCHEMA = "id bigint, parcelid bigint, logerror double, transactiondate string"

# Column names shared across jobs.
PARCEL = "parcelid"
SALE_ID = "transaction_id"
SALE_DATE = "transactiondate"
LOG_ERROR = "logerror"
VALUE = "taxvaluedollarcnt"
STRUCTURE_VALUE = "structuretaxvaluedollarcnt"
LAND_VALUE = "landtaxvaluedollarcnt"
AREA = "calculatedfinishedsquarefeet"
ZIP = "regionidzip"


@dataclass(frozen=True)
class Sources:
    """All source tables. Lookup tables are keyed by the corresponding foreign key column in the roll."""

    roll: DataFrame
    sales: DataFrame
    lookups: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, source: Database | str) -> Sources:
        """Read all source tables from a Parquet directory or a database."""
        return cls(
            *(reader(spark, source) for reader in (read_roll, read_sales, read_lookups))
        )


def read_roll(spark: SparkSession, source: Database | str) -> DataFrame:
    """Read the tax roll (one row per parcel) using the source's schema."""
    return _read(spark, source, ROLL, slice_by="id")


def read_sales(spark: SparkSession, source: Database | str) -> DataFrame:
    """Read the sales table. Rows with the same ``id`` are duplicates."""
    return _read(spark, source, SALES, SALES_SCHEMA, slice_by="id")


def read_lookups(spark: SparkSession, source: Database | str) -> dict[str, DataFrame]:
    """Read the lookup tables into a mapping from join key to DataFrame."""
    return {
        f"{table}id": _read(
            spark, source, table, f"{table}id bigint, {description_column} string"
        )
        for table, description_column in LOOKUPS.items()
    }


def _read(
    spark: SparkSession,
    source: Database | str,
    table: str,
    schema: str | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    database = resolve_database(source)
    return (
        database.read(spark, table, slice_by)
        if database
        else read_table(spark, source, table, schema)
    )
