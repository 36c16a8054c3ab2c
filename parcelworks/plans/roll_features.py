"""Pruning, scaling, encoding and splitting the full assessment roll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators.encoding import fit_category_levels
from parcelworks.operators.joins import semi_join
from parcelworks.operators.missing import list_missing, prune_sparse
from parcelworks.operators.polynomial import with_polynomial_terms
from parcelworks.operators.scaling import fit_minmax, fit_robust
from parcelworks.operators.splits import DEFAULT_SEED, stable_split
from parcelworks.plans.tables import AREA, PARCEL, VALUE, read_roll, read_sales
from parcelworks.sources.scratch import cached

SCALED_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    "unitcnt",
    AREA,
    "yearbuilt",
    "latitude",
    "longitude",
    VALUE,
    "taxamount",
)
SIZE_MEASURES = ("bathroomcnt", "bedroomcnt", AREA)

# Maps each high-cardinality code column to the output column for its one-hot index.
ENCODED_CODES = {
    "propertycountylandusecode": "usecode_position",
    "propertyzoningdesc": "zoning_position",
}


def handle_missing_values(
    spark: SparkSession,
    source_dir: str,
    remove: Sequence[str] = ("id",),
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """For each parcel in `pruned_roll`, list the retained columns with missing values."""
    # If the key is in ``remove``, keep it to identify rows but exclude it from the completeness counts.
    passthrough_columns = [PARCEL] if PARCEL in remove else []
    columns_to_drop = [name for name in remove if name != PARCEL]
    pruned_df = prune_sparse(
        read_roll(spark, source_dir),
        columns_to_drop,
        column_share,
        row_share,
        passthrough_columns,
    )
    return list_missing(
        pruned_df,
        PARCEL,
        [name for name in pruned_df.columns if name not in passthrough_columns],
    )


def pruned_roll(
    spark: SparkSession,
    source_dir: str,
    remove: Sequence[str] = ("id",),
    column_share: float = 0.5,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop sparse columns from the roll, then drop sparse rows."""
    return prune_sparse(read_roll(spark, source_dir), remove, column_share, row_share)


def scale_minmax(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = SCALED_MEASURES
) -> DataFrame:
    """Scale the full roll with a min-max scaler fitted on sold parcels."""
    roll, sold_parcels = _read_all_and_sold_parcels(spark, source_dir, columns)
    return fit_minmax(sold_parcels, columns).transform(roll)


def scale_robust(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = SCALED_MEASURES
) -> DataFrame:
    """Scale the full roll by each measure's median and interquartile range among sold parcels."""
    roll, sold_parcels = _read_all_and_sold_parcels(spark, source_dir, columns)
    with cached(sold_parcels):
        return fit_robust(sold_parcels, columns).transform(roll)


def encode_with_fitted_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every parcel's use code and zoning with levels fitted on sold parcels, dropping the first of each."""
    roll, sold_parcels = _read_all_and_sold_parcels(
        spark, source_dir, list(ENCODED_CODES)
    )
    levels = fit_category_levels(sold_parcels, list(ENCODED_CODES), drop_first=True)
    return levels.with_positions(roll, ENCODED_CODES).selectExpr(
        PARCEL, f"{levels.size}L AS num_indicators", *ENCODED_CODES.values()
    )


def polynomial_features(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = SIZE_MEASURES,
    degree: int = 2,
) -> DataFrame:
    """Expand each parcel's size measures into all monomials up to ``degree``."""
    roll = read_roll(spark, source_dir)
    return with_polynomial_terms(roll, columns, degree).select(PARCEL, "terms")


def approx_stable_split(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the roll roughly 60/20/20, with assignments that stay stable as parcels are added or removed."""
    return stable_split(read_roll(spark, source_dir).select(PARCEL), PARCEL, seed)


def _read_all_and_sold_parcels(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the key and ``columns`` for all parcels, and for parcels with at least one sale."""
    roll = read_roll(spark, source_dir).select(PARCEL, *columns)
    return roll, semi_join(roll, read_sales(spark, source_dir), PARCEL)
