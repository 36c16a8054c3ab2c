"""Cleaning steps that turn acquired parcels into the analysis table of single-unit homes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from parcelworks.functions.scalars import (
    to_decimal_string,
    month_and_day,
    month_number,
    pad_right,
)
from parcelworks.operators.columns import remove_columns
from parcelworks.operators.missing import (
    NonNullCounts,
    NullMask,
    PruningRule,
    count_filled,
    fill_missing,
    list_missing,
    prune_sparse,
)
from parcelworks.plans import rules
from parcelworks.plans.acquisition import (
    AcquisitionOptions,
    acquire_from_extract,
    read_acquired,
    get_or_create_extract,
)
from parcelworks.plans.rules import (
    FULL_BATHROOMS,
    HOME_COLUMNS,
    KEYED_COLUMNS,
    MIN_COLUMN_COMPLETENESS,
    MIN_ROW_COMPLETENESS,
    STUDY_YEAR,
)
from parcelworks.plans.tables import (
    LAND_VALUE,
    PARCEL,
    SALE_DATE,
    SALE_ID,
    STRUCTURE_VALUE,
    VALUE,
    ZIP,
)
from parcelworks.sources.scratch import get_path_or_scratch, materialize, scratch_scope
from parcelworks.sources.stored import StoredTable

EXCLUDED_COLUMNS = (*rules.UNUSED_COLUMNS, FULL_BATHROOMS)

# The census code format is CCCCTTTT.TTBBBBXXX: county, tract, block and extra digits.
_CENSUS_CODE = "rawcensustractandblock"
_CENSUS_CODE_WIDTH = 18
_CENSUS_PARTS = (
    "substr(rtb_full, 5, 7) AS rtb_tract",
    "substr(rtb_full, 12, 4) AS rtb_block",
    "substr(rtb_full, 16) AS rtb_extra",
)


class SparseColumnError(ValueError):
    """Raised when a required column has too few non-null values to be retained."""


@dataclass(frozen=True)
class Screening:
    """A materialized table of single-unit homes and the ordered validation checks each must pass.

    Each check is keyed by its rejection reason. In addition to ``columns``, the table has helper
    columns used only by the checks.
    """

    candidates: DataFrame
    columns: Sequence[str]
    checks: Mapping[str, Column]

    def passed(self) -> DataFrame:
        """Return the homes that pass every check."""
        return self.candidates.filter(reduce(and_, self.checks.values())).selectExpr(
            *self.columns
        )


def wrangle_properties(
    spark: SparkSession,
    source_dir: str,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Build the analysis table of single-unit homes sold in ``year`` from the source tables.

    The intermediate joined extract is stored and reused by later runs.
    """
    return prepare_extract(
        get_or_create_extract(spark, source_dir, extract_dir, year), year
    )


def prune_single_unit_properties(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """For each home remaining after pruning, list the retained columns with missing values."""
    homes = prune_homes(read_acquired(spark, source_dir, **origin))
    return list_missing(
        homes, PARCEL, [name for name in homes.columns if name != PARCEL]
    )


def pruned_single_unit_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    remove: Sequence[str] = EXCLUDED_COLUMNS,
    column_share: float = MIN_COLUMN_COMPLETENESS,
    row_share: float = MIN_ROW_COMPLETENESS,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Write the single-unit homes after dropping excluded columns, sparse columns and sparse rows.

    The table in ``output_dir`` has only the retained columns, with their values unchanged. To keep
    its schema independent of the data, the returned DataFrame also includes the sparse columns as
    nulls and lists them in ``dropped_columns``.
    """
    table = StoredTable(spark, get_path_or_scratch(spark, output_dir))
    with scratch_scope():
        acquired_df = read_acquired(spark, source_dir, **origin)
        table.replace(prune_homes(acquired_df, remove, column_share, row_share))
    stored_df = table.read()
    output_dtypes = {
        name: dtype
        for name, dtype in acquired_df.dtypes
        if name == PARCEL or name not in remove
    }
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in output_dtypes.items()
        if name not in stored_df.columns
    }
    dropped_names = array(*map(lit, sorted(null_columns))).cast("array<string>")
    return stored_df.withColumns(null_columns).select(
        *output_dtypes, dropped_names.alias("dropped_columns")
    )


def prepare_properties_keyed(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Build the variant of the analysis table that keeps raw codes and splits the census code into parts."""
    return prepare_keyed_homes(read_acquired(spark, source_dir, **origin))


def read_homes(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str | Column] = HOME_COLUMNS,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Return the given columns of the analysis table, built from the output of `read_acquired`."""
    return prepare_homes(
        read_acquired(spark, source_dir, extract_dir, year), columns, year
    )


def prepare_extract(extract: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Build the analysis table from an extract."""
    # Parcel attributes are the same for all sales of a parcel, so it is safe to filter before the shuffle.
    unused_columns = [
        name for name in rules.UNUSED_COLUMNS if name not in (SALE_ID, "unitcnt")
    ]
    filtered_df = extract.filter(rules.is_single_unit()).drop(*unused_columns)
    return prepare_homes(acquire_from_extract(filtered_df), year=year)


def prune_homes(
    acquired_df: DataFrame,
    remove: Sequence[str] = EXCLUDED_COLUMNS,
    column_share: float = MIN_COLUMN_COMPLETENESS,
    row_share: float = MIN_ROW_COMPLETENESS,
) -> DataFrame:
    """Filter to single-unit homes, then drop the columns in ``remove``, sparse columns and sparse rows.

    The parcel key is always retained and does not count towards completeness.
    """
    homes = remove_columns(
        acquired_df.filter(rules.is_single_unit()),
        (name for name in remove if name != PARCEL),
    )
    return prune_sparse(materialize(homes), (), column_share, row_share, carry=[PARCEL])


def prepare_homes(
    acquired_df: DataFrame,
    columns: Sequence[str | Column] = HOME_COLUMNS,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Build the analysis table. Selecting fewer ``columns`` is cheaper and returns the same homes."""
    return screen_homes(acquired_df, columns, year).passed()


def screen_homes(
    acquired_df: DataFrame,
    columns: Sequence[str | Column] = HOME_COLUMNS,
    year: int = STUDY_YEAR,
) -> Screening:
    """Clean the single-unit homes in one pass and build their validation checks.

    The sparse columns are only known after that pass, so it records each row's original nulls in
    a mask. Checks that depend on those nulls read only the mask.
    """
    homes = remove_columns(_filter_single_unit_homes(acquired_df), [FULL_BATHROOMS])
    null_mask = NullMask(tuple(name for name in homes.columns if name != PARCEL))
    fill_values = _get_fill_values()
    imputed_df = fill_missing(null_mask.mark(homes), fill_values)
    candidates = materialize(
        _with_features(
            imputed_df.withColumn("_valid_zip", rules.has_valid_zip()), year
        ).select(
            *columns,
            *null_mask.mask_columns,
            "_valid_zip",
            expr("county IS NOT NULL AS _has_county"),
            expr("roomcnt > 0 AS _has_rooms"),
        )
    )
    pruning_rule = _build_validated_pruning_rule(
        null_mask.count_filled(candidates), [*HOME_COLUMNS, "fips", _CENSUS_CODE]
    )
    # Imputation only fails when one of its inputs is null, and those inputs are already required.
    non_imputed_columns = [
        name for name in pruning_rule.kept if name not in fill_values
    ]
    checks = {
        "sparse_row": null_mask.lacks_at_most(
            pruning_rule.max_missing, pruning_rule.kept
        ),
        "bad_zip": col("_valid_zip"),
        "incomplete": null_mask.lacks_at_most(0, non_imputed_columns)
        & col("_has_county"),
        "no_rooms": col("_has_rooms"),
    }
    return Screening(candidates, candidates.columns[: len(columns)], checks)


def prepare_keyed_homes(acquired_df: DataFrame) -> DataFrame:
    """Prune and impute the single-unit homes, leaving ZIP codes, counties and room counts unchanged."""
    candidates = materialize(_filter_single_unit_homes(acquired_df))
    pruning_rule = _build_validated_pruning_rule(
        count_filled(candidates), KEYED_COLUMNS
    )
    # If the full bathroom count is missing, assume all bathrooms but one are full.
    fill_values = {**_get_fill_values(), FULL_BATHROOMS: expr("rint(bathroomcnt) - 1")}
    complete_df = fill_missing(pruning_rule.apply(candidates), fill_values).dropna()
    return _with_census_parts(complete_df.selectExpr(*KEYED_COLUMNS))


def _filter_single_unit_homes(acquired_df: DataFrame) -> DataFrame:
    return acquired_df.filter(rules.is_single_unit()).drop(*rules.UNUSED_COLUMNS)


def _get_fill_values() -> dict[str, object]:
    return {
        **rules.DEFAULT_FILL_VALUES,
        STRUCTURE_VALUE: expr(f"{VALUE} - {LAND_VALUE}"),
    }


def _build_validated_pruning_rule(
    counts: NonNullCounts, required_columns: Iterable[str]
) -> PruningRule:
    pruning_rule = PruningRule.from_counts(
        counts, MIN_COLUMN_COMPLETENESS, MIN_ROW_COMPLETENESS
    )
    if sparse_columns := [
        name for name in required_columns if name in pruning_rule.dropped
    ]:
        raise SparseColumnError(
            f"Needed columns have values in under {MIN_COLUMN_COMPLETENESS:.0%} of the homes: {', '.join(sparse_columns)}"
        )
    return pruning_rule


def _with_features(homes: DataFrame, year: int) -> DataFrame:
    # If the room count is less than bedrooms plus bathrooms, use that sum instead.
    room_count_sql = "IF(roomcnt < bathroomcnt + bedroomcnt, bedroomcnt + rint(bathroomcnt), roomcnt)"
    return _with_census_parts(homes).withColumns(
        {
            **rules.home_features(year),
            "county": rules.county_name(),
            "roomcnt": expr(room_count_sql),
            ZIP: expr(f"try_cast({ZIP} AS BIGINT)"),
            "rtb_tract": expr("try_cast(rtb_tract AS DOUBLE)"),
            "trx_month": month_number(SALE_DATE),
            "trx_date": month_and_day(SALE_DATE),
        }
    )


def _with_census_parts(homes: DataFrame) -> DataFrame:
    return (
        homes.withColumn("rtb_full", to_decimal_string(_CENSUS_CODE))
        .withColumn("rtb_full", pad_right("rtb_full", _CENSUS_CODE_WIDTH))
        .selectExpr("*", *_CENSUS_PARTS)
    )
