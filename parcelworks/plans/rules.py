"""Business rules for the study: inclusion criteria for homes and data cleaning settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull

from parcelworks.functions.scalars import exceeds_threshold, recode
from parcelworks.operators.outliers import TailQuantiles
from parcelworks.plans.tables import LOG_ERROR, STRUCTURE_VALUE, VALUE, ZIP

STUDY_YEAR = 2017

# Counties in the study area, keyed by FIPS code.
COUNTIES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}

# Land use type IDs for single-unit dwellings.
SINGLE_UNIT_LAND_USES = (31, 260, 261, 263, 264, 265, 266, 267, 275)

# Zip codes have five digits. Homes aged 30 years or more are classified as old.
ZIP_LIMIT = 100_000
NEW_HOME_MAX_AGE = 29
HOME_FLAGS = ("old_home", "has_garage")

# Columns excluded from the analysis: row IDs, redundant measures and fine-grained codes.
UNUSED_COLUMNS = (
    "id",
    "transaction_id",
    "regionidcity",
    "regionidcounty",
    "finishedsquarefeet12",
    "lotsizesquarefeet",
    "censustractandblock",
    "regionidneighborhood",
    "propertyzoningdesc",
    "assessmentyear",
    "propertycountylandusecode",
    "buildingqualitytypeid",
    "calculatedbathnbr",
    "unitcnt",
    "garagetotalsqft",
)
# Used only by the variant that keeps raw codes.
FULL_BATHROOMS = "fullbathcnt"

# Minimum non-null fraction per column, and per row across the retained columns.
MIN_COLUMN_COMPLETENESS = 0.3
MIN_ROW_COMPLETENESS = 0.75

# Defaults for missing values: no garage, no air conditioning, and heating of an unspecified type.
DEFAULT_FILL_VALUES = {
    "garagecarcnt": 0,
    "airconditioningtypeid": 5,
    "airconditioningdesc": "None",
    "heatingorsystemtypeid": 24,
    "heatingorsystemdesc": "Yes",
}

# The columns of the analysis table, in order.
HOME_COLUMNS = (
    "parcelid",
    "yearbuilt",
    "age",
    "old_home",
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    "garagecarcnt",
    "has_garage",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "county",
    "regionidzip",
    "rtb_tract",
    "propertylandusedesc",
    "airconditioningdesc",
    "heatingorsystemdesc",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "logerror",
    "trx_month",
    "trx_date",
    "transactiondate",
)
HOME_TEXT_COLUMNS = (
    "county",
    "propertylandusedesc",
    "airconditioningdesc",
    "heatingorsystemdesc",
    "trx_date",
    "transactiondate",
)

# The source columns of the variant that keeps raw codes, in order.
KEYED_COLUMNS = (
    "parcelid",
    "yearbuilt",
    "bathroomcnt",
    "fullbathcnt",
    "bedroomcnt",
    "roomcnt",
    "garagecarcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "fips",
    "regionidzip",
    "rawcensustractandblock",
    "propertylandusetypeid",
    "propertylandusedesc",
    "airconditioningtypeid",
    "airconditioningdesc",
    "heatingorsystemtypeid",
    "heatingorsystemdesc",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "logerror",
    "transactiondate",
)

# Measures that must fall within the IQR fences for a home to be retained.
OUTLIER_MEASURES = (
    "roomcnt",
    "logerror",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "calculatedfinishedsquarefeet",
    "taxamount",
    "bathroomcnt",
    "yearbuilt",
    "taxvaluedollarcnt",
    "bedroomcnt",
    "garagecarcnt",
)

# Quantile levels for the three tail-trimming stages, in the order they are applied.
TAIL_STAGES = (
    TailQuantiles(LOG_ERROR, lower=0.005, upper=0.99),
    TailQuantiles(VALUE, upper=0.98),
    TailQuantiles(STRUCTURE_VALUE, upper=0.9965),
)
TRIMMED_MEASURES = tuple(stage.column for stage in TAIL_STAGES)


def is_located() -> Column:
    """Check whether a parcel has a non-null latitude."""
    return isnotnull("latitude")


def is_single_unit() -> Column:
    """Check whether a parcel is a single-unit dwelling. A null unit count is treated as one."""
    land_uses = ", ".join(map(str, SINGLE_UNIT_LAND_USES))
    return expr(
        f"(unitcnt IS NULL OR unitcnt = 1) AND propertylandusetypeid IN ({land_uses})"
    )


def has_valid_zip() -> Column:
    """Check whether a parcel's zip code is below `ZIP_LIMIT`."""
    return col(ZIP) < ZIP_LIMIT


def county_name() -> Column:
    """Map a parcel's FIPS code to its county name, or to null outside the study area."""
    return recode("fips", COUNTIES)


def home_features(year: int = STUDY_YEAR) -> dict[str, Column]:
    """Return expressions for the derived columns ``age``, ``old_home`` and ``has_garage``."""
    age = year - col("yearbuilt")
    return {
        "age": age,
        "old_home": exceeds_threshold(age, NEW_HOME_MAX_AGE),
        "has_garage": exceeds_threshold(col("garagecarcnt"), 0),
    }
