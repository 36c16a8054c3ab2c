"""Models of assessed value fitted on the full assessment roll, including outliers and unsold parcels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import fit_weight_table
from parcelworks.operators.missing import is_complete
from parcelworks.operators.scaling import fit_minmax
from parcelworks.operators.trends import fit_trend_lines
from parcelworks.plans.rules import has_valid_zip
from parcelworks.plans.tables import AREA, VALUE, ZIP, read_roll
from parcelworks.plans.valuation import (
    CHOSEN_MODELS,
    with_home_columns,
    train_scorer,
    predict_parcel_values,
)

LINEAR_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    AREA,
    "latitude",
    "longitude",
    "yearbuilt",
)
TWEEDIE_FEATURES = ("bedroomcnt", AREA, "roomcnt")


def linear_regression(
    spark: SparkSession, source_dir: str, features: Sequence[str] = LINEAR_FEATURES
) -> DataFrame:
    """Return the least-squares coefficients of assessed value on min-max scaled features."""
    parcels = _build_scaled_samples(read_roll(spark, source_dir), features)
    return fit_weight_table(parcels, [ModelSpec.linear(features)], VALUE).drop(
        "alpha", "power"
    )


def lasso_regression(
    spark: SparkSession,
    source_dir: str,
    features: Sequence[str] = LINEAR_FEATURES,
    alphas: Sequence[float] = (1, 9, 100, 1_000, 10_000),
) -> DataFrame:
    """Return lasso coefficients along the regularization path, showing the order in which features drop out."""
    parcels = _build_scaled_samples(read_roll(spark, source_dir), features)
    specs = [ModelSpec.lasso(features, alpha) for alpha in alphas]
    return fit_weight_table(parcels, specs, VALUE).drop("power")


def tweedie_regression(
    spark: SparkSession,
    source_dir: str,
    features: Sequence[str] = TWEEDIE_FEATURES,
    powers: Sequence[float] = (0, 1, 1.75, 2),
    alpha: float = 4,
) -> DataFrame:
    """Return regularized Tweedie coefficients for each power, fitted on parcels with a positive value."""
    parcels = _build_scaled_samples(
        read_roll(spark, source_dir).filter(col(VALUE) > 0), features
    )
    specs = [ModelSpec.tweedie(features, power, alpha) for power in powers]
    return fit_weight_table(parcels, specs, VALUE).drop("alpha")


def polynomial_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the final degree-4 model on all parcels with complete inputs and return the fitted values."""
    homes = with_home_columns(read_roll(spark, source_dir))
    required_columns = [
        VALUE,
        "bedroomcnt",
        AREA,
        "latitude",
        "longitude",
        "age",
        "county",
    ]
    complete_df = homes.filter(is_complete(homes, required_columns))
    return predict_parcel_values(
        complete_df, train_scorer(complete_df, CHOSEN_MODELS["final"])
    )


def zip_value_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear regression of assessed value on finished area for each ZIP code."""
    return fit_trend_lines(
        read_roll(spark, source_dir).filter(has_valid_zip()), AREA, VALUE, by=[ZIP]
    )


def _build_scaled_samples(roll: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter to parcels with a value and all features, then min-max scale the features, keeping their names."""
    complete_df = roll.filter(is_complete(roll, [VALUE, *features])).select(
        VALUE, *features
    )
    return fit_minmax(complete_df, features).transform(complete_df, suffix="")
