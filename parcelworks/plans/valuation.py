"""Valuation model inputs and presets, and batch scoring of parcels with a saved model."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar, Unpack

from pyspark.sql import DataFrame, SparkSession

from parcelworks.models.scorer import Scorer
from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import fit_models
from parcelworks.operators.scaling import SCALED_SUFFIX, fit_minmax
from parcelworks.operators.splits import SPLIT_COLUMN, separate_splits
from parcelworks.plans.acquisition import AcquisitionOptions
from parcelworks.plans.analysis_sets import read_splits, split_analysis_sets
from parcelworks.plans.rules import STUDY_YEAR, county_name, home_features
from parcelworks.plans.tables import AREA, PARCEL, VALUE, read_roll
from parcelworks.sources.scratch import get_path_or_scratch, scratch_scope
from parcelworks.sources.stored import StoredTable

Preset = TypeVar("Preset")

LABEL = "prop_value"

# Maps each model input to a SQL expression over the analysis table. Scaled features are named "<input>_s".
MODEL_INPUTS = {
    "baths": "bathroomcnt",
    "beds": "bedroomcnt",
    "rooms": "roomcnt",
    "area": AREA,
    "latitude": "latitude",
    "longitude": "longitude",
    "la": "county = 'LA'",
    "ventura": "county = 'Ventura'",
    "age": "age",
}
INPUT_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    AREA,
    "latitude",
    "longitude",
    "county",
    "age",
)
ALL_FEATURES = tuple(name + SCALED_SUFFIX for name in MODEL_INPUTS)
SIZE_FEATURES = ("baths_s", "beds_s", "area_s", "rooms_s")

# Model presets: small models use only size features; final models also use location and age.
SMALL_MODELS = {
    "lr": ModelSpec.linear(SIZE_FEATURES),
    "poly": ModelSpec.polynomial(["baths_s", "beds_s", "area_s"], degree=2),
    "lasso": ModelSpec.lasso(["beds_s", "area_s", "rooms_s"], alpha=9),
    "tweedie": ModelSpec.tweedie(["beds_s", "area_s", "rooms_s"], power=1.75, alpha=4),
}
FINAL_MODELS = {
    "lr": ModelSpec.linear(ALL_FEATURES),
    "poly": ModelSpec.polynomial(
        ["beds_s", "area_s", "latitude_s", "longitude_s", "la_s", "ventura_s", "age_s"],
        degree=4,
    ),
    "lasso": ModelSpec.lasso(ALL_FEATURES, alpha=1),
}
CHOSEN_MODELS = {"small": SMALL_MODELS["poly"], "final": FINAL_MODELS["poly"]}


def build_model_table(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Return all splits with assessed value as the label and nine features scaled to the training range."""
    return model_table(
        split_analysis_sets(spark, source_dir, [PARCEL, *INPUT_COLUMNS], **origin)
    )


def score_property_roll(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    preset: str = "final",
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Score every parcel in the roll, sold or not, and write the valuations to ``output_dir``.

    The first run trains the model and saves it in the same directory. Later runs reuse the saved model.
    """
    output_path = get_path_or_scratch(spark, output_dir)
    scorer = stored_scorer(spark, source_dir, f"{output_path}/models", preset, **origin)
    valuations = StoredTable(spark, f"{output_path}/valuations")
    valuations.replace(
        predict_parcel_values(
            read_roll(spark, source_dir), scorer, origin.get("year", STUDY_YEAR)
        )
    )
    return valuations.read()


@scratch_scope()
def stored_scorer(
    spark: SparkSession,
    source_dir: str,
    models_dir: str,
    preset: str,
    **origin: Unpack[AcquisitionOptions],
) -> Scorer:
    """Load the model for ``preset``, training and saving it first if it does not exist."""
    spec = get_preset(CHOSEN_MODELS, preset)

    def build_scorer_table() -> DataFrame:
        return train_scorer(
            read_splits(spark, source_dir, INPUT_COLUMNS, **origin).train, spec
        ).to_table(spark)

    return Scorer.from_table(
        StoredTable(spark, f"{models_dir}/{preset}").read_or_build(build_scorer_table)
    )


def model_table(sets: DataFrame) -> DataFrame:
    """Compute the `build_model_table` output from homes that are already assigned to splits."""
    inputs = select_model_inputs(sets, PARCEL, SPLIT_COLUMN, f"{VALUE} AS {LABEL}")
    return fit_minmax(separate_splits(inputs).train, list(MODEL_INPUTS)).transform(
        inputs
    )


def train_scorer(train: DataFrame, spec: ModelSpec) -> Scorer:
    """Fit a min-max scaler and a valuation model on the training set."""
    inputs = select_model_inputs(train, f"{VALUE} AS {LABEL}")
    scaler = fit_minmax(
        inputs, [name.removesuffix(SCALED_SUFFIX) for name in spec.features]
    )
    (fit_result,) = fit_models(scaler.transform(inputs), [spec], LABEL)
    return Scorer(scaler, fit_result.model)


def predict_parcel_values(
    roll: DataFrame, scorer: Scorer, year: int = STUDY_YEAR
) -> DataFrame:
    """Return each raw parcel's ``actual`` value and ``predicted`` value (null if a model input is missing)."""
    inputs = select_model_inputs(
        with_home_columns(roll, year), PARCEL, f"{VALUE} AS actual"
    )
    return scorer.score(inputs).select(PARCEL, "actual", "predicted")


def with_home_columns(roll: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Add the derived ``county`` and ``age`` columns that the models need to the raw roll."""
    return roll.withColumns(
        {"county": county_name(), "age": home_features(year)["age"]}
    )


def select_model_inputs(homes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the SQL expressions ``extra_exprs``, followed by the unscaled model inputs."""
    return homes.selectExpr(
        *extra_exprs, *(f"{sql} AS {name}" for name, sql in MODEL_INPUTS.items())
    )


def get_preset(presets: Mapping[str, Preset], name: str) -> Preset:
    """Look up a preset, or raise ``ValueError`` listing the valid names."""
    if name not in presets:
        raise ValueError(f"Unknown preset {name!r}; choose one of {', '.join(presets)}")
    return presets[name]
