"""Regression fits, scores and searches, against plain versions in memory."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from parcelworks.models.design import factor_designs
from parcelworks.models.metrics import Score, score_predictions
from parcelworks.models.scorer import Scorer
from parcelworks.models.search import SearchGrid, select_best_per_family, search_models
from parcelworks.models.solvers import lasso
from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import fit_models, select_labelled_samples
from parcelworks.operators.scaling import fit_minmax
from tests import brute_force
from tests.support import assert_same_rows, table, to_pandas, values

SPLITS = ("train", "validate")


@pytest.fixture(scope="module")
def homes():
    """Features with two indicators that exclude each other, a copy and a constant."""
    rng, size = np.random.default_rng(6), 900
    area = rng.random(size) ** 3
    age = rng.random(size)
    county = rng.integers(0, 3, size)
    price = np.exp(3 + 2 * area - age + 0.3 * county + rng.normal(0, 0.3, size))
    price[:10], price[10:15] = 0, -4
    columns = {
        "area": area,
        "copy": area,
        "age": age,
        "north": county == 1,
        "south": county == 2,
    }
    return pd.DataFrame(columns, dtype=float).assign(
        flat=0.5,
        price=price,
        split=rng.choice([*SPLITS, "train", "test"], size),
        id=range(size),
    )


def coefficients(fit):
    return list(fit.model.plain_weights().values())


def test_fits_by_hand(spark):
    df = table(spark, x=[1, 2, 3, None, 4], y=[3, 5, 7, 100, None])
    specs = [
        ModelSpec.linear(["x"]),
        ModelSpec.lasso(["x"], 1),
        ModelSpec.lasso(["x"], 2),
        ModelSpec.baseline(),
    ]
    line, shrunk, dropped, baseline = fit_models(df, specs, "y")
    assert coefficients(line) == pytest.approx([1, 2])
    assert coefficients(shrunk) == pytest.approx([4, 0.5])
    assert dropped.model.weights == {("x",): 0.0}
    assert (
        coefficients(baseline) == pytest.approx([5])
        and baseline.scores["train"].r2 == 0
    )


def test_every_family_equals_its_plain_version(spark, conf, homes):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    regular = ["area", "age", "north"]
    singular = ["area", "copy", "age", "north", "south", "flat"]
    specs = [
        ModelSpec.linear(singular),
        ModelSpec.polynomial(singular, 3),
        *(ModelSpec.lasso([*regular, "flat"], alpha) for alpha in (0, 0.01, 1, 1_000)),
        *(
            ModelSpec.tweedie(regular, power, alpha)
            for power in (0, 1, 1.75, 2, 3)
            for alpha in (0, 0.1)
        ),
    ]
    train, validate = (homes[homes["split"] == name] for name in SPLITS)
    for fit in fit_models(table(spark, **homes), specs, "price", SPLITS):
        expected = brute_force.coefficients(train, fit.spec, "price")
        assert coefficients(fit) == pytest.approx(
            expected, rel=1e-5, abs=1e-6
        ), fit.spec
        predicted = brute_force.predictor(train, fit.spec, "price")(validate)
        score = fit.scores["validate"]
        assert score.n == len(validate)
        assert (score.rmse, score.r2) == pytest.approx(
            brute_force.rmse_and_r2(validate["price"], predicted), rel=1e-5
        )


def test_fits_agree_with_mllib_where_the_objectives_are_the_same(spark, homes):
    features = ["area", "age", "north"]
    df = table(spark, **homes.query("price > 0"))
    estimators = {
        ModelSpec.linear(features): LinearRegression(),
        ModelSpec.lasso(features, 1): LinearRegression(
            regParam=1, elasticNetParam=1, standardization=False
        ),
        ModelSpec.tweedie(features, 1.75, 0): GeneralizedLinearRegression(
            family="tweedie", variancePower=1.75, linkPower=0
        ),
    }
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    for fit in fit_models(df, list(estimators), "price"):
        other = estimators[fit.spec].setLabelCol("price").setTol(1e-10).fit(vectors)
        assert coefficients(fit) == pytest.approx(
            [other.intercept, *other.coefficients], rel=1e-4
        )


def test_lasso_shares_weight_evenly_between_copies(spark, homes):
    specs = [ModelSpec.lasso(["area", "copy"], 1), ModelSpec.lasso(["area"], 1)]
    both, single = fit_models(table(spark, **homes), specs, "price")
    assert coefficients(both)[1:] == pytest.approx(
        [coefficients(single)[1] / 2] * 2, rel=1e-3
    )


@settings(max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1e-6, 0.01, 0.3, 5]))
def test_lasso_meets_its_optimality_conditions(seed, rows, alpha):
    rng = np.random.default_rng(seed)
    columns = rng.integers(-2, 3, (rows, 7)).astype(float)
    label = rng.integers(-9, 9, rows).astype(float)
    weights = lasso(columns, label, alpha)
    slopes = (label - columns @ weights) @ columns
    assert np.abs(slopes).max() <= alpha + 1e-7
    assert slopes[weights != 0] == pytest.approx(
        alpha * np.sign(weights[weights != 0]), abs=1e-7
    )


def test_features_far_from_zero_need_no_scaling(spark, homes):
    far = homes.assign(area=homes["area"] * 1e6 + 3.4e7, age=homes["age"] * 100 + 1900)
    spec = ModelSpec.polynomial(["area", "age"], 3)
    (near_fit,), (far_fit,) = (
        fit_models(table(spark, **frame), [spec], "price") for frame in (homes, far)
    )
    assert far_fit.scores["train"].rmse == pytest.approx(
        near_fit.scores["train"].rmse, rel=1e-8
    )


@pytest.mark.parametrize(
    "spec",
    [
        ModelSpec.polynomial(["area", "age"], 2),
        ModelSpec.polynomial(["area", "age", "north", "south"], 4),
        ModelSpec.tweedie(["area", "age"], 1.5, 0.1),
    ],
)
def test_predictions_are_null_where_a_feature_is(spark, homes, spec):
    (fit,) = fit_models(table(spark, **homes), [spec], "price")
    gappy = homes.assign(age=homes["age"].mask(homes["id"] < 3))
    found = values(
        table(spark, **gappy).withColumn("predicted", fit.model.prediction()),
        "predicted",
    )
    assert found[:3] == [None] * 3
    assert found[3:] == pytest.approx(
        brute_force.predictor(homes, spec, "price")(homes)[3:]
    )


def test_without_training_rows_there_is_no_model(spark):
    df = table(spark, x=[1, 2], y=[1, 2], split=["validate", "test"])
    for fit in fit_models(
        df, [ModelSpec.linear(["x"]), ModelSpec.tweedie(["x"], 2, 1)], "y", SPLITS
    ):
        assert fit.model is None and fit.scores == {
            "train": Score(0),
            "validate": Score(1),
        }


def test_a_constant_label_scores_all_or_nothing(spark):
    df = table(
        spark,
        x=range(5),
        y=[0.1, 0.1, 0.1, 7.1, 7.1],
        split=["train"] * 3 + ["validate"] * 2,
    )
    for fit in fit_models(
        df, [ModelSpec.linear(["x"]), ModelSpec.tweedie(["x"], 2, 1)], "y", SPLITS
    ):
        assert [score.rounded() for score in fit.scores.values()] == [
            Score(3, 0, 1),
            Score(2, 7, 0),
        ]


def test_scores_of_given_predictions(spark):
    df = table(
        spark,
        group=[None] * 4 + [1, 1, 2],
        y=[1, 2, 3, 4, 0.1, 0.1, 5],
        guess=[1, 2, 4, None, 0.1, 0.1, 6],
    )
    expected = [(None, 3, 0.58, 0.5), (1, 2, 0.0, 1.0), (2, 1, 1.0, 0.0)]
    assert_same_rows(score_predictions(df, "y", "guess", ["group"]).collect(), expected)


def test_impossible_settings_are_refused():
    for settings in ({"degree": 0}, {"alpha": -1}, {"power": 0.5}):
        with pytest.raises(ValueError):
            ModelSpec("tweedie", ("x",), **settings)


def test_search_covers_the_grid_and_picks_by_validate_error(spark, homes):
    grid = SearchGrid(
        ["area", "age", "north"], alphas=[0.1, 2], degrees=2, powers=[0, 2]
    )
    results = search_models(table(spark, **homes), grid, "price")
    found = to_pandas(results)
    assert len(found) == 1 + 7 * (1 + 2 + 1 + 4)

    train, validate = (homes[homes["split"] == name] for name in SPLITS)
    errors = {}
    for row in found.itertuples():
        spec = ModelSpec(
            row.family, tuple(row.features), row.degree, row.alpha, row.power
        )
        predicted = brute_force.predictor(train, spec, "price")(validate)
        errors[spec], r2 = brute_force.rmse_and_r2(validate["price"], predicted)
        assert (row.rmse_v, row.r2_v) == pytest.approx((errors[spec], r2))
    assert len(errors) == len(found)
    for winner in select_best_per_family(results):
        assert errors[winner] == pytest.approx(
            min(e for spec, e in errors.items() if spec.family == winner.family)
        )


def test_a_design_may_have_thousands_of_terms(spark):
    rng = np.random.default_rng(8)
    columns = {f"x{number}": rng.random(60) for number in range(9)}
    df = table(spark, **columns, y=columns["x0"] ** 3 * columns["x8"] ** 2)
    terms = ModelSpec.polynomial(list(columns), 5).terms
    (design,) = factor_designs(
        select_labelled_samples(df, list(columns), "y", None), terms
    ).values()
    weights = design.fit(ModelSpec.polynomial(["x0", "x8"], 5)).plain_weights()
    assert len(terms) == 2_001 and weights.pop(
        ("x0", "x0", "x0", "x8", "x8")
    ) == pytest.approx(1)
    assert max(map(abs, weights.values())) < 1e-9


def test_a_scorer_survives_being_stored(spark, homes, tmp_path):
    df = table(spark, **homes)
    scaler = fit_minmax(df, ["area", "age"])
    (fit,) = fit_models(
        scaler.transform(df), [ModelSpec.polynomial(["area_s", "age_s"], 2)], "price"
    )
    for name, scorer in {
        "fitted": Scorer(scaler, fit.model),
        "empty": Scorer(scaler, None),
    }.items():
        scorer.to_table(spark).write.parquet(str(tmp_path / name))
        assert Scorer.from_table(spark.read.parquet(str(tmp_path / name))) == scorer
