"""Test polynomial fits with extreme feature values against a 200-digit least-squares reference."""

import decimal
import itertools
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from parcelworks.jobs import JOBS
from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import fit_models
from tests.made_up import make_home, make_sale, write_sources
from tests.support import defined, table, to_pandas, values

AREA = "calculatedfinishedsquarefeet"
VALUE = "taxvaluedollarcnt"


def high_precision_predictions(train, eval_rows, features, label):
    """Fit a degree-4 polynomial on ``train`` and return predictions for ``eval_rows``.

    Solves the normal equations with enough precision that ill-conditioning does not affect the result.
    """

    def build_design_matrix(rows):
        decimals = [
            [decimal.Decimal(float(x)) for x in (1, *row)]
            for row in rows[features].to_numpy()
        ]
        return np.array(
            [
                list(map(math.prod, itertools.combinations_with_replacement(row, 4)))
                for row in decimals
            ]
        )

    with decimal.localcontext(prec=200):
        design = build_design_matrix(train)
        system = design.T @ np.column_stack(
            [design, [decimal.Decimal(y) for y in train[label]]]
        )
        for pivot in range(len(system)):
            row = system[pivot] / system[pivot, pivot]
            system -= np.outer(system[:, pivot], row)
            system[pivot] = row
        return pd.Series(
            (build_design_matrix(eval_rows) @ system[:, -1]).astype(float),
            eval_rows.index,
        )


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


@pytest.fixture(scope="module")
def homes():
    rng, size = np.random.default_rng(3), 400
    area = rng.lognormal(7.3, 0.4, size).round()
    age = rng.integers(0, 90, size)
    county = rng.integers(0, 3, size)
    price = (
        150 * area * (1 + county / 4) + 20 * (age - 45) ** 2 + rng.normal(0, 4e4, size)
    )
    columns = {
        "area": area,
        "age": age,
        "north": county == 1,
        "south": county == 2,
        "price": price,
    }
    return pd.DataFrame(columns, dtype=float).assign(id=range(size))


@pytest.mark.parametrize(
    "extremes",
    [[9_999_999], [99_999_999], [-99_999_999], [99_999_999] * 3, [1e5, 1e6, 1e8]],
)
def test_polynomial_fit_on_minmax_scaled_features_with_outliers(spark, homes, extremes):
    data = homes.assign(area=[*extremes, *homes["area"][len(extremes) :]])
    data["area"] = (data["area"] - data["area"].min()) / np.ptp(data["area"])
    df = table(spark, **data)
    specs = [
        ModelSpec.polynomial(features, 4)
        for features in (["area", "age"], ["area", "age", "north", "south"])
    ]
    pooled, by_county = fit_models(df, specs, "price")

    expected = high_precision_predictions(data, data, ["area", "age"], "price")
    predicted = values(
        df.withColumn("predicted", pooled.model.prediction()), "predicted"
    )
    assert predicted[len(extremes) :] == pytest.approx(
        expected[len(extremes) :].tolist(), rel=1e-3
    )
    assert pooled.scores["train"].rmse == pytest.approx(
        rmse(data["price"], expected), rel=1e-4
    )

    # With both county indicators, the fit lies between the pooled fit and separate per-county fits.
    counties = [rows for _, rows in data.groupby(["north", "south"])]
    unpooled = pd.concat(
        [
            high_precision_predictions(rows, rows, ["area", "age"], "price")
            for rows in counties
        ]
    )
    predicted = values(
        df.withColumn("predicted", by_county.model.prediction()), "predicted"
    )
    assert rmse(data["price"], predicted) == pytest.approx(
        by_county.scores["train"].rmse, rel=1e-3
    )
    assert 1 <= by_county.scores["train"].rmse / rmse(data["price"], unpooled) < 1.05


def test_polynomial_outperforms_linear_fit_despite_precision_loss(spark, homes):
    df = table(spark, **homes.assign(area=[1e15, *homes["area"][1:]]))
    linear, poly = fit_models(
        df, [ModelSpec.polynomial(["area", "age", "north"], d) for d in (1, 4)], "price"
    )
    predicted = values(df.withColumn("predicted", poly.model.prediction()), "predicted")
    assert (
        max(poly.scores["train"].rmse, rmse(homes["price"], predicted))
        < 0.6 * linear.scores["train"].rmse
    )


def test_final_model_jobs_handle_extreme_area(spark, tmp_path, homes):
    def create_sources(name, areas):
        fields = zip(areas, homes["age"], homes["price"].abs())
        parcels = [
            make_home(
                n,
                yearbuilt=2017 - age,
                structuretaxvaluedollarcnt=price / 2,
                **{AREA: area, VALUE: price},
            )
            for n, (area, age, price) in enumerate(fields)
        ]
        sales = [make_sale(n, n, logerror=math.sin(n)) for n in range(len(parcels))]
        return write_sources(tmp_path / name, parcels, sales), pd.DataFrame(
            parcels
        ).set_index("parcelid")

    splits = (
        defined("split_analysis_sets", create_sources("sound", homes["area"])[0])
        .to_pandas()
        .groupby("split")["parcelid"]
    )
    outlier_id = splits.get_group("train").min()
    source_dir, roll = create_sources(
        "spoilt", homes["area"].mask(homes["id"] == outlier_id, 99_999_999)
    )
    train, test = (roll.loc[splits.get_group(name)] for name in ("train", "test"))
    expected, full_fit = (
        high_precision_predictions(rows, roll, [AREA, "yearbuilt"], VALUE)
        for rows in (train, roll)
    )

    job_names = "evaluate_final_models evaluate_holdout holdout_errors_by_value predicted_vs_actual"
    with ThreadPoolExecutor(6) as pool:
        presets, holdout, binned, predictions, scored, fitted = pool.map(
            lambda name: to_pandas(JOBS[name](spark, source_dir)),
            [*job_names.split(), "score_property_roll", "polynomial_regression"],
        )
    train_rmse = presets.set_index("model")["rmse_tr"]
    assert (
        train_rmse["lr"]
        > train_rmse["poly"]
        == pytest.approx(rmse(train[VALUE], expected[train.index]), rel=1e-4)
    )
    test_rmse = rmse(test[VALUE], expected[test.index])
    binned = binned.query("preset == 'final'")
    assert holdout.set_index("preset")["rmse"]["final"] == pytest.approx(
        test_rmse, rel=1e-4
    )
    assert np.average(binned["rmse"] ** 2, weights=binned["n"]) == pytest.approx(
        test_rmse**2, rel=1e-3
    )
    for actual, reference in (
        (predictions.query("preset == 'final'"), expected),
        (scored, expected),
        (fitted, full_fit),
    ):
        actual = actual[actual["parcelid"] != outlier_id]
        np.testing.assert_allclose(
            actual["predicted"], reference[actual["parcelid"]], rtol=1e-3
        )
    assert fitted["predicted"].mean() == pytest.approx(roll[VALUE].mean(), rel=1e-4)
