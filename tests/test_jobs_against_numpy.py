"""Test jobs with no SQL equivalent against in-memory reference implementations or error bounds."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from parcelworks.definitions import list_statement_names
from parcelworks.jobs import JOBS
from parcelworks.models.spec import ModelSpec
from parcelworks.operators.outliers import TailQuantiles
from parcelworks.plans import model_selection
from parcelworks.plans.tables import AREA, ROLL, SALES, STRUCTURE_VALUE, VALUE
from tests import brute_force
from tests.made_up import make_home, make_sale, write_sources
from tests.support import assert_same_rows, defined, run_sql

TESTED_ELSEWHERE = {
    *list_statement_names(),
    "extract_from_database",
    "profile_csv_export",
    "run_logerror_study",
    "run_value_study",
}

# The study settings are duplicated here on purpose, so that changing them in the library fails a test.
LABEL = "prop_value"
FAMILIES = {
    "bl_mean": "baseline",
    "LinearRegression": "linear",
    "LassoLars": "lasso",
    "PolynomialFeature": "polynomial",
    "TweedieRegressor": "tweedie",
}
SIZE_FEATURES = "baths_s beds_s area_s rooms_s".split()
ALL_FEATURES = (
    "baths_s beds_s rooms_s area_s latitude_s longitude_s la_s ventura_s age_s".split()
)
SMALL_MODELS = {
    "lr": ModelSpec.linear(SIZE_FEATURES),
    "poly": ModelSpec.polynomial(["baths_s", "beds_s", "area_s"], 2),
    "lasso": ModelSpec.lasso(["beds_s", "area_s", "rooms_s"], 9),
    "tweedie": ModelSpec.tweedie(["beds_s", "area_s", "rooms_s"], power=1.75, alpha=4),
}
FINAL_MODELS = {
    "lr": ModelSpec.linear(ALL_FEATURES),
    "poly": ModelSpec.polynomial(
        "beds_s area_s latitude_s longitude_s la_s ventura_s age_s".split(), 4
    ),
    "lasso": ModelSpec.lasso(ALL_FEATURES, 1),
}
SELECTED_MODELS = {"small": SMALL_MODELS["poly"], "final": FINAL_MODELS["poly"]}
GLM_SETTINGS = [
    f"{power}alpha={alpha}"
    for power in ("", "power=1.75,", "power=2,")
    for alpha in (1, 4, 9)
]
LINEAR_FEATURES = [
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    AREA,
    "latitude",
    "longitude",
    "yearbuilt",
]
TWEEDIE_FEATURES = ["bedroomcnt", AREA, "roomcnt"]
TAIL_TRIM_STAGES = [
    TailQuantiles("logerror", 0.005, 0.99),
    TailQuantiles(VALUE, upper=0.98),
    TailQuantiles(STRUCTURE_VALUE, upper=0.9965),
]


class StudyResults:
    """Job results for one source directory, plus reference tables built from the SQL definitions."""

    def __init__(self, spark, source_dir, executor):
        self.source_dir = source_dir
        self.results = {
            name: executor.submit(lambda job: job(spark, source_dir).toArrow(), job)
            for name, job in JOBS.items()
            if name not in TESTED_ELSEWHERE
        }
        self.roll, self.sales = (
            run_sql(f"FROM {name}", source_dir).to_pandas() for name in (ROLL, SALES)
        )
        self.homes = self.defined("split_analysis_sets")
        self.sets = dict(list(self.defined("build_model_table").groupby("split")))

    def defined(self, name):
        return defined(name, self.source_dir).to_pandas()

    def run(self, name):
        return self.results[name].result().to_pandas()

    def rows(self, name):
        return [row.values() for row in self.results[name].result().to_pylist()]

    def predictor(self, spec):
        return brute_force.predictor(self.sets["train"], spec, LABEL)

    def assert_scores(self, spec, **scores_by_split):
        """Assert that each split's (rmse, r2) matches the reference to the report's precision."""
        predict = self.predictor(spec)
        for split, (rmse, r2) in scores_by_split.items():
            expected = brute_force.rmse_and_r2(
                self.sets[split][LABEL], predict(self.sets[split])
            )
            assert rmse == pytest.approx(expected[0], abs=0.0051, rel=1e-7), spec
            assert r2 == pytest.approx(expected[1], abs=0.000051, rel=1e-6), spec

    def roll_valuations(self, spec):
        train = build_model_inputs(
            self.homes.query("split == 'train'").merge(self.roll[["parcelid", "fips"]])
        )
        scaled = (build_model_inputs(self.roll) - train.min()) / (
            train.max() - train.min()
        )
        return pd.Series(self.predictor(spec)(scaled), self.roll["parcelid"])


def build_model_inputs(parcels):
    fips = parcels["fips"].where(parcels["fips"].isin([6037, 6059, 6111]))
    source_columns = {
        "baths_s": "bathroomcnt",
        "beds_s": "bedroomcnt",
        "area_s": AREA,
        "latitude_s": "latitude",
        "longitude_s": "longitude",
    }
    return pd.DataFrame(
        {name: parcels[source] for name, source in source_columns.items()}
    ).assign(
        la_s=(fips == 6037) + 0 * fips,
        ventura_s=(fips == 6111) + 0 * fips,
        age_s=2017 - parcels["yearbuilt"],
    )


def parse_model_spec(row):
    features = () if row.features == "None" else tuple(row.features.split(","))
    raw_params = dict(
        param.split("=") for param in row.params.split(",") if param != "None"
    )
    params = {
        name: int(value) if name == "degree" else float(value)
        for name, value in raw_params.items()
    }
    return ModelSpec(FAMILIES[row.model], features, **params)


def assert_quantile_within_rank_error(values, estimate, probability, rank_error):
    non_null = values.dropna()
    assert (non_null < estimate).sum() <= (probability + rank_error) * len(non_null) + 1
    assert (non_null <= estimate).sum() >= (probability - rank_error) * len(
        non_null
    ) - 1


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-2)


@pytest.fixture(
    scope="module",
    params=["awkward_dir", pytest.param("sample_dir", marks=pytest.mark.exhaustive)],
)
def study(spark, request):
    with ThreadPoolExecutor(4) as executor:
        yield StudyResults(spark, request.getfixturevalue(request.param), executor)
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "features", "settings"),
    [
        ("model_search", ALL_FEATURES, ["alpha=1"]),
        ("model_search_glm", SIZE_FEATURES, GLM_SETTINGS),
    ],
)
def test_model_search_scores_all_candidates(study, name, features, settings):
    report = study.run(name)
    subsets = [
        ",".join(subset)
        for size in range(1, 10)
        for subset in itertools.combinations(features, size)
    ]
    candidates = [
        ("None", "None"),
        *itertools.product(subsets, ["None", "degree=2", *settings]),
    ]
    assert sorted(zip(report["features"], report["params"])) == sorted(candidates)
    for row in report.itertuples():
        study.assert_scores(
            parse_model_spec(row),
            train=(row.rmse_tr, row.r2_tr),
            validate=(row.rmse_v, row.r2_v),
        )


def test_best_models_have_lowest_validation_rmse(study):
    min_rmse = study.run("model_search").groupby("model")["rmse_v"].min()
    best_models = study.run("select_best_models")
    assert dict(zip(best_models["model"], best_models["rmse_v"])) == pytest.approx(
        min_rmse.to_dict(), rel=1e-7
    )
    for row in best_models.itertuples():
        study.assert_scores(
            parse_model_spec(row),
            validate=(row.rmse_v, row.r2_v),
            test=(row.rmse_t, row.r2_t),
        )


@pytest.mark.parametrize(
    ("name", "presets"),
    [("evaluate_small_models", SMALL_MODELS), ("evaluate_final_models", FINAL_MODELS)],
)
def test_preset_model_scores_match_reference(study, name, presets):
    report = study.run(name)
    assert sorted(report["model"]) == sorted(presets)
    for row in report.itertuples():
        study.assert_scores(
            presets[row.model],
            train=(row.rmse_tr, row.r2_tr),
            validate=(row.rmse_v, row.r2_v),
        )


def test_presets_are_selected_by_name(spark, small_dir):
    assert model_selection.evaluate_small_models(spark, small_dir, "lasso").select(
        "model"
    ).collect() == [("lasso",)]
    with pytest.raises(ValueError, match="lr, poly, lasso"):
        model_selection.evaluate_final_models(spark, small_dir, "tweedie")


def test_holdout_scores_match_reference(study):
    report = study.run("evaluate_holdout")
    assert report["n"].tolist() == [len(study.sets["test"])] * 2
    for row in report.itertuples():
        study.assert_scores(SELECTED_MODELS[row.preset], test=(row.rmse, row.r2))


def test_holdout_predictions_and_binned_errors_match_reference(study):
    test = study.sets["test"].sort_values("parcelid")
    labels = test[LABEL]
    bins = ((labels - labels.min()) * 20 // (labels.max() - labels.min())).clip(
        upper=19
    )
    predictions = study.run("predicted_vs_actual")
    binned = study.run("holdout_errors_by_value")
    for preset, spec in SELECTED_MODELS.items():
        expected_rows = test[["parcelid"]].assign(
            actual=labels, predicted=study.predictor(spec)(test), baseline=labels.mean()
        )
        assert_close(
            predictions[predictions["preset"] == preset].sort_values("parcelid")[
                expected_rows.columns
            ],
            expected_rows,
        )

        rmse = (
            expected_rows[["predicted", "baseline"]]
            .sub(labels, axis=0)
            .pow(2)
            .groupby(bins)
            .mean()
            ** 0.5
        )
        means = expected_rows[["actual", "predicted"]].groupby(bins).mean()
        expected_bins = pd.concat(
            [labels.groupby(bins).size().rename("n"), means, rmse], axis=1
        ).reset_index()
        assert_close(
            binned[binned["preset"] == preset]
            .sort_values("bin")
            .drop(columns="preset"),
            expected_bins,
        )


def test_property_roll_predictions_match_reference(study):
    expected = study.roll_valuations(SELECTED_MODELS["final"])
    actual = study.run("score_property_roll").set_index("parcelid")
    assert len(actual) == len(expected)
    assert_close(actual.loc[expected.index], np.c_[study.roll[VALUE], expected])


def test_streaming_sales_predictions_match_reference(study):
    actual = study.run("stream_score_sales").sort_values("transaction_id")
    sales = study.sales.drop_duplicates("id").sort_values("id")
    assert (
        actual[["transaction_id", "parcelid"]].values.tolist()
        == sales[["id", "parcelid"]].values.tolist()
    )
    assert_close(
        actual["predicted"],
        study.roll_valuations(SELECTED_MODELS["small"]).reindex(sales["parcelid"]),
    )


def test_logerror_model_scores_match_reference(study):
    features = [VALUE, "yearbuilt", AREA]
    homes = study.homes.copy()
    is_train = homes["split"] == "train"
    homes[features] = (homes[features] - homes[is_train][features].mean()) / homes[
        is_train
    ][features].std(ddof=0)
    specs = {
        "baseline": ModelSpec.baseline(),
        "lr": ModelSpec.linear(features),
        "poly": ModelSpec.polynomial(features, 2),
    }
    expected = []
    for name, spec in specs.items():
        predict = brute_force.predictor(homes[is_train], spec, "logerror")
        for split, rows in homes.query("split != 'test'").groupby("split"):
            expected.append(
                (
                    name,
                    split,
                    len(rows),
                    *brute_force.rmse_and_r2(rows["logerror"], predict(rows)),
                )
            )
    assert_same_rows(study.rows("logerror_model_comparison"), expected)


@pytest.mark.parametrize(
    ("name", "specs"),
    [
        ("linear_regression", [ModelSpec.linear(LINEAR_FEATURES)]),
        (
            "lasso_regression",
            [
                ModelSpec.lasso(LINEAR_FEATURES, alpha)
                for alpha in (1, 9, 100, 1e3, 1e4)
            ],
        ),
        (
            "tweedie_regression",
            [
                ModelSpec.tweedie(TWEEDIE_FEATURES, power, 4)
                for power in (0, 1, 1.75, 2)
            ],
        ),
    ],
)
def test_full_roll_coefficients_match_reference(study, name, specs):
    features = list(specs[0].features)
    parcels = study.roll[[VALUE, *features]].dropna()
    if name == "tweedie_regression":
        parcels = parcels[parcels[VALUE] > 0]
    scaled = ((parcels - parcels.min()) / (parcels.max() - parcels.min())).assign(
        label=parcels[VALUE]
    )
    expected = np.concatenate(
        [brute_force.coefficients(scaled, spec, "label") for spec in specs]
    )

    report = study.run(name)
    assert report["term"].tolist() == ["intercept", *features] * len(specs)
    assert (report["n"] == len(parcels)).all()
    np.testing.assert_allclose(report["weight"], expected, rtol=1e-7)


def test_full_roll_polynomial_predictions_match_reference(study):
    parcels = (
        build_model_inputs(study.roll)
        .drop(columns="baths_s")
        .join(study.roll[["parcelid", VALUE]])
        .dropna()
    )
    scaled = ((parcels - parcels.mean()) / parcels.std()).assign(label=parcels[VALUE])
    expected = brute_force.predictor(scaled, SELECTED_MODELS["final"], "label")(scaled)
    actual = study.run("polynomial_regression").set_index("parcelid")
    assert len(actual) == len(parcels)
    assert_close(actual.loc[parcels["parcelid"]], np.c_[parcels[VALUE], expected])


def test_iterative_trimming_matches_reference(study):
    expected = brute_force.trim_iteratively(
        study.sales["logerror"].dropna().to_numpy(),
        TailQuantiles("logerror", 0.001, 0.999),
    )
    for column in (VALUE, STRUCTURE_VALUE):
        expected += brute_force.trim_iteratively(
            study.roll[column].dropna().to_numpy(), TailQuantiles(column, upper=0.999)
        )
    assert_same_rows(study.rows("trim_until_shape_holds"), expected)


def test_approx_quantiles_are_within_rank_error(study):
    report = study.run("approx_quantiles")
    assert len(report) == 26 * 7
    for row in report.itertuples():
        assert row.n == study.roll[row.column_name].count()
        assert_quantile_within_rank_error(
            study.roll[row.column_name], row.quantile_value, row.probability, 0.001
        )


def test_approx_trim_thresholds_are_within_rank_error(study):
    sales = study.defined("sales_with_parcels")
    for row, stage in zip(
        study.run("approx_trim_outliers").itertuples(), TAIL_TRIM_STAGES, strict=True
    ):
        values = sales[stage.column]
        assert (row.column_name, row.rows_in) == (stage.column, len(sales))
        assert_quantile_within_rank_error(values, row.upper_cut, stage.upper, 0.0005)
        if stage.lower:
            assert_quantile_within_rank_error(
                values, row.lower_cut, stage.lower, 0.0005
            )
        sales = sales[(values < row.upper_cut) & ~(values <= row.lower_cut)]
        assert row.rows_out == len(sales)
    assert sorted(study.run("approx_trimmed_sales")["id"]) == sorted(sales["id"])


def test_approx_spearman_matrix_is_close_to_exact(study):
    report = study.run("approx_spearman_matrix")
    complete_rows = study.roll[
        sorted({*report["column_name"], *report["other_column"]})
    ].dropna()
    exact = complete_rows.rank().corr()
    assert len(report) == 45 and (report["column_name"] < report["other_column"]).all()
    for row in report.itertuples():
        assert (
            row.n == len(complete_rows)
            and abs(row.r - exact.at[row.column_name, row.other_column]) < 0.01
        )


def test_stable_split_approximates_target_fractions_per_county(study):
    parcels = study.run("approx_stable_split").merge(study.roll, validate="1:1")
    assert len(parcels) == len(study.roll)
    for _, county in parcels.groupby("fips"):
        for split, fraction in {"train": 0.6, "validate": 0.2, "test": 0.2}.items():
            expected = len(county) * fraction
            assert (
                abs((county["split"] == split).sum() - expected)
                <= 5 * (expected * (1 - fraction)) ** 0.5 + 1
            )


def test_home_cluster_assignments_and_statistics(study):
    features = [f"{name}_s" for name in ("latitude", "longitude", "age", AREA)]
    homes = (
        study.run("cluster_homes")
        .merge(study.defined("standardize_analysis_sets"))
        .merge(study.homes)
    )
    centroids = np.stack(homes.groupby("cluster")["centre"].first())
    distances = np.linalg.norm(homes[features].to_numpy()[:, None] - centroids, axis=2)
    assert len(homes) == len(study.homes) and len(centroids) == 8
    assert homes["cluster"].tolist() == distances.argmin(axis=1).tolist()

    train = homes.query("split == 'train'")
    clusters = train.groupby("cluster")
    assert np.linalg.norm(clusters[features].mean() - centroids, axis=1).max() <= 0.01
    errors = clusters["logerror"]
    t_stats = (errors.mean() - train["logerror"].mean()) / errors.sem()
    np.testing.assert_allclose(
        homes[["le_mean", "t_test_t"]],
        np.c_[errors.mean(), t_stats][homes["cluster"]],
        rtol=1e-7,
    )


def test_trend_bands_match_bootstrap_intervals(study):
    train = study.homes.query("split == 'train'")
    rng = np.random.default_rng(0)
    bands = dict(
        list(study.run("value_trend_bands").sort_values("point").groupby("variable"))
    )
    assert sorted(bands) == ["age", AREA, "roomcnt"]
    for name, band in bands.items():
        x, y = train[name].to_numpy(), train[VALUE].to_numpy()
        grid = np.linspace(x.min(), x.max(), 100)
        assert_close(
            band[["x", "fitted"]], np.c_[grid, np.polyval(np.polyfit(x, y, 1), grid)]
        )
        bootstrap_fits = [
            np.polyval(np.polyfit(x[idx], y[idx], 1), grid)
            for idx in rng.choice(len(x), (3_000, len(x)))
        ]
        bounds = np.quantile(bootstrap_fits, [0.005, 0.06, 0.94, 0.995], axis=0)
        assert (
            band["band_low"].between(*bounds[:2]).all()
            and band["band_high"].between(*bounds[2:]).all()
        )


def test_pruned_table_preserves_acquired_values(study):
    pruned = study.run("pruned_single_unit_table").set_index("parcelid").sort_index()
    summary = study.defined("prune_single_unit_properties")
    dropped_columns = list(pruned.pop("dropped_columns").iloc[0])
    retained = pruned.drop(columns=dropped_columns)
    assert pruned.index.tolist() == sorted(summary["parcelid"]) and set(
        summary["num_columns"]
    ) == {retained.shape[1]}
    assert pruned[dropped_columns].isna().all(axis=None)
    acquired = study.defined("acquire_properties").set_index("parcelid")
    pd.testing.assert_frame_equal(
        retained, acquired.loc[retained.index, retained.columns], check_dtype=False
    )


def test_wide_tables_match_compact_representations(study):
    indicators = study.run("one_hot_table").set_index("parcelid").iloc[:, 25:]
    for row in study.defined("one_hot_encode").itertuples():
        hot_indices = np.flatnonzero(indicators.loc[row.parcelid])
        assert list(hot_indices) == list(row.hot_positions) and list(
            indicators.columns[hot_indices]
        ) == list(row.hot_names)

    pruned = study.run("pruned_roll").set_index("parcelid").sort_index()
    assert pruned.index.tolist() == sorted(
        study.defined("handle_missing_values")["parcelid"]
    )
    pd.testing.assert_frame_equal(
        pruned,
        study.roll.set_index("parcelid").loc[pruned.index, pruned.columns],
        check_dtype=False,
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    ("name", "size"),
    {
        "model_search_glm": 166,
        "select_best_models": 4,
        "evaluate_final_models": 3,
        "evaluate_holdout": 2,
        "holdout_errors_by_value": 0,
        "logerror_model_comparison": 0,
        "score_property_roll": 0,
        "stream_score_sales": 0,
        "lasso_regression": 0,
        "tweedie_regression": 0,
        "polynomial_regression": 0,
        "trim_until_shape_holds": 3,
        "approx_quantiles": 182,
        "approx_trim_outliers": 3,
        "approx_spearman_matrix": 45,
        "run_logerror_study": 9,
        "run_value_study": 18,
        "cluster_homes": 0,
        "value_trend_bands": 0,
        "pruned_single_unit_table": 0,
    }.items(),
)
def test_row_count_on_empty_input(spark, empty_dir, name, size):
    assert len(JOBS[name](spark, empty_dir).collect()) == size


def test_holdout_rows_are_reported_without_training_data(spark, tmp_path):
    # Outlier trimming leaves one of these five homes, and a single row is assigned to the test split.
    parcels = [
        make_home(i, taxvaluedollarcnt=1e5 * i, structuretaxvaluedollarcnt=1e4 * i)
        for i in range(5)
    ]
    source_dir = write_sources(
        tmp_path, parcels, [make_sale(i, i, logerror=i / 10) for i in range(5)]
    )
    assert_same_rows(
        JOBS["evaluate_holdout"](spark, source_dir).collect(),
        [(name, 1, None, None) for name in SELECTED_MODELS],
    )
    assert_same_rows(
        JOBS["predicted_vs_actual"](spark, source_dir).collect(),
        [(name, 1, 1e5, None, 1e5) for name in SELECTED_MODELS],
    )
