"""Test sharing a single table scan across multiple model fits and searches."""

from unittest.mock import Mock

import pytest

from parcelworks.models import design
from parcelworks.models.spec import ModelSpec
from parcelworks.models.training import SharedPass, fit_models
from parcelworks.operators.splits import TEST, TRAIN, VALIDATE
from parcelworks.plans.value_study import run_value_study

SPECS = [
    ModelSpec.linear(["a"]),
    ModelSpec.lasso(["a", "b"], 0.01),
    ModelSpec.polynomial(["a", "b"], 3),
]


@pytest.fixture
def passes(monkeypatch):
    """Spy on reduce_blocks to count matrix factorization passes."""
    spy = Mock(wraps=design.reduce_blocks)
    monkeypatch.setattr(design, "reduce_blocks", spy)
    return spy


def make_split_df(spark, b="cos(3 * id)"):
    split_expr = f"array('{TRAIN}', '{TRAIN}', '{VALIDATE}', '{TEST}')[id % 4] AS split"
    return spark.range(400, numPartitions=2).selectExpr(
        split_expr, "sin(id) AS a", f"{b} AS b", "exp(a) + id % 7 AS y"
    )


def assert_same_fit(df, spec, splits, shared_pass):
    (shared_fit,), (standalone_fit,) = fit_models(
        df, [spec], "y", splits, shared_pass
    ), fit_models(df, [spec], "y", splits)
    assert shared_fit.model.plain_weights() == pytest.approx(
        standalone_fit.model.plain_weights(), rel=1e-9
    )
    for split in splits:
        actual = shared_fit.scores[split]
        expected = standalone_fit.scores[split]
        assert (actual.n, actual.rmse, actual.r2) == pytest.approx(
            (expected.n, expected.rmse, expected.r2), rel=1e-9
        )


def test_shared_pass_fits_match_standalone_fits(spark, passes):
    df = make_split_df(spark)
    shared_pass = SharedPass(df, SPECS, "y", (TRAIN, VALIDATE, TEST))
    for spec, eval_split in zip(SPECS, (TEST, VALIDATE, TEST)):
        assert_same_fit(df, spec, (TRAIN, eval_split), shared_pass)
    assert passes.call_count == 1 + len(SPECS)


def test_null_in_unused_feature_does_not_exclude_row(spark):
    df = make_split_df(spark, b="IF(id % 5 = 0, NULL, cos(3 * id))")
    assert_same_fit(
        df,
        SPECS[0],
        (TRAIN, TEST),
        SharedPass(df, SPECS[:2], "y", (TRAIN, VALIDATE, TEST)),
    )


def test_fit_falls_back_to_separate_pass_for_unshared_terms(spark):
    df = make_split_df(spark)
    assert_same_fit(
        df,
        SPECS[1],
        (TRAIN, TEST),
        SharedPass(df, SPECS[:1], "y", (TRAIN, VALIDATE, TEST)),
    )


def test_value_study_factorizes_once_for_models_and_once_for_baseline(
    spark, awkward_dir, tmp_path, passes
):
    for _ in range(2):
        assert (
            run_value_study(spark, awkward_dir, output_dir=str(tmp_path)).count() == 18
        )
        assert passes.call_count == 2
