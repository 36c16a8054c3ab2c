"""Test that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelworks.definitions import list_statement_names
from parcelworks.jobs import JOBS
from parcelworks.sources.scratch import scratch_scope
from tests.support import assert_same_table, defined, get_physical_plan, to_pandas

PROPERTY_JOBS = sorted(
    (JOBS.keys() & list_statement_names()) - {"latest_order_t_tests"}
)
MAIN_JOBS = (
    "wrangle_properties",
    "zip_logerror_t_tests",
    "spearman_test",
    "outlier_fences",
)

CASES = [
    *(("awkward_dir", name) for name in PROPERTY_JOBS),
    ("sample_dir", "latest_order_t_tests"),
    *(
        pytest.param(
            source, name, marks=() if name in MAIN_JOBS else pytest.mark.exhaustive
        )
        for source in ("sample_dir", "empty_dir")
        for name in PROPERTY_JOBS
    ),
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@scratch_scope()
def compare(spark, source_dir, name):
    result = JOBS[name](spark, source_dir)
    expected = defined(name, source_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name == "correlation_ranking":
        # Correlations that differ only by rounding error may be ranked in either order.
        for _, ranking in (
            to_pandas(result).sort_values("position").groupby("column_name")
        ):
            assert ranking["position"].tolist() == list(range(1, 20))
            assert ranking["r"].fillna(-2).is_monotonic_decreasing
        result = result.drop("position")
        expected = expected.drop_columns("position")
    assert_same_table(result, expected)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases on four threads, which also verifies that jobs can share a SparkSession."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as executor:
        yield {
            (case["source"], case["name"]): executor.submit(
                compare, spark, request.getfixturevalue(case["source"]), case["name"]
            )
            for case in cases
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("source", "name"), CASES)
def test_job_matches_sql_definition(comparisons, source, name):
    comparisons[source, name].result()
