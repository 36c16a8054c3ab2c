"""The ZIP code analysis applied to a retail schema, as an example of using the operators on other data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.functions.scalars import is_in_year
from parcelworks.operators.joins import join_code_descriptions
from parcelworks.operators.latest import get_latest_per_key
from parcelworks.operators.outliers import TailQuantiles, trim_tails
from parcelworks.operators.t_tests import group_t_tests
from parcelworks.sources.parquet import read_table
from parcelworks.sources.scratch import cached

_PRICE_TAILS = TailQuantiles("price", lower=0.005, upper=0.99)


def latest_order_t_tests(
    spark: SparkSession, source_dir: str, year: int = 1997
) -> DataFrame:
    """For each nation, test the mean price of its customers' latest orders against the overall mean."""
    orders, customers, nations = (
        read_table(spark, source_dir, table)
        for table in ("orders", "customer", "nation")
    )
    orders_in_year = (
        orders.filter(is_in_year(orders, "o_orderdate", year))
        .selectExpr(
            "o_custkey AS customer",
            "o_orderdate",
            "o_orderkey",
            "o_totalprice AS price",
        )
        .filter("customer IS NOT NULL")
    )
    latest_orders = get_latest_per_key(
        orders_in_year, "customer", ["o_orderdate", "o_orderkey"]
    )
    finite_prices = latest_orders.filter("abs(price) < double('inf')").select(
        "customer", "price"
    )
    customer_nations = customers.selectExpr(
        "c_custkey AS customer", "c_nationkey AS nation"
    )
    nation_names = nations.selectExpr("n_nationkey AS nation", "n_name")

    with cached(finite_prices):
        trimmed_df = trim_tails(finite_prices, [_PRICE_TAILS]).join(
            customer_nations, "customer", "left"
        )
        test_results = group_t_tests(
            join_code_descriptions(trimmed_df, {"nation": nation_names}),
            "n_name",
            "price",
        )
    return test_results.withColumnsRenamed({"n": "num_orders", "mean": "mean_price"})
