"""Silver and gold business logic: enrich orders with customer data and aggregate sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.model import MONEY_SUM
from cupel.operators.joins import lookup_join

STATUS, SEGMENT = "o_orderstatus", "c_mktsegment"


def join_customers(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left join orders to customers. Customer columns are null for unmatched orders."""
    return lookup_join(orders_df, customers_df, {"o_custkey": "c_custkey"})


def sales_measures() -> list[Column]:
    """Return the ``orders_count`` (non-null keys) and ``sales_sum`` (all orders) aggregates."""
    return [
        F.count("o_orderkey").alias("orders_count"),
        F.sum("o_totalprice").alias("sales_sum"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregates that roll up the sales measures from a finer grain."""
    return [
        F.sum("orders_count").alias("orders_count"),
        F.sum("sales_sum").cast(MONEY_SUM).alias("sales_sum"),
    ]


def aggregate_sales(orders_df: DataFrame, *by: Column | str) -> DataFrame:
    return orders_df.groupBy(*by).agg(*sales_measures())


def aggregate_customer_sales(
    orders_df: DataFrame,
    customers_df: DataFrame,
    by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Aggregate sales per customer and ``by`` columns, then join the customer attributes.

    Aggregating before the join avoids skew from customers with many orders.
    """
    totals_df = aggregate_sales(orders_df, "o_custkey", *by)
    return totals_df.join(customers_df, F.col("o_custkey") == F.col("c_custkey"), how)


def aggregate_segment_sales(
    orders_df: DataFrame, customers_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales per ``by`` and market segment. Unmatched orders get a null segment."""
    customer_sales_df = aggregate_customer_sales(
        orders_df, customers_df.select("c_custkey", SEGMENT), by
    )
    return customer_sales_df.groupBy(*by, SEGMENT).agg(*rollup_measures())
