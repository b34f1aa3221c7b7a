"""Data profiling to guide the design of quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.model import ORDER
from cupel.operators.profile import (
    compute_sigma_clipped_range,
    compute_distribution_drift,
    profile_columns,
)
from cupel.operators.sales import SEGMENT, STATUS, join_customers
from cupel.operators.sizing import ensure_size_estimate
from cupel.operators.sketches import (
    build_distinct_sketches,
    estimate_distinct,
    find_heavy_hitters,
    estimate_percentiles,
)
from cupel.operators.suggest import infer_rules, evaluate_candidate_rules
from cupel.operators.validation import union_with_labels
from cupel.plans.inputs import read_current_segments, valid_orders
from cupel.session import run_concurrently
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input

ID_COLUMNS = ("o_orderkey", "o_custkey", "c_custkey")
CATEGORICAL_COLUMNS = ("o_orderstatus", "o_orderpriority", "o_clerk", "o_shippriority")


def orders_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min and max of each order column per load."""
    return profile_columns(
        read_input(spark, data_dir, "orders_raw"), ["load_no"], ORDER.names
    )


def load_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's status, priority and clerk distribution drift from the first load."""
    return compute_distribution_drift(
        read_input(spark, data_dir, "orders_raw"), "load_no", CATEGORICAL_COLUMNS
    )


def approx_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per segment from stored per-load sketches."""
    keys = valid_orders(spark, data_dir).select("o_orderkey", "o_custkey", "load_no")
    orders = join_customers(
        keys,
        ensure_size_estimate(read_current_segments(spark, data_dir).drop("c_name")),
    )
    columns_by_alias = {"approx_customers": "o_custkey", "approx_orders": "o_orderkey"}
    sketches = save_as_table(
        Warehouse.scratch(spark, "segment_reach"),
        "segment_sketches",
        build_distinct_sketches(
            orders, ["load_no", SEGMENT], list(columns_by_alias.values())
        ),
        quality="gold",
    )
    distinct_counts = estimate_distinct(sketches, [SEGMENT], columns_by_alias)
    return distinct_counts.withColumnRenamed("row_count", "order_rows")


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, pcts: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate price percentiles of valid orders per status."""
    percentiles = estimate_percentiles(
        valid_orders(spark, data_dir), [STATUS], "o_totalprice", pcts
    )
    return percentiles.selectExpr(
        STATUS, "pct", "row_count AS order_rows", "value AS price"
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with roughly 0.5% or more of all orders, whose keys cause join skew."""
    orders = read_input(spark, data_dir, "orders_raw")
    return find_heavy_hitters(orders, "o_custkey", share=0.005, tolerance=0.001)


def price_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range per order priority after removing outliers by sigma clipping."""
    bounds = compute_sigma_clipped_range(
        valid_orders(spark, data_dir), ["o_orderpriority"], "o_totalprice"
    )
    return bounds.withColumnsRenamed(
        {"total_rows": "order_rows", "lower": "lower_price", "upper": "upper_price"}
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from the first order and customer loads and evaluate them on later loads.

    Each row is a candidate rule whose ``predicate`` can be used directly in a rule set.
    """

    def suggest_rules(dataset: str) -> DataFrame:
        df = read_input(spark, data_dir, dataset)
        is_first_load = F.col("load_no") == F.lit(df.agg(F.min("load_no")).first()[0])
        candidates = infer_rules(df.filter(is_first_load).drop("load_no"), ID_COLUMNS)
        return evaluate_candidate_rules(df, candidates, "load_no", is_first_load)

    order_rules, customer_rules = run_concurrently(
        spark,
        lambda: suggest_rules("orders_raw"),
        lambda: suggest_rules("customer_feed"),
    )
    return union_with_labels(
        {"orders_raw": order_rules, "customer_feed": customer_rules}, "dataset"
    )
