"""Reconcile the pipeline layers and trace keys with invalid records across them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.jobs.customers import CustomerTables
from cupel.jobs.sales import SalesMart
from cupel.model import (
    CUSTOMER_HISTORY,
    CUSTOMER_LATEST,
    CUSTOMER_RULES,
    MONEY_SUM,
    ORDER,
    ORDER_RULES,
)
from cupel.operators.changes import (
    DELETE,
    last_truncate_sequence,
    get_latest_records,
    get_valid_changes,
)
from cupel.operators.history import START, build_candidate_versions
from cupel.operators.joins import build_bloom_filter, probably_in
from cupel.operators.quality import flag_invalid, is_valid, filter_valid
from cupel.operators.ranking import get_max_per_key
from cupel.operators.validation import (
    count_by_condition,
    union_with_labels,
    count_rows_per_layer,
)
from cupel.plans.inputs import to_validated_orders, read_file_orders, valid_orders
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input
from cupel.streaming.update import Update


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source and load, for reconciliation against upstream control totals."""
    sources = {
        "orders": "orders_raw",
        "file_lines": "landing_lines",
        "changes": "customer_feed",
    }
    tables = {
        column: read_input(spark, data_dir, name) for column, name in sources.items()
    }
    return count_rows_per_layer(tables, ["load_no"])


def reconcile_silver_gold(
    spark: SparkSession, data_dir: str, statuses: tuple[str, ...] = ("O", "F")
) -> DataFrame:
    """Build the silver and gold tables and reconcile their order counts for each status."""
    warehouse = Warehouse.scratch(spark, "reconciliation")
    customers = CustomerTables(
        warehouse, stream_input(spark, data_dir, "customer_feed")
    )
    orders = to_validated_orders(stream_input(spark, data_dir, "orders_raw"))
    read_stored_orders = partial(valid_orders, spark, data_dir)
    mart = SalesMart(warehouse, orders, customers.history, statuses, read_stored_orders)
    with Update(warehouse) as update:
        update.run(customers.history_flow())
        mart.advance(update)
    return mart.reconcile()


def trace_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count per layer for each order key with an invalid row.

    A row's feed and validity determine its layers, so one aggregation avoids building six tables.
    """
    flagged_df = flag_invalid(
        _read_combined_orders(spark, data_dir), ORDER_RULES, "_invalid"
    )
    is_from_file = F.col("_from_file")
    is_invalid = F.col("_invalid")
    layer_conditions = {
        "raw_rows": ~is_from_file,
        "bronze_rows": ~is_from_file & ~is_invalid,
        "file_rows": is_from_file,
        "union_rows": is_from_file | ~is_invalid,
        "quarantine_rows": is_from_file & is_invalid,
        "silver_rows": ~is_invalid,
    }
    return count_by_condition(flagged_df, ["o_orderkey"], layer_conditions).filter(
        "silver_rows < raw_rows + file_rows"
    )


def trace_bad_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed, SCD1 and SCD2 rows for each customer with any record missing a segment."""
    changes = read_input(spark, data_dir, "customer_feed")
    invalid_customers = (
        changes.filter(CUSTOMER_HISTORY.has_key)
        .groupBy("c_custkey")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_valid(CUSTOMER_RULES)).alias("failing_rows"),
            F.count_distinct(CUSTOMER_HISTORY.sequence).alias("scd2_rows"),
        )
        .filter("failing_rows > 0")
    )
    active_customers = get_latest_records(changes, replace(CUSTOMER_LATEST, values=()))
    is_active = F.col(CUSTOMER_LATEST.sequence).isNotNull().cast("long")
    return invalid_customers.join(active_customers, "c_custkey", "left").select(
        "c_custkey",
        "raw_rows",
        "failing_rows",
        is_active.alias("scd1_rows"),
        "scd2_rows",
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order keys in silver, with sales in excess of their highest-priced row."""
    is_from_file = F.col("_from_file")
    orders = filter_valid(_read_combined_orders(spark, data_dir), ORDER_RULES)
    # Find duplicate keys first, so that only those few orders are compared on all columns.
    duplicate_keys = orders.groupBy("o_orderkey").count().filter("count > 1")
    variants = count_by_condition(
        probably_in(
            orders, "o_orderkey", build_bloom_filter(duplicate_keys, "o_orderkey")
        ),
        ORDER.names,
        {"table_rows": ~is_from_file, "file_rows": is_from_file},
    )
    occurrence_count = (F.col("table_rows") + F.col("file_rows")).cast("decimal(14,0)")
    total_sales = F.sum(F.col("o_totalprice") * occurrence_count).cast(MONEY_SUM)
    return (
        variants.groupBy("o_orderkey")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.sum("file_rows").alias("file_rows"),
            F.count("*").alias("variants"),
            (total_sales - F.max("o_totalprice")).cast(MONEY_SUM).alias("excess_sales"),
        )
        .filter("table_rows + file_rows > 1")
    )


def scd1_scd2_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers removed from SCD1 that are current in SCD2 and so still join to orders."""
    changes = read_input(spark, data_dir, "customer_feed")
    truncated_at = last_truncate_sequence(
        get_valid_changes(changes, CUSTOMER_LATEST), CUSTOMER_LATEST.sequence
    )
    reason = F.when(F.col(START) <= truncated_at, "truncated").when(
        F.col(DELETE), "deleted"
    )
    removed_customers = (
        get_max_per_key(
            build_candidate_versions(changes, CUSTOMER_HISTORY),
            ["c_custkey"],
            [START, DELETE],
        )
        .select(
            "c_custkey", F.col(START).alias("last_change_at"), reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )
    sales = (
        valid_orders(spark, data_dir)
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.count("*").alias("order_rows"), F.sum("o_totalprice").alias("sales_sum"))
    )
    return removed_customers.join(sales, "c_custkey", "left").fillna(
        0, ["order_rows", "sales_sum"]
    )


def _read_combined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both order feeds and drop null keys. ``_from_file`` identifies each row's source."""
    table_feed = read_input(spark, data_dir, "orders_raw").select(*ORDER.names)
    orders = union_with_labels(
        {False: table_feed, True: read_file_orders(spark, data_dir)}, "_from_file"
    )
    return orders.filter("o_orderkey IS NOT NULL")
