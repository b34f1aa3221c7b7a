"""Join orders to current, point-in-time and late-arriving customer records."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import is_true
from cupel.jobs.customers import CustomerTables
from cupel.jobs.late_customers import LateCustomerSilverTable
from cupel.jobs.sales import SilverTable
from cupel.jobs.star import CUSTOMER_SK, SalesStar
from cupel.model import CUSTOMER_HISTORY, MONEY_SUM, ORDER_RULES
from cupel.operators.history import START, join_as_of_day
from cupel.operators.quality import filter_valid
from cupel.operators.sales import SEGMENT
from cupel.operators.validation import union_with_labels
from cupel.plans.inputs import (
    RUN_TIME,
    SEGMENT_HISTORY,
    to_validated_orders,
    valid_orders,
)
from cupel.plans.replay import THREE_DELIVERIES, SourceReplay
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input
from cupel.streaming.update import assert_caught_up, run_update


def orders_silver_stream(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Build the customer history, then stream valid, customer-enriched orders into silver."""
    warehouse = Warehouse.scratch(spark, "silver")
    customers = CustomerTables(
        warehouse, stream_input(spark, data_dir, "customer_feed")
    )
    orders = to_validated_orders(stream_input(spark, data_dir, "orders_raw"))
    silver = SilverTable(warehouse, orders.schema, customers.history)
    read_stored_orders = partial(valid_orders, spark, data_dir)
    flows = customers.history_flow(), silver.flow_from(orders, read_stored_orders)
    run_update(warehouse, *flows, run_time=run_time)
    assert_caught_up(warehouse, *flows)
    return silver.read()


def silver_late_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in two updates, then backfill late customers and return the newly matched rows."""
    replay = SourceReplay(spark, data_dir, "late_customers")
    customers = CustomerTables(replay.warehouse, replay.stream("customer_feed"))
    silver = LateCustomerSilverTable(replay.warehouse, customers.history)
    flows = customers.history_flow(), silver.flow_from(
        to_validated_orders(replay.stream("orders_raw"))
    )
    for _ in replay:
        run_update(replay.warehouse, *flows)
    silver.match_waiting()
    return silver.matched_late().select(
        "o_orderkey", "o_custkey", "o_totalprice", "c_name", SEGMENT, START
    )


def orders_asof_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders with their customer's point-in-time and current segments.

    The point-in-time segment is looked up as of the start of the order date.
    """
    columns = ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"]
    orders = valid_orders(spark, data_dir).select(*columns)
    changes = read_input(spark, data_dir, "customer_feed")
    enriched_orders = join_as_of_day(
        orders, ["o_custkey"], "o_orderdate", changes, SEGMENT_HISTORY, [SEGMENT]
    )
    return enriched_orders.select(
        *columns,
        F.col("then")[START].alias("version_start_at"),
        F.col("then")[SEGMENT].alias("segment_then"),
        F.col("now")[SEGMENT].alias("segment_now"),
    )


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a customer dimension and order facts over three updates, handling late changes.

    Returns a snapshot per update of every dimension row with its order count and total sales.
    """
    replay = SourceReplay(spark, data_dir, "star_schema", THREE_DELIVERIES)
    orders = filter_valid(replay.stream("orders_raw"), ORDER_RULES)
    star = SalesStar(replay.warehouse, orders, replay.stream("customer_feed"))
    snapshots = {}
    for update_no in replay:
        star.update()
        dim_customers = star.customers.read().select(
            CUSTOMER_SK, "c_custkey", START, SEGMENT
        )
        sales = (
            star.facts.read()
            .groupBy(CUSTOMER_SK)
            .agg(
                F.count("*").alias("order_rows"),
                F.sum("o_totalprice").alias("sales_sum"),
            )
        )
        snapshots[update_no] = dim_customers.join(sales, CUSTOMER_SK, "left")
    return union_with_labels(snapshots, "update_no").fillna(
        0, ["order_rows", "sales_sum"]
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate, per customer, valid orders loaded while the customer had no change record."""
    first_customer_loads = (
        read_input(spark, data_dir, "customer_feed")
        .filter(CUSTOMER_HISTORY.is_usable)
        .groupBy(F.col("c_custkey").alias("o_custkey"))
        .agg(F.min("load_no").alias("first_known_load"))
    )
    # Pre-aggregate so the join gets one row per customer and load, regardless of order volume.
    totals_per_load = (
        valid_orders(spark, data_dir)
        .groupBy("o_custkey", "load_no")
        .agg(F.count("*").alias("_rows"), F.sum("o_totalprice").alias("_sales"))
    )
    return (
        totals_per_load.join(first_customer_loads, "o_custkey", "left")
        .filter(~is_true("first_known_load <= load_no"))
        .groupBy("o_custkey")
        .agg(
            F.sum("_rows").alias("orphan_rows"),
            F.sum("_sales").cast(MONEY_SUM).alias("orphan_sales"),
            F.min("load_no").alias("first_order_load"),
            F.min("first_known_load").alias("first_known_load"),
        )
    )
