"""Plans that count, drop, quarantine, hold or repair rows that fail data quality rules."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from cupel.jobs.customers import CustomerTables
from cupel.jobs.orders import OrderTables, get_status_repair_exprs
from cupel.model import CUSTOMER_RULES, ORDER, ORDER_RULES, schema_of
from cupel.operators.joins import lookup_join
from cupel.operators.quality import (
    QUARANTINE_FLAG_COLUMN,
    Rules,
    flag_invalid,
    evaluate_quality_gate,
    filter_valid,
    compute_rule_metrics,
)
from cupel.operators.validation import union_with_labels, count_rows_per_layer
from cupel.plans.replay import land_all_files
from cupel.session import run_concurrently
from cupel.sinks.append import AppendTable
from cupel.sinks.snapshot import PartitionedTable, save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input
from cupel.streaming.dropped import DroppedRowsTable
from cupel.streaming.flows import drop_invalid_flow
from cupel.streaming.totals import RunningTotals
from cupel.streaming.update import (
    INSERT_DATE_COLUMN,
    Batch,
    Update,
    assert_caught_up,
    run_update,
)

# Examples of user-defined rules.
CUSTOM_RULES = {
    "has keys": "o_orderkey IS NOT NULL AND o_custkey IS NOT NULL",
    "clerk's desk": "o_clerk LIKE 'Desk-%'",
    "flag needs rush": "o_shippriority = 0 OR o_orderpriority IN ('1-RUSH', '2-FAST')",
    "recent": "o_orderdate >= DATE '2024-01-01'",
    "no large open": "NOT (o_orderstatus = 'O' AND o_totalprice > 50000)",
}

# Revised order rules that allow a zero price, cap the price and require a customer key.
REVISED_ORDER_RULES = {
    **ORDER_RULES,
    "Valid Order Price": "o_totalprice BETWEEN 0 AND 100000",
    "Has Buyer": "o_custkey IS NOT NULL",
}


def orders_quarantine_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid table orders and all file orders, flagging and quarantining invalid rows.

    Returns the staging table.
    """
    warehouse = Warehouse.scratch(spark, "quarantine")
    orders = OrderTables(warehouse)
    table_feed = filter_valid(stream_input(spark, data_dir, "orders_raw"), ORDER_RULES)
    loader = orders.loader(land_all_files(warehouse, data_dir))
    table_flow = orders.stage.flow_from(table_feed)
    file_flow = loader.flow(orders.stage.store)
    quarantine_flow = orders.quarantine_flow()
    with Update(warehouse) as update:
        update.run_branches([table_flow], [file_flow])
        update.run(quarantine_flow)
    assert_caught_up(warehouse, table_flow, file_flow, quarantine_flow)
    return orders.stage.table.read()


def customer_feed_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer changes with a null segment and rows still delivered downstream, per load."""
    warehouse = Warehouse.scratch(spark, "feed_warnings")
    view = CustomerTables(
        warehouse, stream_input(spark, data_dir, "customer_feed")
    ).checked
    key_schema = schema_of(load_no=IntegerType())
    metrics_schema = schema_of(passed_records=LongType(), failed_records=LongType())
    rule_totals = RunningTotals(
        warehouse, "checks_per_load", key_schema, metrics_schema
    )
    delivered_totals = RunningTotals(
        warehouse, "receipts_per_load", key_schema, schema_of(rows_delivered=LongType())
    )

    def count_rule_results(batch: Batch) -> None:
        rule_totals.add(
            batch.of(compute_rule_metrics(batch.rows, CUSTOMER_RULES, ["load_no"]))
        )

    def count_delivered_rows(batch: Batch) -> None:
        delivered_totals.add(
            batch.of(batch.rows.withColumn("rows_delivered", F.lit(1)))
        )

    run_update(warehouse, view.flow_into([count_rule_results, count_delivered_rows]))
    return (
        rule_totals.read()
        .join(delivered_totals.read(), "load_no")
        .drop(INSERT_DATE_COLUMN)
    )


def dropped_orders_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze table and return the dropped orders with their failed rules."""
    return _load_bronze(spark, data_dir, "dropped_orders").read()


def dropped_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the status of dropped orders and replay those that become valid into bronze.

    Returns all initially dropped orders with original and repaired status and a ``released`` flag.
    """
    dropped = _load_bronze(spark, data_dir, "order_repair")
    dropped.replay(get_status_repair_exprs())
    if released_count := dropped.replay(get_status_repair_exprs()):
        raise RuntimeError(f"A second replay released {released_count} orders")
    return (
        union_with_labels({True: dropped.released(), False: dropped.read()}, "released")
        .withColumns(
            {"original_status": F.col("o_orderstatus"), **get_status_repair_exprs()}
        )
        .select(*ORDER.names, "original_status", "released")
    )


def custom_rule_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = CUSTOM_RULES
) -> DataFrame:
    """Evaluate named SQL rules against the raw orders and return their metrics per load."""
    return compute_rule_metrics(
        read_input(spark, data_dir, "orders_raw"), rules, ["load_no"]
    )


def load_quality_gate(
    spark: SparkSession, data_dir: str, max_invalid_share: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Publish each load's valid rows, or hold the whole load if it exceeds the failure limit."""
    warehouse = Warehouse.scratch(spark, "load_gate")
    orders = read_input(spark, data_dir, "orders_raw")
    gate_results = evaluate_quality_gate(
        orders, ORDER_RULES, ["load_no"], max_invalid_share
    )
    gate_results = save_as_table(warehouse, "load_verdicts", gate_results)
    flagged = lookup_join(
        orders, gate_results.select("load_no", "published"), ["load_no"], "inner"
    )

    bronze = AppendTable(warehouse, "orders_bronze", orders.schema, quality="bronze")
    held = AppendTable(
        warehouse, "orders_held", orders.schema, comment="loads held at the gate"
    )
    run_concurrently(
        spark,
        lambda: bronze.append(
            filter_valid(flagged.filter("published"), ORDER_RULES), "gate"
        ),
        lambda: held.append(flagged.filter("NOT published"), "gate"),
    )
    row_counts = count_rows_per_layer(
        {"bronze_rows": bronze.read(), "held_rows": held.read()}, ["load_no"]
    )
    return gate_results.join(row_counts, "load_no", "left").fillna(
        0, ["bronze_rows", "held_rows"]
    )


def rule_change_backfill(
    spark: SparkSession, data_dir: str, new_rules: Rules = REVISED_ORDER_RULES
) -> DataFrame:
    """Revalidate staged orders against new rules and aggregate the quarantine transitions."""
    flagged = flag_invalid(read_input(spark, data_dir, "orders_raw"), ORDER_RULES)
    flagged = flagged.withColumn("was_quarantined", F.lit(None).cast("boolean"))
    staging = PartitionedTable(
        Warehouse.scratch(spark, "rule_change"),
        "orders_flagged",
        flagged.schema,
        partition_by=QUARANTINE_FLAG_COLUMN,
    )
    staging.replace(flagged, "old_rules")
    staged = staging.read().withColumn("was_quarantined", F.col(QUARANTINE_FLAG_COLUMN))
    staging.replace(flag_invalid(staged, new_rules), "new_rules")
    return (
        staging.read()
        .groupBy(
            "load_no",
            "was_quarantined",
            F.col(QUARANTINE_FLAG_COLUMN).alias("is_quarantined"),
        )
        .agg(F.count("*").alias("order_rows"), F.sum("o_totalprice").alias("sales_sum"))
    )


def _load_bronze(spark: SparkSession, data_dir: str, label: str) -> DroppedRowsTable:
    warehouse = Warehouse.scratch(spark, label)
    orders = stream_input(spark, data_dir, "orders_raw")
    bronze = OrderTables(warehouse).bronze
    dropped = DroppedRowsTable(bronze, orders.schema, ORDER_RULES)
    flow = drop_invalid_flow(orders, ORDER_RULES, bronze, dropped)
    run_update(warehouse, flow)
    assert_caught_up(warehouse, flow)
    return dropped
