"""Plans for the SCD Type 1 customer table and for auditing its CDC feed."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import run_timestamp
from cupel.jobs.customers import CustomerTables, find_invalid_changes
from cupel.model import CUSTOMER, CUSTOMER_ATTRIBUTES, CUSTOMER_HISTORY, CUSTOMER_LATEST
from cupel.operators.change_audit import (
    lateness_by_load,
    net_changes_by_load,
    find_sequence_conflicts,
)
from cupel.operators.changes import (
    TRUNCATE,
    compact_changes,
    get_latest_records,
    diff_snapshot,
    get_valid_changes,
)
from cupel.operators.history import END
from cupel.operators.validation import union_with_labels
from cupel.plans.inputs import RUN_TIME
from cupel.plans.replay import THREE_DELIVERIES, SourceReplay
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input
from cupel.streaming.dimensions import Scd1PartialUpdateTable
from cupel.streaming.update import run_update

CUSTOMER_PATCHES = replace(CUSTOMER_LATEST, values=CUSTOMER_ATTRIBUTES)


def customer_scd1_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the SCD Type 1 table over three updates and return the table."""
    replay = SourceReplay(spark, data_dir, "latest_customers", THREE_DELIVERIES)
    customers = CustomerTables(replay.warehouse, replay.stream("customer_feed"))
    flow = customers.flow_into(customers.latest)
    for _ in replay:
        run_update(replay.warehouse, flow)
    return customers.latest.read()


def scd1_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply partial updates to an SCD Type 1 table; nulls leave stored values unchanged."""
    replay = SourceReplay(spark, data_dir, "patched_customers")
    changes = replay.stream("customer_feed")
    table = Scd1PartialUpdateTable(
        replay.warehouse, "customer_patched", CUSTOMER_PATCHES, changes.schema
    )
    for _ in replay:
        run_update(replay.warehouse, table.flow_from(changes))
    return table.read()


def dual_scd_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both SCD tables from one stream and report their metrics after each of three updates."""
    replay = SourceReplay(spark, data_dir, "both_dimensions", THREE_DELIVERIES)
    customers = CustomerTables(replay.warehouse, replay.stream("customer_feed"))
    flow = customers.flow_into(customers.latest, customers.history)
    metrics = {}
    for update_no in replay:
        changes_read = F.lit(run_update(replay.warehouse, flow).rows_read(flow)).cast(
            "long"
        )
        scd1 = customers.latest.read().select("c_acctbal")
        scd2 = customers.history.read().select(END)
        is_scd1 = F.col("_type") == 1
        metrics[update_no] = union_with_labels({1: scd1, 2: scd2}, "_type").agg(
            changes_read.alias("changes_read"),
            F.count_if(is_scd1).alias("scd1_rows"),
            F.sum("c_acctbal").alias("scd1_balance"),
            F.count_if(~is_scd1).alias("scd2_rows"),
            F.count_if(~is_scd1 & F.col(END).isNull()).alias("scd2_open_rows"),
        )
    return union_with_labels(metrics, "update_no")


def cdc_rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save changes with a null key or timestamp, recording which tables reject them."""
    rejected = find_invalid_changes(read_input(spark, data_dir, "customer_feed"))
    return save_as_table(
        Warehouse.scratch(spark, "rejects"), "customer_rejected", rejected
    )


def cdc_feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the minimal feed a new consumer needs to build the same SCD Type 1 table.

    Deletes and the latest truncate are kept as tombstones to guard against late-arriving changes.
    """
    feed = CUSTOMER_LATEST
    compacted = compact_changes(
        get_valid_changes(read_input(spark, data_dir, "customer_feed"), feed), feed
    )
    null_on_truncate = {
        name: F.when(~F.col(TRUNCATE), F.col(name)) for name in CUSTOMER_ATTRIBUTES
    }
    return save_as_table(
        Warehouse.scratch(spark, "compaction"),
        "customer_feed_compacted",
        compacted.withColumns(null_on_truncate).select(*feed.columns),
    )


def cdc_sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting changes with the same key and timestamp, and report the winning values."""
    changes = read_input(spark, data_dir, "customer_feed")
    conflicts = find_sequence_conflicts(
        changes, CUSTOMER_HISTORY, CUSTOMER_LATEST.values, "load_no"
    )
    winner_exprs = (
        "winner.c_mktsegment AS winning_segment",
        "winner.c_acctbal AS winning_balance",
    )
    return conflicts.selectExpr("*", *winner_exprs).drop("winner")


def snapshot_diff_changes(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Save the changes needed to sync the SCD Type 1 table with the customer snapshot."""
    latest = get_latest_records(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_LATEST
    )
    snapshot = read_input(spark, data_dir, "customer_snapshot")
    changes = diff_snapshot(latest, snapshot, CUSTOMER_LATEST.keys).select(
        *CUSTOMER.names,
        F.when(F.col("change_kind") == "gone", "D").otherwise("I").alias("_src_action"),
        run_timestamp(run_time).alias("_src_insert_dt"),
        "change_kind",
    )
    return save_as_table(
        Warehouse.scratch(spark, "export_diff"), "customer_corrections", changes
    )


def scd1_net_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the net inserts, updates and deletes in the SCD Type 1 table per load."""
    changes = read_input(spark, data_dir, "customer_feed")
    return net_changes_by_load(changes, CUSTOMER_LATEST, CUSTOMER_ATTRIBUTES, "load_no")


def late_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per load how many changes arrived after a newer change for the same customer."""
    changes = read_input(spark, data_dir, "customer_feed")
    return lateness_by_load(changes, CUSTOMER_HISTORY, "load_no")
