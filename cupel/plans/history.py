"""Plans that build and query the SCD Type 2 customer history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import utc_day
from cupel.jobs.customers import CustomerTables
from cupel.model import CUSTOMER, CUSTOMER_HISTORY, CUSTOMER_LATEST
from cupel.operators.history import (
    END,
    START,
    build_history,
    build_history_with_gaps,
    get_column_changes,
    get_current_versions,
    diff_intervals,
    build_tracked_history,
    get_value_changes,
    get_versions_as_of,
)
from cupel.operators.ordered import with_row_number
from cupel.operators.sales import SEGMENT
from cupel.plans.inputs import RUN_TIME, SEGMENT_HISTORY
from cupel.plans.replay import EARLY_LOADS, LATER_LOADS, THREE_DELIVERIES, SourceReplay
from cupel.session import materialize
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input
from cupel.streaming.exports import ExportHistory
from cupel.streaming.update import Batch, run_update

MONTH_STARTS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in range(1, 13))


def customer_scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the SCD Type 2 table over three updates and return the table."""
    replay = SourceReplay(spark, data_dir, "customer_history", THREE_DELIVERIES)
    customers = CustomerTables(replay.warehouse, replay.stream("customer_feed"))
    flow = customers.flow_into(customers.history)
    for _ in replay:
        run_update(replay.warehouse, flow)
    return customers.history.read()


def history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table from full snapshots, some arriving late, over four updates."""
    load_filters = (
        "load_no <= 0",
        "load_no BETWEEN 1 AND 4",
        "load_no = 5",
        "load_no > 5",
    )
    replay = SourceReplay(spark, data_dir, "export_history", load_filters)
    history = ExportHistory(
        replay.warehouse, "customer_scd2", CUSTOMER, ["c_custkey"], "exported_at"
    )
    flow = history.flow_from(replay.stream("customer_exports"))
    for _ in replay:
        run_update(replay.warehouse, flow)
    return history.read()


def customer_history_lookup(
    spark: SparkSession, data_dir: str, customer: int = 6
) -> DataFrame:
    """Return one customer's versions, numbered and ordered from oldest to newest."""
    changes = read_input(spark, data_dir, "customer_feed").filter(
        F.col("c_custkey") == customer
    )
    history = materialize(build_history(changes, CUSTOMER_HISTORY), "versions")
    numbered = with_row_number(history, CUSTOMER_HISTORY.keys, START, "version_no")
    return numbered.select("version_no", *CUSTOMER.names, START, END).orderBy(START)


def scd2_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension that orders join to: each customer's latest version, even if deleted."""
    return get_current_versions(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_HISTORY
    )


def scd2_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later loads into the history built from early loads and return affected intervals."""
    changes = read_input(spark, data_dir, "customer_feed")
    history = CustomerTables(
        Warehouse.scratch(spark, "history_backfill"), changes
    ).history
    history.apply(Batch(changes.filter(EARLY_LOADS), "early_loads", RUN_TIME))
    before = history.read()
    history.apply(Batch(changes.filter(LATER_LOADS), "later_loads", RUN_TIME))
    return diff_intervals(before, history.read(), history.keys)


def scd2_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a history in which a deleted customer has no active version until it is reinserted."""
    feed = replace(CUSTOMER_HISTORY, truncates=CUSTOMER_LATEST.truncates)
    history = build_history_with_gaps(
        read_input(spark, data_dir, "customer_feed"), feed
    )
    return save_as_table(
        Warehouse.scratch(spark, "customer_lifetimes"), "customer_scd2", history
    )


def scd2_segment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's contiguous periods in the same market segment."""
    return build_tracked_history(
        read_input(spark, data_dir, "customer_feed"), SEGMENT_HISTORY, [SEGMENT]
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct customers for each pair of old and new segments."""
    transitions = get_value_changes(
        read_input(spark, data_dir, "customer_feed"), SEGMENT_HISTORY, [SEGMENT]
    )
    return transitions.groupBy(
        F.col("old")[SEGMENT].alias("from_segment"),
        F.col("new")[SEGMENT].alias("to_segment"),
    ).agg(F.count("*").alias("moves"), F.count_distinct("c_custkey").alias("customers"))


def customers_as_of_month_start(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return the customer count and total balance per segment as of each timestamp."""
    changes = read_input(spark, data_dir, "customer_feed")
    return (
        get_versions_as_of(changes, SEGMENT_HISTORY, timestamps)
        .groupBy("as_of", SEGMENT)
        .agg(F.count("*").alias("customers"), F.sum("c_acctbal").alias("balance_sum"))
        .select(
            utc_day(F.col("as_of")).alias("as_of_date"),
            SEGMENT,
            "customers",
            "balance_sum",
        )
    )


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level customer audit trail with change times and old and new values."""
    return get_column_changes(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_HISTORY
    )
