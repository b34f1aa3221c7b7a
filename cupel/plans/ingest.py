"""Plans for bronze order ingestion: table and file loads, unions, deduplication and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.jobs.orders import OrderTables
from cupel.model import ORDER, ORDER_RULES
from cupel.operators.changes import ChangeFeed
from cupel.operators.history import build_history
from cupel.operators.quality import filter_valid
from cupel.operators.validation import union_with_labels
from cupel.plans.replay import THREE_DELIVERIES, SourceReplay, land_all_files
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input
from cupel.streaming.csv_files import EvolvingCsvLoader
from cupel.streaming.dimensions import Scd1RangeTable
from cupel.streaming.distinct import DeduplicatedTable
from cupel.streaming.flows import drop_invalid_flow
from cupel.streaming.update import Flow, Update, run_update

# Orders as a change feed: a later load supersedes an earlier one.
ORDER_VERSIONS = ChangeFeed.over(ORDER.names, keys=["o_orderkey"], sequence="load_no")
ORDER_STATES = ChangeFeed(
    ("o_orderkey", "o_custkey"), "load_no", values=("o_orderstatus", "o_totalprice")
)


def orders_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order table into bronze over two updates, dropping invalid orders."""
    replay = SourceReplay(spark, data_dir, "bronze_ingest")
    bronze = OrderTables(replay.warehouse).bronze
    flow = drop_invalid_flow(replay.stream("orders_raw"), ORDER_RULES, bronze)
    for _ in replay:
        run_update(replay.warehouse, flow)
    return bronze.read()


def csv_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land order files in two batches and load each file with a valid header into bronze once."""
    replay = SourceReplay(spark, data_dir, "file_ingest")
    orders = OrderTables(replay.warehouse)
    flow = orders.loader(replay.landing_folder()).flow_into(orders.files)
    for _ in replay:
        run_update(replay.warehouse, flow)
    return orders.files.read()


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files over three updates, evolving the bronze schema with new header columns.

    Returns each order with its sales channel, update number and the columns added as of that update.
    """
    replay = SourceReplay(spark, data_dir, "growing_files", THREE_DELIVERIES)
    bronze = OrderTables(replay.warehouse).files
    loader = EvolvingCsvLoader(
        replay.warehouse, "landing_files", replay.landing_folder(), ORDER
    )
    flow = loader.flow_into(bronze)
    updates = {
        n: (run_update(replay.warehouse, flow).tags(flow), loader.columns())
        for n in replay
    }

    channel = F.expr(loader.columns().get("o_channel", "string(NULL)")).alias(
        "o_channel"
    )
    orders_by_update = {
        update_no: bronze.read_batches(tags).select(
            *ORDER.names, channel, F.lit(",".join(added_columns)).alias("added_columns")
        )
        for update_no, (tags, added_columns) in updates.items()
    }
    return union_with_labels(orders_by_update, "update_no").select(
        *ORDER.names, "o_channel", "update_no", "added_columns"
    )


def orders_union_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order feed into its own bronze table and append both to one union table."""
    replay = SourceReplay(spark, data_dir, "union_append")
    orders = OrderTables(replay.warehouse)
    table_flow = drop_invalid_flow(
        replay.stream("orders_raw"), ORDER_RULES, orders.bronze
    )
    file_flow = orders.loader(replay.landing_folder()).flow_into(orders.files)
    table_branch = table_flow, orders.union_flow(orders.bronze)
    file_branch = file_flow, orders.union_flow(orders.files)
    for _ in replay:
        with Update(replay.warehouse) as update:
            update.run_branches(table_branch, file_branch)
    return orders.union.read()


def stream_add_append_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union table from the table feed, then add the file feed in the second update.

    Returns the row count and sales appended per flow and update, as read from the union table.
    """
    replay = SourceReplay(spark, data_dir, "added_flow")
    warehouse = replay.warehouse
    orders = OrderTables(replay.warehouse)
    flows = {
        "table": drop_invalid_flow(
            replay.stream("orders_raw"), ORDER_RULES, orders.union
        )
    }
    agg_exprs = (
        F.count("*").alias("rows_appended"),
        F.sum("o_totalprice").alias("sales_appended"),
    )

    def update_and_get_metrics() -> DataFrame:
        with Update(warehouse) as update:
            update.run_branches(*([flow] for flow in flows.values()))
        appended = {
            name: orders.union.read_batches(update.tags(flow))
            for name, flow in flows.items()
        }
        metrics_by_flow = {name: df.agg(*agg_exprs) for name, df in appended.items()}
        return union_with_labels(metrics_by_flow, "flow_name")

    replay_iter = iter(replay)
    next(replay_iter)
    first_metrics = update_and_get_metrics()
    next(replay_iter)
    flows["files"] = orders.loader(land_all_files(warehouse, data_dir)).flow_into(
        orders.union
    )
    return union_with_labels(
        {1: first_metrics, 2: update_and_get_metrics()}, "update_no"
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid orders across loads, no matter how late the duplicates arrive."""
    replay = SourceReplay(spark, data_dir, "distinct_orders")
    table = DeduplicatedTable(
        replay.warehouse, "orders_distinct", ORDER, quality="bronze"
    )
    orders = filter_valid(replay.stream("orders_raw"), ORDER_RULES)
    for _ in replay:
        run_update(replay.warehouse, Flow(table.name, orders, table.append_unseen))
    return table.read()


def orders_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid orders by order key, keeping the row from the latest load."""
    replay = SourceReplay(spark, data_dir, "latest_orders")
    orders = filter_valid(replay.stream("orders_raw"), ORDER_RULES)
    table = Scd1RangeTable(
        replay.warehouse,
        "orders_latest",
        ORDER_VERSIONS,
        orders.schema,
        quality="bronze",
    )
    for _ in replay:
        run_update(replay.warehouse, table.flow_from(orders))
    return table.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the SCD Type 2 history of status and price across loads, keyed by order and customer."""
    history = build_history(read_input(spark, data_dir, "orders_raw"), ORDER_STATES)
    return save_as_table(
        Warehouse.scratch(spark, "order_history"), "order_history", history
    )
