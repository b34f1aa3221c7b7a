"""Plans for batch and streaming sales aggregations."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from cupel.jobs.customers import CustomerTables
from cupel.jobs.restated import RestatedSales
from cupel.jobs.sales import BY_SEGMENT, SALES, STATUS_SETTING, GoldTable, SalesMart
from cupel.model import ORDER, ORDER_RULES, schema_of
from cupel.operators.conform import conform_to_schema
from cupel.operators.history import join_as_of_day
from cupel.operators.quality import filter_valid
from cupel.operators.ranking import get_top_n_per_group
from cupel.operators.sales import (
    SEGMENT,
    STATUS,
    aggregate_customer_sales,
    aggregate_sales,
    aggregate_segment_sales,
    rollup_measures,
)
from cupel.operators.validation import union_with_labels, align_totals
from cupel.plans.inputs import (
    RUN_TIME,
    SEGMENT_HISTORY,
    to_validated_orders,
    read_current_segments,
    valid_orders,
)
from cupel.plans.replay import THREE_DELIVERIES, SourceReplay
from cupel.session import setting
from cupel.sinks.snapshot import save_as_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input
from cupel.streaming.totals import PartitionedTotals, RunningTotals
from cupel.streaming.update import Batch, Flow, Update, assert_caught_up, run_update

# Order columns required by the data quality rules and the sales aggregations.
SALES_COLUMNS = ("o_orderkey", "o_custkey", STATUS, "o_totalprice", "o_orderdate")


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid orders by market segment from the static order and customer tables."""
    orders = filter_valid(
        conform_to_schema(read_input(spark, data_dir, "orders"), ORDER), ORDER_RULES
    )
    return aggregate_segment_sales(orders, read_input(spark, data_dir, "customer"))


def gold_segment_sales_stream(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Aggregate the order stream into running totals per segment over two updates."""
    replay = SourceReplay(spark, data_dir, "running_sales")
    gold = RunningTotals(
        replay.warehouse, "orders_gold", BY_SEGMENT, SALES, quality="gold"
    )
    orders = replay.stream("orders_raw", SALES_COLUMNS)
    flow = _build_sales_flow(gold, orders, read_current_segments(spark, data_dir))
    for _ in replay:
        run_update(replay.warehouse, flow, run_time=run_time)
    return gold.read()


def gold_sales_by_status(
    spark: SparkSession, data_dir: str, statuses: str = "O, F,O,NA"
) -> DataFrame:
    """Publish a gold view for each status in ``custom.orderStatus`` and return their union."""
    warehouse = Warehouse.scratch(spark, "status_sales")
    with setting(spark, STATUS_SETTING, statuses):
        gold = GoldTable(warehouse)
    orders = stream_input(spark, data_dir, "orders_raw")
    run_update(
        warehouse,
        _build_sales_flow(gold, orders, read_current_segments(spark, data_dir), STATUS),
    )
    return union_with_labels(gold.status_outputs(), STATUS).select(
        STATUS, SEGMENT, *SALES.names
    )


def gold_full_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold after two incremental updates with a full refresh using current customers."""
    replay = SourceReplay(spark, data_dir, "refresh_drift")
    warehouse = replay.warehouse
    customers = CustomerTables(warehouse, replay.stream("customer_feed"))
    mart = SalesMart(
        warehouse, to_validated_orders(replay.stream("orders_raw")), customers.history
    )

    def read_totals(prefix: str) -> DataFrame:
        gold = mart.gold.read().select(SEGMENT, *SALES.names)
        return gold.toDF(SEGMENT, f"{prefix}_count", f"{prefix}_sales")

    for _ in replay:
        with Update(warehouse) as update:
            update.run(customers.history_flow())
            mart.advance(update)
    incremental = read_totals("incremental")
    for step in (mart.rebuild, mart.advance):
        with Update(warehouse) as update:
            step(update)
    return align_totals([incremental, read_totals("refreshed")], [SEGMENT]).select(
        SEGMENT,
        "incremental_count",
        "refreshed_count",
        "incremental_sales",
        "refreshed_sales",
    )


def stream_gold_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after each of three updates, restating sales when a customer changes segment."""
    replay = SourceReplay(spark, data_dir, "restated_sales", THREE_DELIVERIES)
    orders = filter_valid(replay.stream("orders_raw", SALES_COLUMNS), ORDER_RULES)
    job = RestatedSales(replay.warehouse, orders, replay.stream("customer_feed"))
    gold_by_update = {}
    for update_no in replay:
        run_update(replay.warehouse, job.flow)
        gold_by_update[update_no] = job.gold.read().select(SEGMENT, *SALES.names)
    return union_with_labels(gold_by_update, "update_no")


def gold_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sales cube by status and segment; ``grain`` gives each row's aggregation level."""
    grains = F.lit(["status_segment", "status", "segment", "total"])
    orders = valid_orders(spark, data_dir)
    customers = read_current_segments(spark, data_dir)
    base_totals = aggregate_segment_sales(orders, customers, [STATUS])
    cube = base_totals.cube(STATUS, SEGMENT).agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"), *rollup_measures()
    )
    return save_as_table(
        Warehouse.scratch(spark, "sales_cube"),
        "sales_cube_gold",
        cube.select("grain", STATUS, SEGMENT, *SALES.names),
        quality="gold",
    )


def sales_by_segment_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's segment as of the order date and their current segment.

    Unlike incremental gold, these totals do not depend on when the data was loaded.
    """
    daily_sales = aggregate_sales(
        valid_orders(spark, data_dir), "o_custkey", "o_orderdate"
    )
    changes = read_input(spark, data_dir, "customer_feed")
    joined = join_as_of_day(
        daily_sales, ["o_custkey"], "o_orderdate", changes, SEGMENT_HISTORY, [SEGMENT]
    )
    segments = (
        F.col(version)[SEGMENT].alias(f"segment_{version}")
        for version in ("then", "now")
    )
    return joined.groupBy(*segments).agg(*rollup_measures())


def top_customers_per_segment(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` customers by sales per segment, breaking ties by ascending key."""
    sales = aggregate_customer_sales(
        valid_orders(spark, data_dir),
        read_current_segments(spark, data_dir),
        how="inner",
    )
    top_customers = get_top_n_per_group(
        sales, [SEGMENT], [F.desc("sales_sum"), "c_custkey"], count, "sales_rank"
    )
    return top_customers.select(
        SEGMENT, "sales_rank", "c_custkey", "c_name", *SALES.names
    )


def daily_sales_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales partitioned by month; the last load rewrites only affected months."""
    replay = SourceReplay(
        spark, data_dir, "daily_sales", ("load_no <= 6", "load_no > 6")
    )
    group_schema = schema_of(
        order_month=StringType(), o_orderdate=DateType(), o_orderstatus=StringType()
    )
    table = PartitionedTotals(
        replay.warehouse,
        "daily_sales",
        group_schema,
        SALES,
        partition_by="order_month",
        quality="gold",
    )
    month = F.coalesce(F.date_format("o_orderdate", "yyyy-MM"), F.lit("unknown"))

    def add_daily_sales(update_no: int, batch: Batch) -> None:
        daily_sales = aggregate_sales(batch.rows, "o_orderdate", STATUS)
        table.add(batch.of(daily_sales.withColumn("order_month", month)), update_no)

    orders = filter_valid(replay.stream("orders_raw", SALES_COLUMNS), ORDER_RULES)
    for update_no in replay:
        flow = Flow(table.name, orders, partial(add_daily_sales, update_no))
        run_update(replay.warehouse, flow)
    assert_caught_up(replay.warehouse, flow)
    return table.read()


def _build_sales_flow(
    gold: RunningTotals, orders: DataFrame, customers: DataFrame, *group_cols: str
) -> Flow:
    """Build a flow from raw orders directly to gold, for plans that do not need silver."""
    segments = save_as_table(
        gold.warehouse, "customer_segments", customers.drop("c_name")
    )
    projected_orders = filter_valid(orders, ORDER_RULES).select(
        "o_orderkey", "o_custkey", "o_totalprice", *group_cols
    )

    def add_sales(batch: Batch) -> None:
        gold.add(batch.of(aggregate_segment_sales(batch.rows, segments, group_cols)))

    return Flow(gold.name, projected_orders, add_sales)
