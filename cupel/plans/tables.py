"""Create catalog tables, evolve their schemas and read their metadata."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, TimestampType

from cupel.functions.times import run_timestamp
from cupel.jobs.setup import set_up_sources
from cupel.model import ORDER, ORDER_RULES, schema_of
from cupel.operators.quality import QUARANTINE_FLAG_COLUMN, flag_invalid, filter_valid
from cupel.plans.inputs import RUN_TIME
from cupel.plans.replay import EARLY_LOADS, LATER_LOADS
from cupel.session import run_concurrently
from cupel.sinks.editable import EditableTable, describe_table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input
from cupel.streaming.update import INSERT_DATE_COLUMN

SETUP_TIME = datetime(2024, 1, 10, tzinfo=UTC)


def setup_source_tables(
    spark: SparkSession, data_dir: str, run_time: datetime | None = SETUP_TIME
) -> DataFrame:
    """Run source setup twice to simulate a retried deployment, and return the change feed."""
    warehouse = Warehouse.scratch(spark, "sources")
    orders = read_input(spark, data_dir, "orders_raw")
    customers = read_input(spark, data_dir, "customer_snapshot")
    set_up_sources(warehouse, orders, customers, run_time)
    return set_up_sources(
        warehouse, orders, customers, run_time
    ).customer_changes.read()


def table_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep clone the orders table so it can be modified without affecting the source."""
    orders = read_input(spark, data_dir, "orders_raw")
    return EditableTable.clone(
        Warehouse.scratch(spark, "sandbox"), "orders_raw", orders
    ).read()


def table_metadata_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three layer tables and build a data dictionary from their catalog metadata."""
    warehouse = Warehouse.scratch(spark, "dictionary")
    orders = read_input(spark, data_dir, "orders_raw").select(*ORDER.names)

    def publish_table(name: str, df: DataFrame, **options: str) -> DataFrame:
        table = EditableTable(warehouse, name, df.schema, **options)
        table.insert(df)
        return describe_table(spark, table.qualified_name)

    publish_bronze = partial(publish_table, quality="bronze")
    customers = read_input(spark, data_dir, "customer_snapshot")
    valid_df = filter_valid(orders, ORDER_RULES)
    flagged_df = flag_invalid(orders, ORDER_RULES)
    metadata_dfs = run_concurrently(
        spark,
        partial(
            publish_bronze, "orders_bronze", valid_df, comment="orders bronze table"
        ),
        partial(
            publish_bronze,
            "customer_bronze",
            customers,
            comment="customer bronze table",
        ),
        partial(
            publish_table,
            "orders_flagged",
            flagged_df,
            partition_by=QUARANTINE_FLAG_COLUMN,
        ),
    )
    return reduce(DataFrame.union, metadata_dfs)


def widen_order_table(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Add audit columns to an orders table between two loads, without rewriting existing data."""
    orders = read_input(spark, data_dir, "orders_raw")
    table = EditableTable(Warehouse.scratch(spark, "widening"), "orders", ORDER)
    table.insert(orders.filter(EARLY_LOADS))
    table.add_columns(
        schema_of(load_no=IntegerType(), **{INSERT_DATE_COLUMN: TimestampType()})
    )
    table.insert(
        orders.filter(LATER_LOADS).withColumn(
            INSERT_DATE_COLUMN, run_timestamp(run_time)
        )
    )
    return table.read()
