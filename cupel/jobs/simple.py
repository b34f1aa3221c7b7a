"""A simplified job without quality rules or history that recomputes everything after bronze."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cupel.jobs.orders import OrderTables
from cupel.jobs.sales import BY_SEGMENT, SALES
from cupel.model import CUSTOMER, ORDER, schema_of
from cupel.operators.sales import SEGMENT, aggregate_sales, join_customers
from cupel.session import run_concurrently
from cupel.sinks.snapshot import SnapshotTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.flows import append_flow
from cupel.streaming.update import INSERT_DATE_COLUMN, Update

INSERT_DATE_SCHEMA = schema_of(**{INSERT_DATE_COLUMN: TimestampType()})


class SimpleJob:
    """Streams orders into bronze and maintains customers, silver and gold as materialized views.

    Each refresh recomputes the entire join, but always reflects the current customer data.
    """

    def __init__(self, warehouse: Warehouse, orders: DataFrame):
        self._warehouse = warehouse
        self.bronze = OrderTables(warehouse).bronze
        self._load = append_flow(self.bronze.name, orders, self.bronze)
        self.customers = SnapshotTable(
            warehouse, "customer_bronze", CUSTOMER, quality="bronze"
        )
        self.silver = SnapshotTable(
            warehouse,
            "orders_silver",
            schema_of(ORDER, CUSTOMER, INSERT_DATE_SCHEMA),
            quality="silver",
        )
        self.gold = SnapshotTable(
            warehouse,
            "orders_gold",
            schema_of(BY_SEGMENT, SALES, INSERT_DATE_SCHEMA),
            quality="gold",
        )

    def refresh(self, customers: DataFrame, run_time: datetime | None = None) -> Update:
        """Load new orders and overwrite the other tables. ``customers`` must be unique by key."""
        with Update(self._warehouse, run_time) as update:
            audit_columns = {INSERT_DATE_COLUMN: F.lit(update.run_time)}
            run_concurrently(
                self._warehouse.spark,
                lambda: update.run(self._load),
                lambda: self.customers.replace(customers, update.id),
            )
            joined = join_customers(self.bronze.read(), self.customers.read())
            joined = self._warehouse.session_view("orders_with_customers", joined)
            self.silver.replace(joined.withColumns(audit_columns), update.id)
            self.gold.replace(
                aggregate_sales(self.silver.read(), SEGMENT).withColumns(audit_columns),
                update.id,
            )
        return update
