"""The end-to-end incremental job, from two order feeds and a customer change feed to gold.

::

    order table --drop invalid--> orders_bronze --+
                                                  +--> orders_union --> orders_flagged
    CSV files ------------------> files_bronze ---+                      |          |
                                                                       valid     invalid
    change feed --count failures--+--> customer_scd2 --current--> orders_silver     |
                                  +--> customer_scd1                     |   orders_quarantine
                                  +--> customer_rejected           orders_gold[_<status>]
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.jobs.customers import CustomerTables
from cupel.jobs.orders import OrderTables
from cupel.jobs.sales import SalesMart
from cupel.model import CUSTOMER_CHANGE, CUSTOMER_RULES, ORDER_RULES
from cupel.operators.quality import Rules
from cupel.operators.validation import union_with_labels, count_rows_per_layer
from cupel.session import run_concurrently
from cupel.sinks.table import Table
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dropped import DroppedRowsTable
from cupel.streaming.event_log import EventLog
from cupel.streaming.flows import drop_invalid_flow
from cupel.streaming.update import BatchListener, Update

# Metadata columns that the job adds to the source columns.
RESERVED_COLUMNS = {
    *(
        "_batch",
        "_bucket",
        "_fate",
        "_file",
        "_insert_date",
        "_is_delete",
        "_is_quarantined",
    ),
    *(
        "_is_truncate",
        "_repaired",
        "_source_file",
        "_version",
        "__start_at",
        "__end_at",
    ),
}


class MedallionJob:
    """Creates or opens the job's tables in a warehouse and runs updates on them.

    Only the file feed has a fixed schema. Extra columns in the two streams are propagated through
    all layers to silver. Other consumers in the session can stream from the views
    ``valid_order_data``, ``invalid_order_data``, ``customer_bronze_vw`` and ``joined_vw``.

    Args:
        orders: A stream of the append-only order table.
        customer_changes: A stream of the customer change feed.
        landing_folder: The landing directory for order files. Can be added to an existing job.
        statuses: The statuses that get a gold view. Defaults to those in ``custom.orderStatus``.
    """

    keeps_lineage = False

    def __init__(
        self,
        warehouse: Warehouse,
        orders: DataFrame,
        customer_changes: DataFrame,
        landing_folder: str | None = None,
        *,
        statuses: Sequence[str] | None = None,
        order_rules: Rules = ORDER_RULES,
        customer_rules: Rules = CUSTOMER_RULES,
    ):
        if conflicts := RESERVED_COLUMNS & {
            c.lower() for c in orders.columns + customer_changes.columns
        }:
            raise ValueError(
                f"Rename the source columns {sorted(conflicts)}: the job adds its own"
            )
        extra_columns = [
            name
            for name in customer_changes.columns
            if name not in CUSTOMER_CHANGE.names
        ]
        self.warehouse = warehouse
        self.events = EventLog(warehouse)
        self.events.publish()
        self.orders = tables = OrderTables(
            warehouse, order_rules, orders.schema, self.keeps_lineage
        )
        self.dropped = DroppedRowsTable(tables.bronze, orders.schema, order_rules)
        self.customers = customers = CustomerTables(
            warehouse,
            customer_changes,
            customer_rules,
            extra_columns,
            self.keeps_lineage,
        )
        self.sales = SalesMart(
            warehouse,
            tables.stage.valid,
            customers.history,
            statuses,
            tables.stage.latest,
        )
        self.declare_views()

        self._changes = customers.flow_into(customers.latest, customers.history)
        table_load = drop_invalid_flow(orders, order_rules, tables.bronze, self.dropped)
        self._feeds = [(table_load, tables.union_flow(tables.bronze))]
        if landing_folder is not None:
            file_load = tables.loader(landing_folder).flow_into(tables.files)
            self._feeds.append((file_load, tables.union_flow(tables.files)))
        self._flag = tables.stage.flow_from(tables.union.stream())
        self._quarantine = tables.quarantine_flow()

    def update(
        self, run_time: datetime | None = None, on_batch: BatchListener | None = None
    ) -> Update:
        """Process all new input through to gold. Tables are unchanged if there is no new input."""
        return self._run(Update(self.warehouse, run_time, on_batch), self.sales.advance)

    def full_refresh(
        self, run_time: datetime | None = None, on_batch: BatchListener | None = None
    ) -> Update:
        """Like ``update``, but rebuild silver and gold from the full history of staged orders."""
        return self._run(Update(self.warehouse, run_time, on_batch), self.sales.rebuild)

    def replay_dropped(self, repairs: Mapping[str, Column]) -> int:
        """Replay the dropped orders that ``repairs`` make valid. The next update processes them."""
        return self.dropped.replay(repairs)

    def row_counts(self) -> DataFrame:
        """Return the row count per ``dataset``, plus gold's order count as ``gold_orders``."""
        tables = [*self._order_layers(), self.customers.latest, self.customers.history]
        counts = {
            table.name: table.read().agg(F.count("*").alias("row_count"))
            for table in tables
        }
        gold_order_count = F.coalesce(F.sum("orders_count"), F.lit(0)).alias(
            "row_count"
        )
        counts["gold_orders"] = self.sales.gold.read().agg(gold_order_count)
        return union_with_labels(counts, "dataset")

    def trace_orders(self, *keys: int) -> DataFrame:
        """Count the rows per table for each of the given order keys."""
        return _trace_keys([self.dropped, *self._order_layers()], "o_orderkey", keys)

    def trace_customers(self, *keys: int) -> DataFrame:
        """Count the rows per table for each of the given customer keys."""
        customers = self.customers
        tables = [
            customers.rejected,
            customers.latest,
            customers.history,
            self.sales.silver,
        ]
        return _trace_keys(tables, "c_custkey", keys)

    def customer_layers(self) -> list[Table]:
        """Return every table that contains customer columns."""
        customers = self.customers
        tables = [
            customers.rejected,
            customers.latest,
            customers.history,
            *self.sales.every_silver(),
        ]
        return [*tables, customers.journal] if self.keeps_lineage else tables

    def declare_views(self) -> None:
        """Create or replace the streaming views so the join uses the current customer history."""
        warehouse = self.warehouse
        stage = self.orders.stage
        warehouse.session_view("valid_order_data", stage.valid)
        warehouse.session_view("invalid_order_data", stage.invalid)
        warehouse.session_view(
            "customer_bronze_vw", self.customers.checked.rows, "customer bronze view"
        )
        join_query = self.sales.silver.join_query(
            warehouse.session_name("valid_order_data")
        )
        comment = "join customer and orders unioned bronze tables"
        warehouse.session_view("joined_vw", warehouse.spark.sql(join_query), comment)

    def _run(self, update: Update, refresh_sales: Callable[[Update], None]) -> Update:
        def stage_orders() -> None:
            update.run_branches(*self._feeds)
            update.run(self._flag)

        spark = self.warehouse.spark
        try:
            with update:
                # Silver waits for both, so that new orders see this update's customer changes.
                run_concurrently(spark, stage_orders, lambda: update.run(self._changes))
                run_concurrently(
                    spark,
                    lambda: refresh_sales(update),
                    lambda: update.run(self._quarantine),
                )
        finally:
            self.events.publish()
            if update.reports:
                self.declare_views()
        return update

    def _order_layers(self) -> list[Table]:
        orders = self.orders
        return [
            orders.bronze,
            orders.files,
            orders.union,
            orders.quarantine,
            self.sales.silver,
        ]


def _trace_keys(
    tables: Sequence[Table], key_column: str, keys: Sequence[int]
) -> DataFrame:
    layers = {
        table.name: table.read().filter(F.col(key_column).isin(*keys))
        for table in tables
    }
    return count_rows_per_layer(layers, [key_column])
