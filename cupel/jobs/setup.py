"""Create the job's source tables from an order table and a customer export."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import days_before, run_timestamp
from cupel.model import CHANGE_CONTROL
from cupel.session import run_concurrently
from cupel.sinks.editable import EditableTable, ExistingTable
from cupel.sinks.warehouse import Warehouse

# Backdate the export so that changes from the last few days still supersede it.
EXPORT_AGE_DAYS = 3


class SourceTables(NamedTuple):
    orders: EditableTable | ExistingTable
    customer_changes: EditableTable | ExistingTable


def set_up_sources(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    run_time: datetime | None = None,
) -> SourceTables:
    """Create both source tables. This is idempotent and safe to retry after a failure."""
    return SourceTables(
        *run_concurrently(
            warehouse.spark,
            lambda: EditableTable.clone(warehouse, "orders_raw", orders),
            lambda: start_change_feed(warehouse, customers, run_time),
        )
    )


def start_change_feed(
    warehouse: Warehouse, customers: DataFrame, run_time: datetime | None = None
) -> EditableTable | ExistingTable:
    """Clone a customer export into a change feed seeded with an insert for every customer."""
    feed = EditableTable.clone(warehouse, "customer_raw", customers)
    if isinstance(feed, ExistingTable):
        return feed
    feed.add_columns(CHANGE_CONTROL)
    # A feed that was not cloned here has real actions and timestamps; do not overwrite them.
    if feed.is_clone:
        exported_at = days_before(run_timestamp(run_time), EXPORT_AGE_DAYS)
        feed.update(
            {"_src_action": F.lit("I"), "_src_insert_dt": exported_at}, tag="seed"
        )
    return feed
