"""A silver orders table that supports backfilling late-arriving customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cupel.jobs.sales import SILVER_SCHEMA
from cupel.model import schema_of
from cupel.operators.sales import join_customers
from cupel.sinks.snapshot import PartitionedTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dimensions import Scd2Table
from cupel.streaming.update import Batch, Flow

MATCH_COLUMN = "_match"
ON_ARRIVAL = "on_arrival_"
LATE = "late_"
WAITING = "waiting_"


class LateCustomerSilverTable(PartitionedTable):
    """A silver table that stores orders with no matching customer in separate partitions.

    A backfill reads and rewrites only those partitions, regardless of the table's size.
    """

    def __init__(self, warehouse: Warehouse, history: Scd2Table):
        self._history = history
        super().__init__(
            warehouse,
            "orders_silver_amended",
            schema_of(SILVER_SCHEMA, **{MATCH_COLUMN: StringType()}),
            partition_by=MATCH_COLUMN,
            comment="valid orders with their customer, matched late where needed",
            quality="silver",
        )

    def flow_from(self, valid_orders: DataFrame) -> Flow:
        """Build a flow that appends each batch of orders, both matched and unmatched."""

        def write_batch(batch: Batch) -> None:
            enriched_orders = self._matched(
                batch.stamped(batch.rows), ON_ARRIVAL, batch.tag
            )
            self.replace_partitions(enriched_orders, batch.tag)

        return Flow(self.name, valid_orders, write_batch)

    def match_waiting(self) -> None:
        """Backfill late-arriving customers into unmatched orders. Matched orders never change."""
        tag = f"rematch_{self.version}"
        partitions = self.partition_values(WAITING)
        unmatched_orders = self._stored(partitions).drop(
            MATCH_COLUMN, *self._history.schema.names
        )
        self.replace_partitions(
            self._matched(unmatched_orders, LATE, tag), tag, partitions
        )

    def matched_late(self) -> DataFrame:
        """Return the orders whose customer was backfilled by ``match_waiting``."""
        return self._stored(self.partition_values(LATE)).drop(MATCH_COLUMN)

    def _matched(self, orders: DataFrame, matched_prefix: str, tag: str) -> DataFrame:
        partition = F.when(F.col("c_custkey").isNull(), WAITING + tag).otherwise(
            matched_prefix + tag
        )
        return join_customers(orders, self._history.current()).withColumn(
            MATCH_COLUMN, partition
        )

    @property
    def _shown_columns(self) -> list[str]:
        return SILVER_SCHEMA.names
