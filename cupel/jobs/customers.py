"""Customer dimensions: SCD type 1 and type 2 tables fed by one quality-checked change stream."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cupel.functions.columns import all_of
from cupel.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_HISTORY,
    CUSTOMER_LATEST,
    CUSTOMER_RULES,
    schema_of,
)
from cupel.operators.changes import ChangeFeed, get_rejected_changes
from cupel.operators.quality import Rules
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dimensions import DimensionTable, Scd2Table, Scd1Table
from cupel.streaming.flows import MonitoredView
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch, Flow


class CustomerTables:
    """Declares customer tables lazily, so a job creates only those it needs.

    Args:
        extra_columns: Feed columns to keep beyond the declared ones. Used as final tie-breakers.
        keeps_lineage: Whether every change is also stored in the ``journal``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        changes: DataFrame,
        rules: Rules = CUSTOMER_RULES,
        extra_columns: Sequence[str] = (),
        keeps_lineage: bool = False,
    ):
        self._warehouse = warehouse
        self._changes = changes
        self._rules = rules
        self._further = extra_columns
        self._keeps_lineage = keeps_lineage

    @cached_property
    def checked(self) -> MonitoredView:
        return MonitoredView(
            self._warehouse, "customer_changes", self._changes, self._rules
        )

    @cached_property
    def latest(self) -> Scd1Table:
        return Scd1Table(
            self._warehouse,
            "customer_scd1",
            self._carrying_further(CUSTOMER_LATEST),
            self._changes.schema,
            comment="the latest row of every customer",
            quality="bronze",
        )

    @cached_property
    def history(self) -> Scd2Table:
        return Scd2Table(
            self._warehouse,
            "customer_scd2",
            self._carrying_further(CUSTOMER_HISTORY),
            self._changes.schema,
            comment="every version of every customer",
            quality="bronze",
        )

    @cached_property
    def rejected(self) -> AppendTable:
        return AppendTable(
            self._warehouse,
            "customer_rejected",
            find_invalid_changes(self._changes).schema,
            comment="customer changes that could not be applied",
            quality="bronze",
        )

    @cached_property
    def journal(self) -> AppendTable:
        return AppendTable(
            self._warehouse,
            "customer_journal",
            schema_of(self._changes.schema, **{INSERT_DATE_COLUMN: TimestampType()}),
            comment="every customer change, with the run time of the update that read it",
            quality="bronze",
        )

    def flow_into(self, *targets: DimensionTable) -> Flow:
        """Build a flow that checks and applies changes, and records those any target rejects."""
        rejected_table = self.rejected
        is_rejected = ~all_of(target.feed.is_usable for target in targets)

        def write_rejected(batch: Batch) -> None:
            rejected_table.append(
                find_invalid_changes(batch.rows.filter(is_rejected)), batch.tag
            )

        consumers = [*(target.apply for target in targets), write_rejected]
        if self._keeps_lineage:
            journal = self.journal
            consumers.append(
                lambda batch: journal.append(batch.stamped(batch.rows), batch.tag)
            )
        return self.checked.flow_into(consumers)

    def history_flow(self) -> Flow:
        """Build a flow that maintains just the SCD type 2 table, for jobs that only join to it."""
        return self.history.flow_from(self._changes)

    def _carrying_further(self, feed: ChangeFeed) -> ChangeFeed:
        value_columns = dict.fromkeys(
            [*CUSTOMER_ATTRIBUTES, *self._further, *feed.values]
        )
        return replace(feed, values=tuple(value_columns))


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes missing a key or timestamp, with ``reason`` and ``rejected_by`` columns.

    A truncate needs no key to empty the SCD type 1 table, so only the type 2 table rejects it.
    """
    rejected_by = F.when(CUSTOMER_LATEST.is_usable, "scd2").otherwise("both")
    return get_rejected_changes(changes, CUSTOMER_HISTORY).withColumn(
        "rejected_by", rejected_by
    )
