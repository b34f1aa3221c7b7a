"""Flows into append-only tables, with three data quality policies: drop, monitor and quarantine."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cupel.functions.columns import cast_as, quoted
from cupel.model import schema_of
from cupel.operators.quality import (
    QUARANTINE_FLAG_COLUMN,
    Rules,
    flag_invalid,
    filter_invalid,
    filter_valid,
)
from cupel.operators.tally import ObservedMetrics
from cupel.session import run_concurrently
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.dropped import DroppedRowsTable
from cupel.streaming.update import Batch, BatchReport, Flow, RuleCount

BatchConsumer = Callable[[Batch], object]


def append_flow(name: str, source_df: DataFrame, target: AppendTable) -> Flow:
    """Build a flow that appends a stream to a table. Multiple flows may share the same target.

    Target columns missing from the stream are filled with null.
    """

    def process_batch(batch: Batch) -> BatchReport:
        row_count = target.append(batch.rows, batch.tag)
        return BatchReport(row_count, row_count)

    source_columns = {column.lower() for column in source_df.columns}
    select_exprs = (
        cast_as(quoted(f.name) if f.name.lower() in source_columns else "NULL", f)
        for f in target.schema
    )
    return Flow(name, source_df.selectExpr(*select_exprs), process_batch)


def drop_invalid_flow(
    source_df: DataFrame,
    rules: Rules,
    target: AppendTable,
    dropped_table: DroppedRowsTable | None = None,
    name: str | None = None,
) -> Flow:
    """Build a flow that appends rows passing every rule and collects rule metrics during the write.

    Args:
        dropped_table: Receives the invalid rows with their ``failed_rules``.
        name: Distinguishes flows that write to the same table. Defaults to the table name.
    """

    def process_batch(batch: Batch) -> BatchReport:
        metrics = ObservedMetrics(batch.rows, *_rule_count_columns(rules))
        write_tasks = [
            partial(target.append, filter_valid(metrics.rows, rules), batch.tag)
        ]
        if dropped_table is not None:
            write_tasks.append(
                partial(
                    dropped_table.append, filter_invalid(batch.rows, rules), batch.tag
                )
            )
        rows_written = run_concurrently(target.spark, *write_tasks)[0]
        return _build_batch_report(metrics.result(), rules, target.name, rows_written)

    return Flow(name or target.name, source_df, process_batch)


class MonitoredView:
    """A streaming view that counts rule failures and passes every row through without storing it.

    Attributes:
        rows: The stream read through the view. Reading it directly collects no metrics.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, source_df: DataFrame, rules: Rules
    ):
        self._name = name
        self._rules = rules
        self._spark = warehouse.spark
        self.rows = warehouse.session_view(name, source_df)

    def flow_into(self, consumers: Sequence[BatchConsumer]) -> Flow:
        """Build a flow that fans each batch out to all consumers and computes rule metrics once."""

        def process_batch(batch: Batch) -> BatchReport:
            count_task = batch.rows.agg(*_rule_count_columns(self._rules)).first
            consumer_tasks = (partial(consumer, batch) for consumer in consumers)
            counts = run_concurrently(self._spark, count_task, *consumer_tasks)[
                0
            ].asDict()
            return _build_batch_report(counts, self._rules, self._name, counts["rows"])

        return Flow(self._name, self.rows, process_batch, rereads=bool(consumers))


class QuarantineStage:
    """An unpublished staging table of all rows, partitioned by whether they fail any rule.

    Attributes:
        valid: Streaming view of the rows that pass every rule.
        invalid: Streaming view of the quarantined rows. Each view reads only its own partition.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, rules: Rules
    ):
        self._rules = rules
        flagged_schema = schema_of(schema, **{QUARANTINE_FLAG_COLUMN: BooleanType()})
        self.table = AppendTable(
            warehouse,
            name,
            flagged_schema,
            partition_by=QUARANTINE_FLAG_COLUMN,
            published=False,
        )
        staged_df = self.table.stream()
        self.valid = warehouse.session_view(
            f"{name}_valid", staged_df.filter(f"NOT {QUARANTINE_FLAG_COLUMN}")
        )
        self.invalid = warehouse.session_view(
            f"{name}_invalid", staged_df.filter(QUARANTINE_FLAG_COLUMN)
        )

    def store(self, batch: Batch) -> BatchReport:
        """Flag invalid rows and stage the batch, collecting rule metrics during the write."""
        metrics = ObservedMetrics(batch.rows, *_rule_count_columns(self._rules))
        rows_written = self.table.append(
            flag_invalid(metrics.rows, self._rules), batch.tag
        )
        return _build_batch_report(
            metrics.result(), self._rules, self.table.name, rows_written
        )

    def flow_from(self, source_df: DataFrame) -> Flow:
        return Flow(self.table.name, source_df, self.store)

    def latest(self) -> DataFrame:
        """Return the rows of the most recently staged batch."""
        sorted_tags = sorted(self.table.tags(), key=lambda tag: (len(tag), tag))
        return self.table.read_batches(sorted_tags[-1:])


def _rule_count_columns(rules: Rules) -> list[Column]:
    pass_counts = (
        F.count_if(F.expr(rule)).alias(f"passed{i}")
        for i, rule in enumerate(rules.values())
    )
    return [F.count("*").alias("rows"), *pass_counts]


def _build_batch_report(
    counts: Mapping[str, int], rules: Rules, dataset: str, rows_written: int
) -> BatchReport:
    row_count = counts["rows"]
    pass_counts = {name: counts[f"passed{i}"] for i, name in enumerate(rules)}
    rule_counts = [
        RuleCount(name, dataset, count, row_count - count)
        for name, count in pass_counts.items()
    ]
    return BatchReport(row_count, rows_written, rule_counts)
