"""Running totals, updated incrementally with no limit on late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampType

from cupel.model import schema_of
from cupel.session import cached
from cupel.sinks.snapshot import PartitionedTable, SnapshotTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch

WRITTEN_BY_COLUMN = "written_by_update"


class RunningTotals(SnapshotTable):
    """Running sums per group, timestamped with the run time of the last update that wrote them.

    The published table serves as the aggregation state. Each batch is merged into the existing
    totals, so past input is never reread and there is no state store to keep in sync with the output.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        group_schema: StructType,
        measure_schema: StructType,
        **options
    ):
        self._groups = group_schema.names
        self._measures = measure_schema.names
        schema = schema_of(
            group_schema, measure_schema, **{INSERT_DATE_COLUMN: TimestampType()}
        )
        super().__init__(warehouse, name, schema, **options)

    def add(self, batch: Batch, keep: str = "true") -> None:
        """Add a batch to the totals. It must contain the group and measure columns.

        Args:
            keep: SQL predicate selecting the groups to retain, for measures that can return to zero.
        """
        totals_df = _merge_totals(
            [self.read(), batch.rows], self._groups, self._measures
        )
        self.replace(batch.stamped(totals_df.filter(keep)), batch.tag)


class PartitionedTotals(PartitionedTable):
    """Running sums per group, where each batch rewrites only the affected partitions.

    ``written_by_update`` is the number of the update that last wrote a row's partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        group_schema: StructType,
        measure_schema: StructType,
        **options
    ):
        self._groups = group_schema.names
        self._measures = measure_schema.names
        schema = schema_of(
            group_schema, measure_schema, **{WRITTEN_BY_COLUMN: IntegerType()}
        )
        super().__init__(warehouse, name, schema, **options)

    def add(self, batch: Batch, update_no: int) -> None:
        """Add a batch to the totals. It must contain the group and measure columns."""
        if self._is_replay(batch.tag):
            return
        with cached(batch.rows) as batch_df:
            affected_partitions_df = batch_df.select(
                F.col(self.partition_by).cast("string")
            ).distinct()
            existing_df = self._stored(
                [value for (value,) in affected_partitions_df.collect()]
            )
            totals_df = _merge_totals(
                [existing_df, batch_df], self._groups, self._measures
            )
            output_df = totals_df.withColumn(WRITTEN_BY_COLUMN, F.lit(update_no))
            self.replace_partitions(
                output_df.hint("rebalance", self.partition_by), batch.tag
            )


def _merge_totals(
    dfs: Sequence[DataFrame], group_columns: list[str], measure_columns: list[str]
) -> DataFrame:
    existing_df, batch_df = (df.select(*group_columns, *measure_columns) for df in dfs)
    return (
        existing_df.union(batch_df)
        .groupBy(*group_columns)
        .agg(*(F.sum(m).alias(m) for m in measure_columns))
    )
