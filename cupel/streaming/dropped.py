"""Dead-letter storage for rows dropped by quality rules, with repair and replay."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cupel.functions.columns import quoted
from cupel.model import schema_of
from cupel.operators.quality import FAILED_RULES_COLUMN, Rules, is_valid
from cupel.sinks.append import AppendTable
from cupel.sinks.snapshot import PartitionedTable

FATE, REPAIRED = "_fate", "_repaired"
WAITING, RELEASED = "dropped_", "released_"


class DroppedRowsTable(PartitionedTable):
    """The ``<target>_dropped`` dead-letter table of rows dropped from ``target`` and pending repair."""

    def __init__(self, target: AppendTable, source_schema: StructType, rules: Rules):
        self._target, self._rules = target, rules
        self._dropped = schema_of(source_schema, **{FAILED_RULES_COLUMN: StringType()})
        super().__init__(
            target.warehouse,
            f"{target.name}_dropped",
            schema_of(self._dropped, **{REPAIRED: target.schema, FATE: StringType()}),
            partition_by=FATE,
            comment=f"rows dropped from {target.name}, awaiting repair",
            quality=target.quality,
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append a batch of dropped rows with their ``failed_rules``."""
        pending_df = df.withColumns({REPAIRED: F.lit(None), FATE: F.lit(WAITING + tag)})
        self.replace_partitions(pending_df, tag)

    def replay(self, repairs: Mapping[str, Column]) -> int:
        """Apply ``repairs`` to the pending rows and append those that become valid to the target.

        Released rows are committed to this table before being appended to the target, so the next
        replay completes an interrupted one without writing duplicates.

        Returns:
            The number of rows that this call appended to the target.
        """
        tag = f"replay_{self.version}"
        repaired_df = (
            self.read().withColumn("_row", F.struct("*")).withColumns(dict(repairs))
        )
        passes_rules = is_valid(self._rules)
        classified_df = repaired_df.select(
            "_row.*",
            F.when(
                passes_rules, F.struct(*map(quoted, self._target.schema.names))
            ).alias(REPAIRED),
            F.when(passes_rules, RELEASED + tag).otherwise(WAITING + tag).alias(FATE),
        )
        self.replace_partitions(classified_df, tag, self.partition_values(WAITING))
        return sum(
            self._target.append(
                self._stored([partition]).select(f"{REPAIRED}.*"), partition
            )
            for partition in self.partition_values(RELEASED)
            if not self._target.holds(partition)
        )

    def released(self) -> DataFrame:
        """Return the released rows with their original, pre-repair values."""
        return self._stored(self.partition_values(RELEASED)).select(
            *self._dropped.names
        )

    @property
    def _shown_columns(self) -> list[str]:
        return self._dropped.names

    @property
    def _shown_rows(self) -> str:
        return f"startswith({FATE}, '{WAITING}')"
