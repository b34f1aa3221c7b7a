"""SCD Type 2 history derived from periodic full exports, which have no change or delete markers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cupel.functions.columns import count_at_most, is_true, long_array
from cupel.functions.times import MICROS_PER_DAY, floor_divide
from cupel.model import schema_of
from cupel.operators.history import END, START
from cupel.sinks.append import AppendTable
from cupel.sinks.snapshot import PartitionedTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.update import Batch, Flow

ABSENT = "ended_by_absence"

# Versions are partitioned by the period in which they end.
PERIOD, OPEN = "_period", "open"
PERIOD_MICROS = 30 * MICROS_PER_DAY


class ExportHistory(PartitionedTable):
    """An SCD Type 2 table where a version spans all consecutive exports in which a row is unchanged.

    Rows with the same ``taken_at`` form one export, regardless of arrival time. Duplicate keys in
    an export resolve to the greatest row by the non-key columns, with nulls lowest. A version ends
    at the first export that differs, and ``ended_by_absence`` is true if that export lacks the key.

    Only export timestamps are retained, since the versions fully describe the exports they span.
    A batch rewrites only the period partitions from its earliest export onward.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        taken_at: str,
        **options,
    ):
        self._keys, self._taken_at = list(keys), taken_at
        self._values = [column for column in schema.names if column not in keys]
        scd_fields = {
            START: TimestampType(),
            END: TimestampType(),
            ABSENT: BooleanType(),
        }
        storage_schema = schema_of(schema, **scd_fields, **{PERIOD: StringType()})
        super().__init__(
            warehouse, name, storage_schema, partition_by=PERIOD, **options
        )
        self._times = AppendTable(
            warehouse, f"{name}_times", schema_of(_at=LongType()), published=False
        )

    def flow_from(self, exports_df: DataFrame) -> Flow:
        return Flow(self.name, exports_df, self.apply, rereads=True)

    def apply(self, batch: Batch) -> None:
        """Merge rows from new or known exports, skipping batches that were already merged."""
        if self._is_replay(batch.tag):
            return
        exports_df = batch.rows.withColumn("_at", F.unix_micros(self._taken_at)).filter(
            "_at IS NOT NULL"
        )
        self._times.append(exports_df.select("_at").distinct(), batch.tag)
        batch_times = self._times_of([batch.tag])
        known_times = self._times_of(
            [tag for tag in self._times.tags() if tag != batch.tag]
        )
        if not batch_times:
            return
        first_period = batch_times[0] // PERIOD_MICROS
        periods = [
            name
            for name in self.partition_values()
            if name == OPEN or int(name) >= first_period
        ]
        states_df = self._stored_states(
            self._stored(periods), known_times, batch_times
        ).union(self._sent_states(exports_df, sorted({*known_times, *batch_times})))
        self.replace_partitions(self._runs(states_df), batch.tag, periods)

    @property
    def _shown_columns(self) -> list[str]:
        return self.schema.names[:-1]

    def _times_of(self, tags: Sequence[str]) -> list[int]:
        """Return the sorted, distinct export times in the given batches, in epoch microseconds."""
        return (
            self._times.read_batches(tags)
            .agg(F.sort_array(F.collect_set("_at")))
            .first()[0]
        )

    def _stored_states(
        self, versions_df: DataFrame, known_times: list[int], batch_times: list[int]
    ) -> DataFrame:
        """Expand versions into states at their boundaries, and at and after each incoming export."""
        row_image = F.struct(*self._values)
        start = F.unix_micros(START)
        end = F.unix_micros(END)

        def is_valid_at(export_time: Column) -> Column:
            return (export_time >= start) & ~is_true(export_time >= end)

        def build_states(export_time: Column) -> Column:
            existing_image = F.when(
                F.array_contains(long_array(known_times), export_time), row_image
            )
            next_time = _next(known_times, export_time)
            return F.array(
                _state(export_time, existing_image),
                _state(next_time, F.when(is_valid_at(next_time), row_image)),
            )

        intermediate_states = F.flatten(
            F.transform(F.filter(long_array(batch_times), is_valid_at), build_states)
        )
        boundary_states = F.array(_state(start, row_image), _state(end, F.lit(None)))
        return versions_df.select(
            *self._keys, F.inline(F.concat(boundary_states, intermediate_states))
        )

    def _sent_states(self, exports_df: DataFrame, export_times: list[int]) -> DataFrame:
        """Mark each row's key as present in its own export and, by default, absent from the next."""
        export_time = F.col("_at")
        states = F.array(
            _state(export_time, F.struct(*self._values)),
            _state(_next(export_times, export_time), F.lit(None)),
        )
        return exports_df.dropna(subset=self._keys).select(
            *self._keys, F.inline(states)
        )

    def _runs(self, states_df: DataFrame) -> DataFrame:
        """Build versions from the greatest row image per key and time, ranking absence lowest.

        Aggregation leaves at most one row per key and export, so window partitions stay small.
        """
        row_image = F.col("_image")
        window = Window.partitionBy(*self._keys).orderBy("_at")
        period = floor_divide(F.col("_until"), PERIOD_MICROS).cast("string")
        return (
            states_df.filter("_at IS NOT NULL")
            .groupBy(*self._keys, "_at")
            .agg(F.max(row_image).alias("_image"))
            .withColumn("_repeats", row_image.eqNullSafe(F.lag(row_image).over(window)))
            .filter("NOT _repeats")
            .withColumn("_until", F.lead("_at").over(window))
            .withColumn(ABSENT, F.lead(row_image.isNull(), default=False).over(window))
            .filter(row_image.isNotNull())
            .select(
                *self._keys,
                "_image.*",
                F.timestamp_micros("_at").alias(START),
                F.timestamp_micros("_until").alias(END),
                ABSENT,
                F.coalesce(period, F.lit(OPEN)).alias(PERIOD),
            )
        )


def _state(export_time: Column, row_image: Column) -> Column:
    """Build a key's state at an export time. A null row image means the key is absent."""
    return F.struct(export_time.alias("_at"), row_image.alias("_image"))


def _next(sorted_times: list[int], export_time: Column) -> Column:
    """Return the first time in ascending ``sorted_times`` after ``export_time``, or null."""
    return F.get(
        long_array(sorted_times),
        count_at_most(long_array(sorted_times), export_time, len(sorted_times)),
    )
