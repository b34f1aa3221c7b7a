"""Monitor an event log for updates that stall after starting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from cupel.functions.times import floor_divide
from cupel.model import schema_of
from cupel.operators.events import (
    CREATE_UPDATE,
    FLOW_PROGRESS,
    UPDATE,
    is_event,
    filter_update_events,
)
from cupel.operators.joins import lookup_join
from cupel.session import run_concurrently
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.snapshot import SnapshotTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.update import Batch, Flow

UPDATE_KEY_SCHEMA = schema_of(job_id=StringType(), update_id=StringType())
PENDING_UPDATE_SCHEMA = schema_of(
    schema_of(event_id=LongType()),
    UPDATE_KEY_SCHEMA,
    started_at=TimestampType(),
    deadline_at=TimestampType(),
)
PROGRESS_SCHEMA = schema_of(
    UPDATE_KEY_SCHEMA,
    slot=LongType(),
    first_at=TimestampType(),
    last_at=TimestampType(),
)


class StalledUpdateMonitor:
    """Maintains a table of updates with no flow progress within ``timeout`` of their start.

    A watermark would evict state and miss late progress events. Instead, time is divided into
    tumbling windows (slots) of length ``timeout``, and the first and last progress timestamps are
    stored per update and slot. An update's timeout interval spans the end of one slot and the
    beginning of the next, so those two timestamps give an exact result. Late-arriving progress
    within that interval retracts the alert.

    Attributes:
        alerts: Start events with no progress by a deadline that precedes the latest event time.
    """

    def __init__(
        self, warehouse: Warehouse, timeout: timedelta = timedelta(minutes=10)
    ):
        self._micros = timeout // timedelta(microseconds=1)
        self._progress = KeyedTable(
            warehouse, "progress_seen", PROGRESS_SCHEMA, UPDATE, published=False
        )
        self._waiting = SnapshotTable(
            warehouse, "waiting_updates", PENDING_UPDATE_SCHEMA, published=False
        )
        self._clock = SnapshotTable(
            warehouse,
            "log_clock",
            schema_of(event_time=TimestampType()),
            published=False,
        )
        self.alerts = SnapshotTable(
            warehouse,
            "stalled_updates",
            PENDING_UPDATE_SCHEMA,
            comment="updates without timely progress",
        )

    def flow_from(self, events: DataFrame) -> Flow:
        """Build a flow that monitors a stream of flattened events."""
        source_df = events.select("event_id", "event_time", "event_type", *UPDATE)
        return Flow(self.alerts.name, source_df, self._store, rereads=True)

    def _store(self, batch: Batch) -> None:
        run_concurrently(
            self.alerts.spark, lambda: self._tick(batch), lambda: self._follow(batch)
        )
        max_event_time = self._clock.read().scalar()
        self.alerts.replace(
            self._waiting.read().filter(F.col("deadline_at") < max_event_time),
            batch.tag,
        )

    def _tick(self, batch: Batch) -> None:
        event_times = self._clock.read().union(batch.rows.select("event_time"))
        self._clock.replace(
            event_times.agg(F.max("event_time").alias("event_time")), batch.tag
        )

    def _follow(self, batch: Batch) -> None:
        events = filter_update_events(batch.rows)
        time = F.col("event_time")
        progress = events.filter(is_event(FLOW_PROGRESS)).select(
            *UPDATE,
            self._slot(time).alias("slot"),
            time.alias("first_at"),
            time.alias("last_at")
        )
        self._progress.merge(progress, batch.tag, _merge_slot_bounds)

        deadline = F.timestamp_micros(F.unix_micros(time) + self._micros)
        start_events = events.filter(is_event(CREATE_UPDATE)).select(
            "event_id", *UPDATE, time, deadline
        )
        pending_df = self._waiting.read().union(start_events).distinct()
        slot_bounds = self._progress.read_near(events)
        for boundary_column, within_timeout in (
            ("started_at", F.col("last_at") >= F.col("started_at")),
            ("deadline_at", F.col("first_at") <= F.col("deadline_at")),
        ):
            slotted_df = pending_df.withColumn(
                "slot", self._slot(F.col(boundary_column))
            )
            pending_df = lookup_join(
                slotted_df,
                slot_bounds,
                [*UPDATE, "slot"],
                "left_anti",
                where=within_timeout,
            )
        self._waiting.replace(pending_df, batch.tag)

    def _slot(self, time: Column) -> Column:
        return floor_divide(F.unix_micros(time), self._micros)


def _merge_slot_bounds(existing_df: DataFrame, progress: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(progress)
        .groupBy(*UPDATE, "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )
