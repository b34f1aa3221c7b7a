"""Incremental job runs: each flow processes the input added since the last run, then stops."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.columns import validate_name
from cupel.operators.events import CREATE_UPDATE, FLOW_PROGRESS, UPDATE_PROGRESS
from cupel.operators.sizing import estimate_size_bytes
from cupel.session import cached, run_concurrently, scratch_scope
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.event_log import EventLog

INSERT_DATE_COLUMN = "_insert_date"

# Below this size, caching a batch is slower than rereading its source files.
CACHE_BYTES_SETTING = "spark.cupel.minCachedBatchBytes"
DEFAULT_CACHE_BYTES = 256 * 2**20

# Settings for the cloned session that processes a stream's micro-batches.
BATCH_SETTINGS = {
    # Avoid sorting by partition when writing to only two or three partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Batches are cached so briefly that compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# PySpark initializes its callbacks on the first foreachBatch call, which is not thread-safe.
_CALLBACK_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch of a flow's input. A replayed batch has the same rows and ``tag``."""

    rows: DataFrame
    tag: str
    run_time: datetime

    def of(self, df: DataFrame) -> "Batch":
        """Return a copy of this batch with its rows replaced by ``df``."""
        return replace(self, rows=df)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``_insert_date`` set to the update's run time."""
        return df.withColumn(INSERT_DATE_COLUMN, F.lit(self.run_time))


@dataclass(frozen=True)
class RuleCount:
    """Per-batch pass and fail counts for a data quality rule. Fields match the event log."""

    name: str
    dataset: str
    passed_records: int
    failed_records: int


@dataclass(frozen=True)
class BatchReport:
    """Metrics for a processed batch. Counts that the flow did not collect are None."""

    rows_read: int | None = None
    rows_written: int | None = None
    rule_counts: Sequence[RuleCount] = ()


@dataclass(frozen=True)
class Flow:
    """A streaming source and the function that writes its micro-batches.

    Attributes:
        name: Identifies the flow's checkpoint.
        store: Writes a batch under its tag. Any intermediate data it materializes is cleaned up
            when it returns.
        rereads: Whether ``store`` scans a batch many times. Spark reads every column from the
            source on each scan, so large batches are cached when this is set.
        prepare: Called in every update before the flow starts, even if it has no new input.
    """

    name: str
    source: DataFrame
    store: Callable[[Batch], BatchReport | None]
    rereads: bool = False
    prepare: Callable[[], None] | None = None


BatchListener = Callable[[str, BatchReport], None]


class Update:
    """Context manager that runs flows and logs the update's start, batches and final state.

    Args:
        run_time: Timestamp added to written rows. Defaults to the current time.
        on_batch: Called with the flow name and report after a batch is written and logged, but
            before the checkpoint is committed. If it raises, the update fails and the next one
            resumes from that point.

    Attributes:
        reports: Reports for the batches written in this update, keyed by flow name and batch tag.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        on_batch: BatchListener | None = None,
    ):
        now = datetime.now(UTC)
        self.id = f"{now:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        self.run_time = run_time or now
        self.reports: dict[str, dict[str, BatchReport]] = {}
        self._warehouse = warehouse
        self._log = EventLog(warehouse)
        self._on_batch = on_batch
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "Update":
        payload = {"run_time": self.run_time.isoformat()}
        self._log.record(
            f"update-{self.id}-start", CREATE_UPDATE, payload, update_id=self.id
        )
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            state = "COMPLETED"
        else:
            state = "CANCELED" if isinstance(error, KeyboardInterrupt) else "FAILED"
            for query in self._queries:
                query.stop()
        payload = {"state": state}
        self._log.record(
            f"update-{self.id}-end", UPDATE_PROGRESS, payload, update_id=self.id
        )

    def run(self, *flows: Flow) -> None:
        """Run flows sequentially. Each processes the input available when it starts."""
        for flow in flows:
            self._start(flow).awaitTermination()

    def run_branches(self, *branches: Sequence[Flow]) -> None:
        """Run sequences of flows concurrently, waiting for all before returning or raising."""
        run_concurrently(
            self._warehouse.spark, *(partial(self.run, *flows) for flows in branches)
        )

    def tags(self, flow: Flow) -> list[str]:
        """Return the tags of the batches that the flow wrote in this update."""
        return list(self.reports.get(flow.name, {}))

    def rows_read(self, flow: Flow) -> int:
        return sum(
            self.reports[flow.name][tag].rows_read or 0 for tag in self.tags(flow)
        )

    def rows_written(self, flow: Flow) -> int:
        return sum(
            self.reports[flow.name][tag].rows_written or 0 for tag in self.tags(flow)
        )

    def _start(self, flow: Flow) -> StreamingQuery:
        checkpoint = self._warehouse.root / "progress" / validate_name(flow.name)
        if not checkpoint.exists() and self._log.holds(f"flow-{flow.name}-0"):
            # Batch IDs would restart at zero, and new batches would be mistaken for replays.
            raise RuntimeError(
                f"Flow {flow.name} has run before, but {checkpoint.path} is gone"
            )
        if flow.prepare:
            flow.prepare()
        with _CALLBACK_LOCK:
            writer = flow.source.writeStream.foreachBatch(partial(self._store, flow))
        query = (
            writer.queryName(f"{self._warehouse.namespace}.{flow.name}")
            .option("checkpointLocation", checkpoint.path)
            .trigger(availableNow=True)
            .start()
        )
        self._queries.append(query)
        return query

    def _store(self, flow: Flow, df: DataFrame, batch_id: int) -> None:
        event_key = f"flow-{flow.name}-{batch_id}"
        if self._log.holds(event_key):
            # Skip the replay: the event is logged last, so the batch is already fully written.
            return
        for key, value in BATCH_SETTINGS.items():
            df.sparkSession.conf.set(key, value)
        batch = Batch(df, f"{flow.name}_{batch_id}", self.run_time)
        cache_context = (
            _cache_eagerly(df) if flow.rereads and _is_large(df) else nullcontext()
        )
        with scratch_scope(), cache_context:
            report = flow.store(batch) or BatchReport()
        payload = {
            "metrics": {
                "num_input_rows": report.rows_read,
                "num_output_rows": report.rows_written,
            },
            "data_quality": {
                "expectations": [asdict(count) for count in report.rule_counts]
            },
        }
        origin = {"update_id": self.id, "flow_name": flow.name, "batch_id": batch_id}
        self._log.record(event_key, FLOW_PROGRESS, payload, **origin)
        self.reports.setdefault(flow.name, {})[batch.tag] = report
        if self._on_batch:
            self._on_batch(flow.name, report)


def run_update(
    warehouse: Warehouse, *flows: Flow, run_time: datetime | None = None
) -> Update:
    """Run the flows sequentially in a single update."""
    with Update(warehouse, run_time) as update:
        update.run(*flows)
    return update


def assert_caught_up(warehouse: Warehouse, *flows: Flow) -> None:
    """Verify checkpoints by restarting flows whose sources have no new data.

    Raises:
        RuntimeError: A flow found input, so it either stopped early or is reprocessing rows.
    """
    with Update(warehouse) as update:
        update.run_branches(*([flow] for flow in flows))
    if update.reports:
        raise RuntimeError(f"These flows had not caught up: {sorted(update.reports)}")


def _is_large(df: DataFrame) -> bool:
    min_bytes = int(
        df.sparkSession.conf.get(CACHE_BYTES_SETTING, str(DEFAULT_CACHE_BYTES))
    )
    return (estimate_size_bytes(df) or min_bytes) >= min_bytes


@contextmanager
def _cache_eagerly(df: DataFrame) -> Iterator[None]:
    with cached(df):
        df.count()
        yield
