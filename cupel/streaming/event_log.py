"""Job event log covering update runs, flow progress and data quality results."""

import hashlib
import json
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from cupel.functions.columns import sql_string
from cupel.model import EVENT
from cupel.operators.events import flatten_events, latest_updates, quality_report
from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import Location
from cupel.sources.tables import create_file_stream_reader


class EventLog:
    """A JSON table with one file per event, so logging an event does not trigger a Spark job.

    Each file is named after its event key, which makes logging idempotent on replay.
    The warehouse root identifies the job and is used as the ``job_id`` of every event.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.folder = (warehouse.root / "events").make_folder()

    def publish(self, name: str = "event_log") -> None:
        """Register the event log as a table in the catalog."""
        self._warehouse.claim(name)
        self._warehouse.execute(
            f"CREATE TABLE IF NOT EXISTS {self._warehouse.qualified(name)} ({EVENT.toDDL()}) "
            f"USING json LOCATION {sql_string(self.folder.path)}"
        )
        self._warehouse.forget_files(name)

    def holds(self, event_key: str) -> bool:
        return self._file(event_key).exists()

    def record(
        self, event_key: str, event_type: str, payload: dict[str, Any], **origin: Any
    ) -> None:
        """Write the event uniquely identified by ``event_key``."""
        job_id = self._warehouse.root.path
        digest = hashlib.sha256(f"{job_id}/{event_key}".encode()).digest()
        event = {
            "event_id": int.from_bytes(digest[:8], signed=True),
            "event_time": datetime.now(UTC).isoformat(timespec="microseconds"),
            "event_type": event_type,
            "origin": {"job_id": job_id, **origin},
            "details": json.dumps({event_type: payload}),
        }
        with self._warehouse.draft_of(self._file(event_key)) as staging_file:
            staging_file.write_text(json.dumps(event) + "\n")

    def read(self) -> DataFrame:
        return self._warehouse.spark.read.schema(EVENT).json(self.folder.path)

    def quality_report(self) -> DataFrame:
        """Return passing and failing record counts per dataset and rule for the latest update."""
        events_df = flatten_events(self.read())
        return quality_report(events_df, latest_updates(events_df)).drop("job_id")

    def stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self._warehouse.spark)
            .schema(EVENT)
            .json(self.folder.path)
        )

    def _file(self, event_key: str) -> Location:
        return self.folder / f"{event_key}.json"
