"""Job deployment configuration, loaded from a TOML file."""

import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.jobs.medallion import MedallionJob
from cupel.jobs.sales import parse_statuses
from cupel.model import CUSTOMER_CHANGE, CUSTOMER_RULES, ORDER, ORDER_RULES
from cupel.operators.conform import extend_schema
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import stream_folder, stream_table


@dataclass(frozen=True)
class JobConfig:
    """A job's sources, output location and data quality rules.

    Attributes:
        root: The shared directory for the job's tables, checkpoints and event log.
        namespace: The catalog schema in which the tables are registered.
        orders: The order source: a catalog table, or a Parquet directory if it contains a slash.
        customer_changes: The customer change feed, in the same format as ``orders``.
        landing_folder: Optional landing directory for order files.
        statuses: Comma-separated statuses that get a gold view. Overrides ``custom.orderStatus``.
    """

    root: str
    namespace: str
    orders: str
    customer_changes: str
    landing_folder: str | None = None
    statuses: str | None = None
    order_rules: dict[str, str] = field(default_factory=ORDER_RULES.copy)
    customer_rules: dict[str, str] = field(default_factory=CUSTOMER_RULES.copy)

    @classmethod
    def load(cls, path: str | Path) -> "JobConfig":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def open(self, spark: SparkSession) -> MedallionJob:
        """Build the job, resuming from any state that earlier runs stored under ``root``."""
        return MedallionJob(
            Warehouse(spark, self.root, self.namespace),
            _stream(spark, self.orders, ORDER),
            _stream(spark, self.customer_changes, CUSTOMER_CHANGE),
            self.landing_folder,
            statuses=None if self.statuses is None else parse_statuses(self.statuses),
            order_rules=self.order_rules,
            customer_rules=self.customer_rules,
        )


def _stream(spark: SparkSession, source: str, declared_schema: StructType) -> DataFrame:
    """Stream a table as is, or a directory with the declared schema plus any extra columns."""
    if "/" not in source:
        return stream_table(spark, source)
    has_data = bool(spark.read.schema(declared_schema).parquet(source).take(1))
    inferred_schema = (
        spark.read.option("mergeSchema", True).parquet(source).schema
        if has_data
        else declared_schema
    )
    return stream_folder(spark, source, extend_schema(declared_schema, inferred_schema))
