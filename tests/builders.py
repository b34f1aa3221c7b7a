"""Helpers for building test rows, DataFrames and batches."""

import random
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sinks.warehouse import Warehouse
from cupel.sources.files import Location
from cupel.streaming.update import Batch

BASE_TIME = datetime(2024, 1, 10, tzinfo=UTC)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def batch(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str, tag: str
) -> Batch:
    return Batch(create_df(spark, rows, schema), tag, BASE_TIME)


def at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def make_order(
    key: int | None,
    customer_key: int | None,
    status: str | None = "O",
    price: int | None = 10,
):
    amount = None if price is None else Decimal(price)
    return (
        key,
        customer_key,
        status,
        amount,
        date(2024, 1, 5),
        "1-RUSH",
        "Desk-0001",
        0,
        "note",
    )


def make_change(
    key: int | None, segment: str | None, hours: float | None, action: str = "I"
):
    change_time = None if hours is None else at(hours)
    return (
        key,
        "name",
        "address",
        1,
        "phone",
        Decimal(0),
        segment,
        "note",
        action,
        change_time,
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory, simulating a new process with no persistent metastore."""
    return Warehouse(
        warehouse.spark.newSession(), warehouse.root.path, f"{warehouse.namespace}_b"
    )


def local(location: Location) -> Path:
    return Path(location.path.removeprefix("file:"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each stage it triggers."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    stages_before = iter_stages_newest_first()
    last_stage_id = stages_before.next().stageId() if stages_before.hasNext() else -1
    action()
    new_stages = []
    stages_after = iter_stages_newest_first()
    while (
        stages_after.hasNext()
        and (stage := stages_after.next()).stageId() > last_stage_id
    ):
        new_stages.append(stage)
    return new_stages


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def generate_incompressible_text(seed: int, length: int = 2000) -> str:
    """Generate random text that resists compression, so it shows up in shuffle metrics."""
    return random.Random(seed).randbytes(length // 2).hex()
