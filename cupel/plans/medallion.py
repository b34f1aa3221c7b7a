"""End-to-end runs of the medallion job."""

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cupel.jobs.customers import CustomerTables
from cupel.jobs.medallion import MedallionJob
from cupel.jobs.orders import OrderTables
from cupel.jobs.simple import SimpleJob
from cupel.model import ORDER_RULES, schema_of
from cupel.operators.history import END
from cupel.operators.quality import QUARANTINE_FLAG_COLUMN
from cupel.operators.sales import SEGMENT
from cupel.operators.validation import union_with_labels
from cupel.plans.inputs import RUN_TIME
from cupel.plans.replay import SourceReplay, land_all_files
from cupel.session import create_empty_df
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import read_input, stream_input
from cupel.streaming.event_log import EventLog
from cupel.streaming.flows import drop_invalid_flow
from cupel.streaming.update import INSERT_DATE_COLUMN, Batch, BatchReport, Flow, Update

SOURCES = ("orders_raw", "customer_feed")
VIEW_COUNTS_SCHEMA = schema_of(
    view_name=StringType(),
    view_comment=StringType(),
    row_count=LongType(),
    segment_rows=LongType(),
)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both order feeds and the customer feed through every layer in one update.

    Returns the gold table: order count and sales per market segment.
    """
    job = _build_job_for_all_input(Warehouse.scratch(spark, "full_run"), data_dir)
    job.update()
    _assert_no_new_batches(job)
    return job.sales.gold.by_segment().drop(INSERT_DATE_COLUMN)


def medallion_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with load numbers as extra source columns and return the silver table."""
    warehouse = Warehouse.scratch(spark, "source_columns")
    job = MedallionJob(
        warehouse,
        stream_input(spark, data_dir, "orders_raw"),
        stream_input(spark, data_dir, "customer_feed").withColumnRenamed(
            "load_no", "c_load_no"
        ),
        land_all_files(warehouse, data_dir),
    )
    job.update()
    return job.sales.silver.read().drop(QUARANTINE_FLAG_COLUMN, END, INSERT_DATE_COLUMN)


def medallion_named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, then read each of its named views as a new consumer would.

    Returns each view's comment, row count and number of rows with a non-null market segment.
    """
    warehouse = Warehouse.scratch(spark, "named_views")
    _build_job_for_all_input(warehouse, data_dir, statuses=["O", "F"]).update()

    consumer = Warehouse.scratch(spark, "view_consumer")
    view_counts = AppendTable(consumer, "received", VIEW_COUNTS_SCHEMA)

    def count_view_rows(view: str, df: DataFrame) -> DataFrame:
        labels = F.lit(view), F.lit(warehouse.comment_of(view))
        segment_count = F.count(SEGMENT) if SEGMENT in df.columns else F.lit(None)
        return df.agg(*labels, F.count("*"), segment_count).toDF(
            *VIEW_COUNTS_SCHEMA.names
        )

    def build_count_flow(view: str) -> Flow:
        def write_batch(batch: Batch) -> None:
            view_counts.append(count_view_rows(view, batch.rows), batch.tag)

        stream = spark.readStream.table(warehouse.session_name(view))
        # An empty stream produces no batch, so seed a zero count to still report its view.
        view_counts.append(
            count_view_rows(view, create_empty_df(spark, stream.schema)),
            f"{view}_opened",
        )
        return Flow(
            view, stream.select(*{SEGMENT}.intersection(stream.columns)), write_batch
        )

    streaming_views = (
        "valid_order_data",
        "invalid_order_data",
        "customer_bronze_vw",
        "joined_vw",
    )
    with Update(consumer) as update:
        update.run_branches(*([build_count_flow(view)] for view in streaming_views))
    for view in ("orders_gold_o", "orders_gold_f"):
        view_counts.append(count_view_rows(view, warehouse.read(view)), view)
    sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "segment_rows"))
    return view_counts.read().groupBy("view_name", "view_comment").agg(*sum_exprs)


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the early loads, then the rest, and return the gold table after each update."""
    replay = SourceReplay(spark, data_dir, "incremental_run")
    job = MedallionJob(replay.warehouse, *_open_sources(replay))
    gold_by_update = {}
    for update_no in replay:
        job.update()
        gold_by_update[update_no] = job.sales.gold.by_segment().drop(INSERT_DATE_COLUMN)
    return union_with_labels(gold_by_update, "update_no")


def medallion_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the second update, restart the job and return row counts per layer.

    The update fails after the staging table and its rule metrics are written but before the flow's
    progress is committed, which is when a restart could duplicate rows.
    """
    replay = SourceReplay(spark, data_dir, "recovery_drill")
    sources = _open_sources(replay)
    job = MedallionJob(replay.warehouse, *sources)
    replay_steps = iter(replay)
    next(replay_steps)
    job.update()
    next(replay_steps)
    _run_update_with_injected_failure(job, after_flow=job.orders.stage.table.name)
    for name in ("customer_scd1", "customer_scd2", "orders_gold"):
        # Raises if the failure has left a published table unreadable.
        replay.warehouse.read(name).isEmpty()

    restarted_job = MedallionJob(replay.warehouse, *sources)
    restarted_job.update()
    _assert_no_new_batches(restarted_job)
    return restarted_job.row_counts()


def simple_medallion_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Refresh ``SimpleJob`` on the early loads, then the rest, and return the gold table."""
    replay = SourceReplay(spark, data_dir, "simple_job")
    job = SimpleJob(replay.warehouse, replay.stream("orders_raw"))
    for _ in replay:
        job.refresh(read_input(spark, data_dir, "customer_snapshot"), run_time)
    return job.gold.read()


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the validation flows and build the update's quality report from its event log."""
    warehouse = Warehouse.scratch(spark, "quality_run")
    orders = OrderTables(warehouse)
    customers = CustomerTables(
        warehouse, stream_input(spark, data_dir, "customer_feed")
    )
    table_feed = stream_input(spark, data_dir, "orders_raw")
    bronze_flow = drop_invalid_flow(table_feed, ORDER_RULES, orders.bronze)
    with Update(warehouse) as update:
        update.run_branches(
            [bronze_flow, orders.stage.flow_from(orders.bronze.stream())],
            [
                orders.loader(land_all_files(warehouse, data_dir)).flow(
                    orders.stage.store
                )
            ],
            [customers.checked.flow_into([])],
        )
    return EventLog(warehouse).quality_report()


def _build_job_for_all_input(
    warehouse: Warehouse, data_dir: str, **options
) -> MedallionJob:
    streams = (
        stream_input(warehouse.spark, data_dir, name).drop("load_no")
        for name in SOURCES
    )
    return MedallionJob(
        warehouse, *streams, land_all_files(warehouse, data_dir), **options
    )


def _open_sources(replay: SourceReplay) -> tuple[DataFrame, DataFrame, str]:
    return (
        *(replay.stream(name).drop("load_no") for name in SOURCES),
        replay.landing_folder(),
    )


def _assert_no_new_batches(job: MedallionJob) -> None:
    if job.update().reports:
        raise RuntimeError("An update without new input stored a batch")


def _run_update_with_injected_failure(job: MedallionJob, after_flow: str) -> None:
    message = "failure staged by the recovery drill"

    def inject_failure(flow_name: str, _: BatchReport) -> None:
        if flow_name == after_flow:
            raise InterruptedError(message)

    try:
        job.update(on_batch=inject_failure)
    except StreamingQueryException as error:
        if message not in str(error):
            raise
    else:
        raise RuntimeError(f"The drill could not interrupt {after_flow}")
