"""Reports and monitors built on a multi-job event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.events import (
    RULE_KEY,
    UPDATE,
    failure_trend,
    flatten_events,
    job_health,
    latest_updates,
    quality_report,
    rule_results,
    summarize_updates,
    volume_trend,
)
from cupel.plans.replay import SourceReplay
from cupel.sources.tables import read_input
from cupel.streaming.rule_monitor import DailyRuleTotals
from cupel.streaming.update import run_update
from cupel.streaming.watchdog import StalledUpdateMonitor


def event_log_scan(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    """Return deduplicated events with the origin struct flattened, optionally for one job."""
    return _read_events(spark, data_dir, job_id).distinct()


def quality_report_latest_update(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    """Count passing and failing records per dataset and rule in each job's latest update.

    Also registers the temp views ``job_events`` and ``latest_updates`` for ad hoc queries.
    """
    _read_events(spark, data_dir, job_id).createOrReplaceTempView("job_events")
    latest_updates(spark.table("job_events")).createOrReplaceTempView("latest_updates")
    return quality_report(spark.table("job_events"), spark.table("latest_updates"))


def event_log_rule_results(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    """Return one flattened row per rule result in the log, optionally for one job."""
    context_columns = ["event_time", *UPDATE, "flow_name", "batch_id"]
    results = rule_results(
        _read_events(spark, data_dir, job_id), "event_id", *context_columns
    )
    return results.select(
        "event_id",
        "result_no",
        *context_columns,
        *RULE_KEY,
        "passed_records",
        "failed_records",
    ).distinct()


def quality_trend_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule failure rates per update, flagging those over 3x the prior five-update rate."""
    return failure_trend(_read_events(spark, data_dir))


def update_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each update's start time, duration, final state and output row count."""
    return summarize_updates(_read_events(spark, data_dir))


def job_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's outcomes and updates since its last success, for on-call engineers."""
    return job_health(_read_events(spark, data_dir))


def flow_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag updates where a flow wrote under half its baseline rows, which row-level rules miss."""
    return volume_trend(_read_events(spark, data_dir))


def stream_daily_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log over two updates, maintaining daily pass and fail counts per rule."""
    replay = _replay_log_in_halves(spark, data_dir, "daily_failures")
    monitor = DailyRuleTotals(replay.warehouse)
    flow = monitor.flow_from(flatten_events(replay.stream("event_log")))
    for _ in replay:
        run_update(replay.warehouse, flow)
    return monitor.read()


def stream_stalled_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in two runs, flagging updates with no progress in their first ten minutes."""
    replay = _replay_log_in_halves(spark, data_dir, "stalled_updates")
    monitor = StalledUpdateMonitor(replay.warehouse)
    flow = monitor.flow_from(flatten_events(replay.stream("event_log")))
    for _ in replay:
        run_update(replay.warehouse, flow)
    return monitor.alerts.read()


def _read_events(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    return flatten_events(read_input(spark, data_dir, "event_log"), job_id)


def _replay_log_in_halves(
    spark: SparkSession, data_dir: str, label: str
) -> SourceReplay:
    """Build a two-step replay that splits the log at the midpoint of its event time range."""
    times = read_input(spark, data_dir, "event_log").select(
        F.unix_seconds("event_time").alias("t")
    )
    midpoint = times.agg(F.expr("(min(t) + max(t)) div 2")).first()[0] or 0
    predicates = [
        f"event_time {op} timestamp_seconds({midpoint})" for op in ("<=", ">")
    ]
    return SourceReplay(spark, data_dir, label, predicates)
