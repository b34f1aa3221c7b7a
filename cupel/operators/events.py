"""Job event log analytics: rule results, latest updates, run summaries and quality trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import is_true
from cupel.functions.json import (
    STRICT_JSON_OPTIONS,
    extract_json_field,
    extract_json_objects,
)
from cupel.functions.times import whole_seconds_between
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import with_row_number, with_preceding_sums
from cupel.operators.ranking import get_max_per_key
from cupel.operators.sizing import ensure_size_estimate
from cupel.session import materialize

# Event types. Each is also the name of the ``details`` field that holds the event's payload.
CREATE_UPDATE = "create_update"
FLOW_PROGRESS = "flow_progress"
UPDATE_PROGRESS = "update_progress"

# JSON paths to the row count and rule results in a flow progress event, and one result's schema.
OUTPUT_ROWS_PATH = "flow_progress.metrics.num_output_rows"
RULE_RESULTS_PATH = "flow_progress.data_quality.expectations"
RULE_RESULT_SCHEMA = (
    "name string, dataset string, passed_records bigint, failed_records bigint"
)

FINAL_STATES = ("COMPLETED", "FAILED", "CANCELED")

UPDATE = ["job_id", "update_id"]
RULE_KEY = ["dataset", "expectation"]


def flatten_events(event_log: DataFrame, job_id: str | None = None) -> DataFrame:
    """Flatten the ``origin`` struct into top-level columns, optionally filtering to one job.

    The other functions in this module expect events in this form.
    """
    if job_id is not None:
        event_log = event_log.filter(F.col("origin.job_id") == job_id)
    return event_log.select(
        "event_id", "event_time", "event_type", "origin.*", "details"
    )


def is_event(event_type: str) -> Column:
    return F.col("event_type") == event_type


def filter_update_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``job_id`` and ``update_id``."""
    return events.filter("job_id IS NOT NULL AND update_id IS NOT NULL")


def rule_results(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode flow progress events into one row per rule result, retaining ``keep_cols``.

    Results are numbered by ``result_no``. Malformed JSON yields no rows. Missing fields and
    non-integer counters become null. Duplicate events are exact copies, so they can be removed by
    keeping ``event_id`` and calling ``distinct``.
    """
    # Parse elements individually so that one invalid element does not null out the whole array.
    elements = extract_json_objects(F.col("details"), RULE_RESULTS_PATH)
    return (
        events.filter(is_event(FLOW_PROGRESS))
        .select(*keep_cols, F.posexplode(elements).alias("_index", "_element"))
        .select(
            *keep_cols,
            "_index",
            F.inline(
                F.array(
                    F.from_json("_element", RULE_RESULT_SCHEMA, STRICT_JSON_OPTIONS)
                )
            ),
        )
        .select(
            *keep_cols,
            (F.col("_index") + 1).alias("result_no"),
            "dataset",
            F.col("name").alias("expectation"),
            "passed_records",
            "failed_records",
        )
    )


def latest_updates(events: DataFrame) -> DataFrame:
    """Return each job's most recently created update, breaking ties by highest ``update_id``."""
    create_events = filter_update_events(events).filter(is_event(CREATE_UPDATE))
    return get_max_per_key(
        create_events, ["job_id"], ["event_time", "update_id"]
    ).select(*UPDATE)


def quality_report(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Sum passing and failing records per job, dataset and rule for the given updates.

    Events are filtered to those updates before any JSON is parsed.
    """
    progress_events = filter_update_events(events).filter(is_event(FLOW_PROGRESS))
    return (
        rule_results(
            lookup_join(
                progress_events, ensure_size_estimate(updates), UPDATE, "left_semi"
            ),
            "job_id",
        )
        .groupBy("job_id", *RULE_KEY)
        .agg(
            F.sum("passed_records").alias("passing_records"),
            F.sum("failed_records").alias("failing_records"),
        )
    )


def summarize_updates(events: DataFrame) -> DataFrame:
    """Return each created update's start time, duration, final state, flow count and row count."""
    details = F.col("details")
    is_flow_progress = is_event(FLOW_PROGRESS)
    state = extract_json_field(details, "update_progress.state", "string")
    output_rows = extract_json_field(details, OUTPUT_ROWS_PATH, "bigint")
    parsed_events = filter_update_events(events).select(
        *UPDATE,
        "event_id",
        "event_time",
        is_event(CREATE_UPDATE).alias("creates"),
        F.when(is_event(UPDATE_PROGRESS), state).alias("state"),
        F.when(is_flow_progress, F.col("flow_name")).alias("flow"),
        F.when(is_flow_progress, output_rows).alias("rows"),
    )
    state_event = F.when(
        F.col("state").isNotNull(), F.struct("event_time", "event_id", "state")
    )
    updates = (
        parsed_events.distinct()
        .groupBy(*UPDATE)
        .agg(
            F.min(F.when(F.col("creates"), F.col("event_time"))).alias("started_at"),
            F.max("event_time").alias("last_event_at"),
            F.max(state_event)["state"].alias("final_state"),
            F.count_distinct("flow").alias("flows"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("output_rows"),
        )
    )
    duration = whole_seconds_between(F.col("started_at"), F.col("last_event_at"))
    return updates.filter("started_at IS NOT NULL").select(
        *UPDATE,
        "started_at",
        "last_event_at",
        duration.alias("duration_seconds"),
        "final_state",
        "flows",
        "output_rows",
    )


def failure_trend(
    events: DataFrame, baseline_updates: int = 5, spike_factor: int = 3
) -> DataFrame:
    """Compare each rule's failure rate per update to its rate over the job's preceding updates."""
    events = filter_update_events(events)
    totals = (
        rule_results(events, *UPDATE, "event_id")
        .dropna()
        .distinct()
        .groupBy(*UPDATE, *RULE_KEY)
        .agg(
            F.sum(F.col("passed_records") + F.col("failed_records")).alias(
                "checked_records"
            ),
            F.sum("failed_records").alias("failing_records"),
        )
    )
    baseline_sums = {"_checked": "checked_records", "_failing": "failing_records"}
    trend = _with_trailing_sums(
        totals, events, RULE_KEY, baseline_updates, baseline_sums
    )
    # Compare rates by cross-multiplication so that an exact tie is never flagged as a spike.
    excess = F.expr(
        "CAST(failing_records AS decimal(19,0)) * _checked"
        f" - {spike_factor} * CAST(_failing AS decimal(19,0)) * checked_records"
    )
    is_spike = F.sign(excess) * F.sign("checked_records") * F.sign("_checked") > 0
    return trend.select(
        *UPDATE,
        *RULE_KEY,
        "started_at",
        "checked_records",
        "failing_records",
        F.try_divide("failing_records", "checked_records").alias("failure_rate"),
        F.try_divide("_failing", "_checked").alias("baseline_rate"),
        is_true(is_spike).alias("is_spike"),
    )


def job_health(events: DataFrame) -> DataFrame:
    """Count each job's updates by final state, and those started since the last completed one."""
    updates = materialize(
        summarize_updates(events).select("job_id", "started_at", "final_state")
    )
    state = F.col("final_state")
    started_at = F.col("started_at")
    completed_by_job = updates.filter(state == "COMPLETED").groupBy("job_id")
    last_completed = ensure_size_estimate(
        completed_by_job.agg(F.max(started_at).alias("last_completed_start"))
    )
    return (
        lookup_join(updates, last_completed, ["job_id"])
        .groupBy("job_id", "last_completed_start")
        .agg(
            F.count("*").alias("updates"),
            *(
                F.count_if(state == final_state).alias(final_state.lower())
                for final_state in FINAL_STATES
            ),
            F.count_if(~is_true(state.isin(*FINAL_STATES))).alias("unfinished"),
            F.count_if(~is_true(started_at <= F.col("last_completed_start"))).alias(
                "updates_since"
            ),
        )
    )


def volume_trend(
    events: DataFrame, baseline_updates: int = 5, drop_factor: int = 2
) -> DataFrame:
    """Compare each flow's output row count per update to its average over the preceding updates.

    A flow with no input logs no events. A flow missing from a completed update therefore counts
    as 0 rows, provided it reported a row count within the last ``baseline_updates`` updates.
    """
    events = filter_update_events(events)
    output_rows = extract_json_field(F.col("details"), OUTPUT_ROWS_PATH, "bigint")
    flow_totals = materialize(
        events.filter(is_event(FLOW_PROGRESS) & F.col("flow_name").isNotNull())
        .select(*UPDATE, "flow_name", "event_id", output_rows.alias("_rows"))
        .distinct()
        .groupBy(*UPDATE, "flow_name")
        .agg(F.sum("_rows").alias("output_rows")),
        "flow_totals",
    )
    missing_flows = _find_missing_flows(
        flow_totals, events, baseline_updates
    ).withColumn("output_rows", F.lit(0))
    totals = (
        flow_totals.dropna().unionByName(missing_flows).withColumn("_one", F.lit(1))
    )
    baseline_sums = {"_before": "output_rows", "_updates": "_one"}
    is_drop = f"{drop_factor} * CAST(output_rows AS decimal(19,0)) * _updates < _before"
    return _with_trailing_sums(
        totals, events, ["flow_name"], baseline_updates, baseline_sums
    ).select(
        *UPDATE,
        "flow_name",
        "started_at",
        "output_rows",
        F.try_divide("_before", "_updates").alias("baseline_rows"),
        is_true(is_drop).alias("is_drop"),
    )


def _find_missing_flows(
    flow_totals: DataFrame, events: DataFrame, lookback: int
) -> DataFrame:
    """Find flows missing from a completed update that reported rows within the lookback window."""
    sort_key = F.struct("started_at", "update_id").alias("_order")
    summaries = materialize(
        summarize_updates(events).select(*UPDATE, "final_state", sort_key)
    )
    updates = materialize(
        with_row_number(summaries, ["job_id"], "_order", "_place"), "updates"
    )
    next_positions = F.explode(
        F.sequence(F.col("_place") + 1, F.col("_place") + lookback)
    )
    return (
        flow_totals.dropna()
        .join(updates, UPDATE)
        .select("job_id", "flow_name", next_positions.alias("_place"))
        .distinct()
        .join(updates.filter("final_state = 'COMPLETED'"), ["job_id", "_place"])
        .join(flow_totals, [*UPDATE, "flow_name"], "left_anti")
        .select(*UPDATE, "flow_name")
    )


def _with_trailing_sums(
    totals: DataFrame,
    events: DataFrame,
    series_keys: list[str],
    length: int,
    sums: dict[str, str],
) -> DataFrame:
    """Add ``started_at`` and sums over each series' preceding rows to the per-update totals."""
    creates_by_update = events.filter(is_event(CREATE_UPDATE)).groupBy(*UPDATE)
    start_times = ensure_size_estimate(
        creates_by_update.agg(F.min("event_time").alias("started_at"))
    )
    # Materialize because the sliced window reads these totals several times.
    update_totals = materialize(
        lookup_join(totals, start_times, UPDATE, "inner"), "update_totals"
    )
    with_sort_key = update_totals.withColumn(
        "_order", F.struct("started_at", "update_id")
    )
    return with_preceding_sums(
        with_sort_key, ["job_id", *series_keys], "_order", length, sums
    )
