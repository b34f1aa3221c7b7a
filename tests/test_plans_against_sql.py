"""Compare every plan that has a SQL equivalent with DuckDB on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from cupel.plans import (
    backfill,
    backfill_sql,
    corrections,
    corrections_sql,
    customers,
    customers_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    landing,
    landing_sql,
    medallion,
    medallion_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    tables,
    tables_sql,
    validation,
    validation_sql,
)
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql

SQL_BY_PLAN = {
    medallion.medallion_full_run: medallion_sql.COMBINED_FEED_GOLD,
    medallion.medallion_incremental_run: medallion_sql.GOLD_AFTER_EACH_UPDATE,
    medallion.medallion_restart_recovery: medallion_sql.LAYER_ROW_COUNTS,
    medallion.simple_medallion_refresh: medallion_sql.UNVALIDATED_SALES_BY_EXPORT_SEGMENT,
    medallion.run_quality_report: medallion_sql.SINGLE_UPDATE_RULE_TOTALS,
    medallion.medallion_source_columns: medallion_sql.SILVER_WITH_LOAD_NUMBERS,
    medallion.medallion_named_views: medallion_sql.ROWS_PER_VIEW,
    corrections.customer_erasure: corrections_sql.LAYERS_AFTER_ERASURE,
    corrections.medallion_load_rollback: corrections_sql.LAYERS_BEFORE_AND_AFTER_RETRACTION,
    ingest.landing_schema_evolution: ingest_sql.FILE_ORDERS_WITH_ADDED_COLUMNS,
    history.history_from_snapshots: history_sql.HISTORY_FROM_EXPORTS,
    ingest.orders_bronze_ingest: ingest_sql.BRONZE_ORDERS,
    ingest.csv_orders_ingest: ingest_sql.BRONZE_FILE_ORDERS,
    ingest.orders_union_append: ingest_sql.COMBINED_FEED_ORDERS,
    ingest.stream_add_append_flow: ingest_sql.APPENDS_PER_FLOW,
    ingest.stream_dedup_orders: ingest_sql.DISTINCT_ORDERS,
    ingest.orders_upsert_latest: ingest_sql.LATEST_ORDERS,
    ingest.order_status_history: ingest_sql.ORDER_STATUS_HISTORY,
    landing.landing_file_audit: landing_sql.FILE_LOAD_AUDIT,
    landing.csv_parse_errors: landing_sql.PARSE_PROBLEMS,
    landing.quarantined_orders_table: landing_sql.INVALID_FILE_ORDERS,
    quality.orders_quarantine_staging: quality_sql.FLAGGED_ORDERS,
    quality.customer_feed_warn: quality_sql.SEGMENT_WARNINGS_PER_LOAD,
    quality.dropped_orders_capture: quality_sql.DROPPED_ORDERS,
    quality.dropped_orders_replay: quality_sql.REPAIRED_ORDERS,
    quality.custom_rule_metrics: quality_sql.CUSTOM_RULE_METRICS,
    quality.load_quality_gate: quality_sql.QUALITY_GATE_RESULTS,
    quality.rule_change_backfill: quality_sql.QUARANTINE_TRANSITIONS,
    customers.customer_scd1_stream: customers_sql.LATEST_CUSTOMERS,
    customers.scd1_partial_updates: customers_sql.PATCHED_CUSTOMERS,
    customers.dual_scd_updates: customers_sql.DIMENSION_SIZES_PER_UPDATE,
    customers.cdc_rejected_changes: customers_sql.REJECTED_CHANGES,
    customers.cdc_feed_compaction: customers_sql.COMPACTED_FEED,
    customers.cdc_sequence_conflicts: customers_sql.SEQUENCE_CONFLICTS,
    customers.snapshot_diff_changes: customers_sql.EXPORT_CORRECTIONS,
    customers.scd1_net_changes_by_load: customers_sql.NET_CHANGES_PER_LOAD,
    customers.late_change_profile: customers_sql.LATENESS_PER_LOAD,
    history.customer_scd2_stream: history_sql.CUSTOMER_VERSIONS,
    history.customer_history_lookup: history_sql.SINGLE_CUSTOMER_VERSIONS,
    history.scd2_current_customers: history_sql.OPEN_VERSIONS,
    history.scd2_late_backfill: history_sql.MERGED_INTERVALS,
    history.scd2_with_deletes: history_sql.VERSIONS_ENDED_BY_DELETES,
    history.scd2_segment_periods: history_sql.SEGMENT_PERIODS,
    history.segment_transitions: history_sql.SEGMENT_TRANSITIONS,
    history.customers_as_of_month_start: history_sql.SEGMENTS_AT_MONTH_STARTS,
    history.customer_column_changes: history_sql.COLUMN_CHANGES,
    silver.orders_silver_stream: silver_sql.SILVER_ORDERS,
    silver.silver_late_customer_merge: silver_sql.LATE_MATCHED_ORDERS,
    silver.orders_asof_customer: silver_sql.SEGMENTS_ON_ORDER_DATES,
    silver.orphan_orders: silver_sql.ORPHANS_PER_CUSTOMER,
    gold.segment_sales: gold_sql.PLAIN_TABLE_SEGMENT_SALES,
    gold.gold_segment_sales_stream: gold_sql.STAMPED_SEGMENT_SALES,
    gold.gold_sales_by_status: gold_sql.SALES_OF_LISTED_STATUSES,
    gold.gold_full_refresh_drift: gold_sql.REFRESH_DRIFT,
    gold.stream_gold_with_retractions: gold_sql.RESTATED_SALES_PER_UPDATE,
    gold.gold_status_rollup: gold_sql.SALES_AT_EVERY_GRAIN,
    gold.sales_by_segment_at_order_date: gold_sql.SALES_BY_HISTORICAL_AND_CURRENT_SEGMENT,
    gold.top_customers_per_segment: gold_sql.TOP_CUSTOMERS,
    gold.daily_sales_partition_refresh: gold_sql.DAILY_SALES,
    backfill.expect_metrics: backfill_sql.RULE_OUTCOMES_PER_FEED,
    backfill.quarantine_valid: backfill_sql.UNFLAGGED_VALID_ORDERS,
    backfill.scd1_upsert: backfill_sql.LAST_DELIVERED_ROWS,
    backfill.scd1_delete: backfill_sql.CUSTOMERS_IGNORING_DELETES,
    backfill.scd1_truncate: customers_sql.LATEST_CUSTOMERS,
    backfill.scd2_history: history_sql.CUSTOMER_VERSIONS,
    validation.row_count: validation_sql.SOURCE_ROWS_PER_LOAD,
    validation.reconcile_silver_gold: validation_sql.SILVER_GOLD_RECONCILIATION,
    validation.trace_bad_orders: validation_sql.INVALID_ORDERS_PER_LAYER,
    validation.trace_bad_customers: validation_sql.INVALID_CUSTOMERS_PER_TABLE,
    validation.duplicate_order_audit: validation_sql.DUPLICATE_ORDERS,
    validation.scd1_scd2_divergence: validation_sql.REMOVED_BUT_CURRENT_CUSTOMERS,
    monitoring.event_log_scan: monitoring_sql.DISTINCT_EVENTS,
    monitoring.quality_report_latest_update: monitoring_sql.LATEST_UPDATE_RULE_TOTALS,
    monitoring.event_log_rule_results: monitoring_sql.RULE_RESULTS,
    monitoring.quality_trend_by_update: monitoring_sql.FAILURE_TREND,
    monitoring.update_run_summary: monitoring_sql.UPDATE_SUMMARIES,
    monitoring.job_health_summary: monitoring_sql.JOB_HEALTH,
    monitoring.flow_volume_drops: monitoring_sql.VOLUME_TREND,
    monitoring.stream_daily_rule_failures: monitoring_sql.DAILY_RULE_TOTALS,
    monitoring.stream_stalled_updates: monitoring_sql.STALLED_UPDATES,
    tables.setup_source_tables: tables_sql.INITIAL_CHANGE_FEED,
    tables.table_clone: tables_sql.RAW_ORDERS,
    tables.table_metadata_readback: tables_sql.DATA_DICTIONARY,
    tables.widen_order_table: tables_sql.WIDENED_ORDERS,
    profiling.orders_column_profile: profiling_sql.ORDER_COLUMN_PROFILE,
    profiling.load_distribution_drift: profiling_sql.DRIFT_FROM_FIRST_LOAD,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(plan, session, data_dir):
    result = plan(session, data_dir)
    assert_matches_sql(result, SQL_BY_PLAN[plan], data_dir)
    assert_scalable(result)


@pytest.fixture(scope="module")
def inspected_writes():
    """Also check the physical plans of Parquet writes, since many results are just table scans."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, large_spark, small_dir, awkward_dir, inspected_writes):
    """Run the selected checks in a thread pool, since each mostly waits on Spark scheduling."""
    inputs = {"sample": (spark, small_dir), "awkward": (large_spark, awkward_dir)}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["plan"], case["data"]): pool.submit(
            check, case["plan"], *inputs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_plan_matches_sql(checks, plan, data):
    checks[plan, data].result()
