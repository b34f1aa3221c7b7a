"""Tests for streaming monitors using synthetic late, duplicate and out-of-order events."""

import random
from datetime import timedelta

from cupel.model import EVENT, ORDER
from cupel.operators.events import flatten_events
from cupel.plans.monitoring import event_log_rule_results
from cupel.plans.monitoring_sql import DAILY_RULE_TOTALS, RULE_RESULTS, STALLED_UPDATES
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.event_log import EventLog
from cupel.streaming.flows import drop_invalid_flow
from cupel.streaming.rule_monitor import DailyRuleTotals
from cupel.streaming.update import Update, run_update
from cupel.streaming.watchdog import StalledUpdateMonitor
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import BASE_TIME, create_df, make_order
from tests.comparison import assert_matches_sql, collect_rows


def test_monitors_are_independent_of_arrival_order(warehouse, tmp_path):
    events = generate_edge_case_tables(seed=5)["event_log"]
    random.Random(5).shuffle(events)
    log = AppendTable(warehouse, "log", EVENT)
    for batch_index in range(3):
        log.append(
            create_df(warehouse.spark, events[batch_index::3], EVENT),
            f"part_{batch_index}",
        )
        monitors = totals, stall_monitor = DailyRuleTotals(
            warehouse
        ), StalledUpdateMonitor(warehouse)
        with Update(warehouse) as update:
            update.run_branches(
                *([m.flow_from(flatten_events(log.stream()))] for m in monitors)
            )

    data_dir = write_tables(tmp_path, {"event_log": events})
    assert_matches_sql(totals.read(), DAILY_RULE_TOTALS, data_dir)
    assert_matches_sql(stall_monitor.alerts.read(), STALLED_UPDATES, data_dir)


def test_alert_is_raised_after_timeout_and_retracted_by_late_progress(warehouse):
    log = AppendTable(warehouse, "log", EVENT)

    def process_event_and_get_alerts(event_id, event_type, **time_offset):
        origin = {"job_id": "job", "update_id": "u1"}
        event = (
            event_id,
            BASE_TIME + timedelta(seconds=17, **time_offset),
            event_type,
            origin,
            None,
        )
        log.append(
            create_df(warehouse.spark, [event], EVENT), f"event_{len(log.tags())}"
        )
        stall_monitor = StalledUpdateMonitor(warehouse)
        run_update(warehouse, stall_monitor.flow_from(flatten_events(log.stream())))
        return collect_rows(warehouse.read("stalled_updates").select("event_id"))

    assert process_event_and_get_alerts(1, "create_update") == []
    assert process_event_and_get_alerts(2, "user_action", minutes=10) == []
    assert process_event_and_get_alerts(
        3, "flow_progress", minutes=10, microseconds=1
    ) == [(1,)]
    assert process_event_and_get_alerts(4, "flow_progress", minutes=10) == []
    assert process_event_and_get_alerts(1, "create_update") == []


def test_monitor_can_stream_event_log_of_running_job(warehouse):
    source, target = (
        AppendTable(warehouse, name, ORDER) for name in ("source", "checked")
    )
    source.append(
        create_df(warehouse.spark, [make_order(1, 6), make_order(2, None)], ORDER),
        "first",
    )
    run_update(
        warehouse,
        drop_invalid_flow(source.stream(), {"buyer": "o_custkey > 0"}, target),
    )

    monitor_warehouse = Warehouse.scratch(warehouse.spark, "test")
    monitor = DailyRuleTotals(monitor_warehouse)
    run_update(
        monitor_warehouse,
        monitor.flow_from(flatten_events(EventLog(warehouse).stream())),
    )
    assert collect_rows(monitor.read().drop("event_day")) == [
        ("checked", "buyer", 1, 1, 1)
    ]


def test_rule_results_can_be_filtered_by_job_id(spark, awkward_dir):
    results_df = event_log_rule_results(spark, awkward_dir, job_id="main")
    assert_matches_sql(results_df, f"{RULE_RESULTS} WHERE job_id = 'main'", awkward_dir)
