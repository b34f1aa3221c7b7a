"""Tests for event log reports using hand-written synthetic events, including malformed JSON."""

import json

from cupel.model import EVENT
from cupel.operators.events import (
    failure_trend,
    flatten_events,
    job_health,
    rule_results,
    summarize_updates,
    volume_trend,
)
from tests.builders import at, create_df
from tests.comparison import assert_same_rows

EXPECTATION_RESULT = {
    "name": 'a "rule"',
    "dataset": "orders",
    "passed_records": 5,
    "failed_records": 1,
}


def progress(output_rows=9, results=(EXPECTATION_RESULT,)):
    payload = {
        "metrics": {"num_output_rows": output_rows},
        "data_quality": {"expectations": results},
    }
    return json.dumps({"flow_progress": payload})


def log(spark, *updates):
    """Build a job's flattened event log from one ``(final_state, *progress_details)`` tuple per update."""
    events = []
    for update_index, (final_state, *progress_details) in enumerate(updates):
        origin = {"job_id": "job", "update_id": str(update_index), "flow_name": "flow"}
        final_event = "update_progress", json.dumps(
            {"update_progress": {"state": final_state}}
        )
        for event_type, details in [
            ("create_update", "{}"),
            *(("flow_progress", d) for d in progress_details),
            final_event,
        ]:
            events.append((len(events), at(update_index), event_type, origin, details))
    return flatten_events(create_df(spark, events, EVENT))


def test_ignores_json_with_trailing_content(spark):
    valid_json = progress()
    suffixes = [
        f",{valid_json}",
        "]",
        "] junk",
        f",{valid_json}]",
        ',{"_seal":0}]',
        "}",
        valid_json,
    ]
    events_df = log(
        spark,
        (
            "COMPLETED",
            f" {valid_json}\n",
            *(valid_json + suffix for suffix in suffixes),
        ),
    )
    assert_same_rows(rule_results(events_df), [(1, "orders", 'a "rule"', 5, 1)])
    assert summarize_updates(events_df).first().output_rows == 9


def test_non_object_expectation_results_have_null_fields(spark):
    events_df = log(
        spark,
        (
            "COMPLETED",
            progress(
                results=[
                    json.dumps(EXPECTATION_RESULT),
                    [EXPECTATION_RESULT],
                    EXPECTATION_RESULT,
                ]
            ),
        ),
    )
    assert_same_rows(
        rule_results(events_df).select("result_no", "passed_records"),
        [(1, None), (2, None), (3, 5)],
    )


def test_missing_flow_progress_is_flagged_as_volume_drop(spark):
    baseline_updates = [("COMPLETED", progress(1000))] * 2
    later_updates = [
        ("COMPLETED",),
        ("FAILED",),
        ("COMPLETED", "cut off"),
        ("COMPLETED", progress(333)),
    ]
    trend_df = volume_trend(
        log(spark, ("COMPLETED", progress(2000)), *baseline_updates, *later_updates)
    )
    assert_same_rows(
        trend_df.select("update_id", "output_rows", "is_drop"),
        [
            ("0", 2000, False),
            ("1", 1000, False),
            ("2", 1000, False),
            ("3", 0, True),
            ("6", 333, True),
        ],
    )


def test_job_health_assigns_one_outcome_per_update(spark):
    states = ["FAILED", "COMPLETED", "CANCELED", "CANCELED", "RUNNING", None, "RUNNING"]
    health_df = job_health(log(spark, *((state,) for state in states)))
    assert health_df.columns[2:] == [
        "updates",
        "completed",
        "failed",
        "canceled",
        "unfinished",
        "updates_since",
    ]
    assert_same_rows(health_df, [("job", at(1), 7, 1, 1, 2, 3, 5)])


def test_flags_spike_when_failure_rate_exceeds_three_times_five_update_baseline(spark):
    failure_counts = [1, 3, 7, 0, 0, 0, 7]
    results = [
        EXPECTATION_RESULT | {"passed_records": 100 - n, "failed_records": n}
        for n in failure_counts
    ]
    trend_df = failure_trend(
        log(spark, *(("COMPLETED", progress(results=[r])) for r in results))
    )
    baseline_rates = [None, 1 / 100, 4 / 200, 11 / 300, 11 / 400, 11 / 500, 10 / 500]
    assert_same_rows(
        trend_df.select("failing_records", "baseline_rate", "is_spike"),
        zip(failure_counts, baseline_rates, [n == 7 for n in failure_counts]),
    )
