import json
import shutil
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cupel.jobs.orders import OrderTables, get_status_repair_exprs
from cupel.model import ORDER, ORDER_RULES
from cupel.operators.events import flatten_events, rule_results, summarize_updates
from cupel.session import setting
from cupel.sinks.append import AppendTable
from cupel.sinks.editable import EditableTable
from cupel.sinks.warehouse import Warehouse
from cupel.sources.tables import BATCH_BYTES_SETTING
from cupel.streaming.distinct import DeduplicatedTable
from cupel.streaming.dropped import DroppedRowsTable
from cupel.streaming.event_log import EventLog
from cupel.streaming.flows import MonitoredView, append_flow, drop_invalid_flow
from cupel.streaming.update import run_update
from tests.builders import batch, create_df, local, make_order
from tests.comparison import assert_same_rows, collect_rows

GOOD = make_order(1, 6)
MISSPELLED = make_order(2, 6, " f")
HOPELESS = make_order(3, 6, None, -1)


@pytest.fixture
def raw(warehouse):
    table = EditableTable(warehouse, "raw", ORDER)
    table.insert_values([GOOD, MISSPELLED, HOPELESS])
    return table


def read_logged_results(warehouse):
    results_df = rule_results(flatten_events(EventLog(warehouse).read()))
    return results_df.select("expectation", "passed_records", "failed_records")


def make_failing_flow(flow):
    """Return a copy of the flow that fails after writing its rows but before logging progress."""

    def store_then_fail(micro_batch):
        flow.store(micro_batch)
        raise OSError("power cut")

    return replace(flow, store=store_then_fail)


def test_crash_between_write_and_log_does_not_duplicate_rows_or_events(warehouse, raw):
    bronze = OrderTables(warehouse).bronze
    dropped = DroppedRowsTable(bronze, ORDER, ORDER_RULES)
    flow = drop_invalid_flow(raw.stream(), ORDER_RULES, bronze, dropped)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_update(warehouse, make_failing_flow(flow))
    assert run_update(warehouse, flow).rows_read(flow) == 3
    assert run_update(warehouse, flow).rows_read(flow) == 0

    assert_same_rows(bronze.read(), [GOOD])
    assert_same_rows(dropped.read().select("o_orderkey"), [(2,), (3,)])
    assert_same_rows(
        read_logged_results(warehouse),
        [("Valid Order Status", 1, 2), ("Valid Order Price", 2, 1)],
    )
    updates_df = summarize_updates(flatten_events(EventLog(warehouse).read())).orderBy(
        "started_at"
    )
    assert collect_rows(updates_df.select("final_state", "output_rows")) == [
        ("FAILED", 0),
        ("COMPLETED", 1),
        ("COMPLETED", 0),
    ]


def test_task_retries_do_not_duplicate_rows_or_metrics(warehouse, raw):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    bronze = OrderTables(warehouse).bronze
    flaky_stream = raw.stream().mapInArrow(fail_first_attempt, ORDER)
    run_update(
        warehouse,
        drop_invalid_flow(flaky_stream, {"priced": "o_totalprice > 0"}, bronze),
    )
    assert_same_rows(bronze.read(), [GOOD, MISSPELLED])
    assert_same_rows(read_logged_results(warehouse), [("priced", 2, 1)])


def test_always_false_rule_still_reports_metrics(warehouse, raw):
    bronze = OrderTables(warehouse).bronze
    run_update(warehouse, drop_invalid_flow(raw.stream(), {"no": "1 = 0"}, bronze))
    assert_same_rows(read_logged_results(warehouse), [("no", 0, 3)])


def test_missing_checkpoint_raises_instead_of_skipping_rows(warehouse, raw):
    flow = append_flow("copy", raw.stream(), AppendTable(warehouse, "copy", ORDER))
    run_update(warehouse, flow)
    shutil.rmtree(local(warehouse.root / "progress" / "copy"))
    with pytest.raises(RuntimeError, match="is gone"):
        run_update(warehouse, flow)


def test_large_backlog_is_processed_in_multiple_batches(warehouse):
    source = AppendTable(warehouse, "source", ORDER)
    target = AppendTable(warehouse, "copy", ORDER)
    for i in range(3):
        source.append(
            create_df(warehouse.spark, [make_order(i, 6)], ORDER), f"load_{i}"
        )
    with setting(warehouse.spark, BATCH_BYTES_SETTING, "1"):
        flow = append_flow("copy", source.stream(), target)
    assert run_update(warehouse, flow).tags(flow) == ["copy_0", "copy_1", "copy_2"]
    assert_same_rows(target.read(), source.read())


def test_new_flow_can_append_to_table_with_existing_writers_and_readers(warehouse, raw):
    union = AppendTable(warehouse, "both", ORDER)
    target = AppendTable(warehouse, "onward", ORDER)
    existing_flow, new_flow = (
        append_flow(name, raw.stream(), union) for name in ("first", "added")
    )
    downstream_flow = append_flow("onward", union.stream(), target)
    run_update(warehouse, existing_flow, downstream_flow)
    raw.insert_values([GOOD])
    update = run_update(warehouse, existing_flow, new_flow, downstream_flow)
    assert [
        update.rows_read(flow) for flow in (existing_flow, new_flow, downstream_flow)
    ] == [1, 4, 5]
    assert_same_rows(target.read(), collect_rows(raw.read()) * 2)


def test_monitored_view_logs_metrics_once_for_multiple_consumers(warehouse, raw):
    view = MonitoredView(
        warehouse, "checked", raw.stream(), {"priced": "o_totalprice > 0"}
    )
    received_counts = []
    consumers = [
        lambda micro_batch: received_counts.append(micro_batch.rows.count())
    ] * 3
    view_stream = warehouse.spark.readStream.table(f"{warehouse.namespace}_checked")
    external_flow = append_flow(
        "outsider", view_stream, AppendTable(warehouse, "copy", ORDER)
    )
    update = run_update(warehouse, view.flow_into(consumers), external_flow)
    assert received_counts == [3, 3, 3] and update.rows_written(external_flow) == 3
    assert_same_rows(read_logged_results(warehouse), [("priced", 2, 1)])


def test_staged_rows_are_routed_to_exactly_one_branch_after_crash(warehouse, raw):
    orders = OrderTables(warehouse)
    valid_table = AppendTable(warehouse, "passed", ORDER)
    staging_flow = orders.stage.flow_from(raw.stream())
    branches = orders.quarantine_flow(), append_flow(
        "passed", orders.stage.valid, valid_table
    )
    run_update(warehouse, staging_flow, *branches)
    raw.insert_values([GOOD])
    with pytest.raises(StreamingQueryException):
        run_update(warehouse, make_failing_flow(staging_flow))
    run_update(warehouse, staging_flow, *branches)

    assert_same_rows(valid_table.read(), [GOOD, GOOD])
    assert_same_rows(
        warehouse.read("orders_quarantine"), [(*MISSPELLED, True), (*HOPELESS, True)]
    )
    assert not warehouse.spark.catalog.tableExists(orders.stage.table.qualified_name)
    assert all(
        "/_is_quarantined=" in path for path in orders.stage.table.read().inputFiles()
    )


def test_repaired_rows_are_replayed_exactly_once(warehouse, raw, monkeypatch):
    bronze = OrderTables(warehouse).bronze
    dropped = DroppedRowsTable(bronze, ORDER, ORDER_RULES)
    flow = drop_invalid_flow(raw.stream(), ORDER_RULES, bronze, dropped)
    run_update(warehouse, flow)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bronze, "append", lambda rows, tag: 1 / 0)
        dropped.replay(get_status_repair_exprs())
    raw.insert_values([make_order(4, 6, "p ")])
    run_update(warehouse, flow)

    assert [dropped.replay(get_status_repair_exprs()) for _ in range(2)] == [2, 0]
    assert_same_rows(
        bronze.read(), [GOOD, make_order(2, 6, "F"), make_order(4, 6, "P")]
    )
    assert_same_rows(
        warehouse.read("orders_bronze_dropped"),
        [(*HOPELESS, "Valid Order Status,Valid Order Price")],
    )
    assert (
        dropped.replay(
            {"o_orderstatus": F.lit("O"), "o_totalprice": F.abs("o_totalprice")}
        )
        == 1
    )


def test_deduplication_persists_across_restarts(any_spark):
    warehouse = Warehouse.scratch(any_spark, "test")
    schema = "key int, note string"
    batches = {
        "first": [(1, None), (1, None), (1, "")],
        "second": [(1, None), (None, None), (1, "a"), (1, "A")],
        "third": [(None, None), (1, "")],
    }
    for tag in ("first", "second", "second", "third"):
        micro_batch = batch(any_spark, batches[tag], schema, tag)
        DeduplicatedTable(warehouse, "seen", micro_batch.rows.schema).append_unseen(
            micro_batch
        )
    assert_same_rows(warehouse.read("seen"), set(sum(batches.values(), [])))


def test_flow_progress_is_logged_as_json(warehouse, raw):
    flow = drop_invalid_flow(
        raw.stream(), {"it's": "true"}, OrderTables(warehouse).bronze
    )
    update = run_update(warehouse, flow)
    event = EventLog(warehouse).read().filter("event_type = 'flow_progress'").first()
    assert tuple(event.origin) == (warehouse.root.path, update.id, "orders_bronze", 0)
    assert json.loads(event.details)["flow_progress"]["data_quality"][
        "expectations"
    ] == [
        {
            "name": "it's",
            "dataset": "orders_bronze",
            "passed_records": 3,
            "failed_records": 0,
        }
    ]
