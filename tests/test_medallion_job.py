from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cupel.jobs.medallion import MedallionJob
from cupel.jobs.orders import get_status_repair_exprs
from cupel.jobs.sales import GoldTable, get_configured_statuses, parse_statuses
from cupel.jobs.simple import SimpleJob
from cupel.model import CUSTOMER, CUSTOMER_CHANGE, ORDER
from cupel.operators.events import FLOW_PROGRESS, flatten_events, rule_results
from cupel.sinks.append import AppendTable
from cupel.sinks.editable import EditableTable, describe_table
from cupel.sources.tables import stream_folder
from cupel.streaming.event_log import EventLog
from cupel.streaming.flows import append_flow
from cupel.streaming.update import run_update
from tests.builders import (
    BASE_TIME,
    make_change,
    create_df,
    local,
    make_order,
    reopen_warehouse,
)
from tests.comparison import assert_same_rows, collect_rows


class FakeSources:
    """Source tables and a landing directory for a job, populated by the tests."""

    def __init__(self, warehouse):
        self.orders = EditableTable(warehouse, "raw_orders", ORDER)
        self.changes = EditableTable(warehouse, "raw_changes", CUSTOMER_CHANGE)
        self.landing = local((warehouse.root / "landing").make_folder())

    def send_file(self, name, *lines):
        (self.landing / name).write_text("\n".join([",".join(ORDER.names), *lines]))

    def job(self, warehouse, with_files=True):
        return MedallionJob(
            warehouse,
            stream_folder(warehouse.spark, self.orders.location, ORDER),
            stream_folder(warehouse.spark, self.changes.location, CUSTOMER_CHANGE),
            str(self.landing) if with_files else None,
            statuses=["O", "F"],
        )


@pytest.fixture
def sources(warehouse):
    fake_sources = FakeSources(warehouse)
    fake_sources.orders.insert_values(
        [
            make_order(1, 6),
            make_order(None, 6),
            make_order(2, 7, "F"),
            make_order(3, 6, "o"),
        ]
    )
    fake_sources.changes.insert_values(
        [make_change(6, "MARINE", 0), make_change(8, None, 0)]
    )
    fake_sources.send_file("a.csv", "4,6,O,5", "3,6,O,-5")
    return fake_sources


def gold(warehouse, view="orders_gold"):
    return warehouse.read(view).select("c_mktsegment", "orders_count", "sales_sum")


def test_job_lifecycle_from_initial_load_to_full_refresh(warehouse, sources):
    job = sources.job(warehouse, with_files=False)
    job.update(BASE_TIME)
    assert_same_rows(
        warehouse.read("orders_gold"),
        [("MARINE", 1, 20, BASE_TIME), (None, 1, 10, BASE_TIME)],
    )
    assert_same_rows(gold(warehouse, "orders_gold_f"), [(None, 1, 10)])
    assert_same_rows(
        job.sales.reconcile(), [("O", 2, 1, 1, 1, False), ("F", 1, 1, 1, 0, True)]
    )
    for layer in ("bronze", "silver", "gold"):
        metadata_df = describe_table(
            warehouse.spark, warehouse.qualified(f"orders_{layer}")
        )
        assert metadata_df.first().quality == layer

    # In a new session, add the file source and replay a repaired order. Customer 6 changes segment.
    warehouse = reopen_warehouse(warehouse)
    sources.changes.insert_values(
        [make_change(6, "ENERGY", 1), make_change(7, "ENERGY", 1)]
    )
    job = sources.job(warehouse)
    started_at = datetime.now(UTC)
    assert job.replay_dropped(get_status_repair_exprs()) == 1
    job.update()
    assert_same_rows(
        gold(warehouse), [("MARINE", 1, 20), (None, 1, 10), ("ENERGY", 2, 15)]
    )
    assert all(
        row[-1] >= started_at for row in collect_rows(warehouse.read("orders_gold"))
    )
    assert_same_rows(
        job.events.quality_report(),
        [
            ("customer_changes", "Valid Market Segment", 2, 0),
            ("orders_flagged", "Valid Order Status", 3, 0),
            ("orders_flagged", "Valid Order Price", 2, 1),
        ],
    )
    assert_same_rows(job.trace_orders(3), [(3, 0, 1, 1, 2, 1, 1)])
    assert_same_rows(job.trace_customers(6, 8), [(6, 0, 1, 2, 4), (8, 0, 1, 1, 0)])

    job.full_refresh()
    warehouse = reopen_warehouse(warehouse)
    assert not sources.job(warehouse).update().reports
    assert_same_rows(gold(warehouse), [("ENERGY", 4, 45)])
    assert warehouse.read("orders_silver").count() == 5


def test_every_flow_recovers_from_crash_after_write(warehouse, sources, monkeypatch):
    crashed_batches = set()
    original_record = EventLog.record

    def crash_once_per_batch(log, subject, event_type, payload, **origin):
        if event_type == FLOW_PROGRESS and subject not in crashed_batches:
            crashed_batches.add(subject)
            raise OSError("power cut")
        original_record(log, subject, event_type, payload, **origin)

    monkeypatch.setattr(EventLog, "record", crash_once_per_batch)
    job = sources.job(warehouse)
    for _layer in ("bronze", "union", "staging", "silver", "gold"):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.update()
    job.update()

    assert len(crashed_batches) == 9
    assert dict(collect_rows(job.row_counts())) == {
        "orders_bronze": 3,
        "files_bronze": 2,
        "orders_union": 5,
        "orders_quarantine": 1,
        "orders_silver": 4,
        "customer_scd1": 2,
        "customer_scd2": 2,
        "gold_orders": 3,
    }
    assert rule_results(flatten_events(warehouse.read("event_log"))).count() == 5


def test_failed_full_refresh_keeps_existing_tables_active(warehouse, sources):
    def fail_on_gold_flow(flow_name, _):
        if flow_name.startswith("status_sales_gold"):
            raise OSError("power cut")

    job = sources.job(warehouse, with_files=False)
    job.update()
    sources.changes.insert_values([make_change(6, "ENERGY", 1)])
    sources.orders.insert_values([make_order(9, 6)])
    with pytest.raises(StreamingQueryException):
        job.full_refresh(on_batch=fail_on_gold_flow)
    assert_same_rows(gold(warehouse), [("MARINE", 1, 20), (None, 1, 10)])
    sources.job(warehouse, with_files=False).update()
    assert_same_rows(
        gold(warehouse), [("MARINE", 1, 20), (None, 1, 10), ("ENERGY", 1, 10)]
    )


def test_extra_source_columns_propagate_to_silver_and_join_view(warehouse):
    extra_columns = {
        "sales.channel": "map('web', named_struct('a b', 1))",
        "region": "'north'",
    }
    orders_df = create_df(
        warehouse.spark, [make_order(1, 6), make_order(2, 6, "?")], ORDER
    )
    orders_df = orders_df.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in extra_columns.items())
    )
    changes_df = create_df(
        warehouse.spark, [make_change(6, "MARINE", 0)], CUSTOMER_CHANGE
    )
    changes_df = changes_df.selectExpr("*", "explode(array(2, 3, 1)) AS region")
    streams = (
        EditableTable.clone(warehouse, *table).stream()
        for table in [("o", orders_df), ("c", changes_df)]
    )
    MedallionJob(warehouse, *streams).update()

    [row] = warehouse.read("orders_silver").collect()
    assert (row["sales.channel"]["web"]["a b"], row.region, row.c_region) == (
        1,
        "north",
        3,
    )
    assert warehouse.read("customer_scd1").first().region == 3
    joined_stream = warehouse.spark.readStream.table(
        warehouse.session_name("joined_vw")
    )
    target = AppendTable(warehouse, "copy", joined_stream.schema)
    run_update(warehouse, append_flow("copy", joined_stream, target))
    assert target.read().collect() == [row[:-1]]
    assert (
        warehouse.comment_of("joined_vw")
        == "join customer and orders unioned bronze tables"
    )


def test_simple_job_uses_latest_customer_snapshot(warehouse, sources):
    job = SimpleJob(warehouse, sources.orders.stream())
    for segment in ("MARINE", "ENERGY"):
        job.refresh(
            create_df(warehouse.spark, [make_change(6, segment, 0)[:8]], CUSTOMER)
        )
        assert_same_rows(gold(warehouse), [(segment, 2, 30), (None, 1, 10)])


def test_parse_statuses_trims_and_deduplicates():
    assert parse_statuses("O, F,O,NA") == ["O", "F", "NA"]


@pytest.mark.parametrize("listed", ["O,it's", "O,,F", "O,o", "O F"])
def test_parse_statuses_rejects_invalid_values(listed):
    with pytest.raises(ValueError):
        parse_statuses(listed)


def test_default_status_produces_empty_output(warehouse):
    assert get_configured_statuses(warehouse.spark) == ["NA"]
    GoldTable(warehouse)
    output_df = warehouse.read("orders_gold_na")
    assert output_df.columns == [
        "c_mktsegment",
        "orders_count",
        "sales_sum",
        "_insert_date",
    ]
    assert output_df.isEmpty()
