import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cupel.jobs.customers import CustomerTables
from cupel.jobs.late_customers import LateCustomerSilverTable
from cupel.jobs.restated import RestatedSales
from cupel.model import CUSTOMER_CHANGE, ORDER
from cupel.plans.inputs import to_validated_orders
from cupel.sinks.editable import EditableTable
from cupel.sinks.keyed import KeyedTable
from cupel.streaming.totals import PartitionedTotals, RunningTotals
from cupel.streaming.update import run_update
from tests.builders import BASE_TIME, at, batch, make_change, make_order
from tests.comparison import assert_same_rows

MONTH = StructType().add("month", "string")
AMOUNT = StructType().add("amount", "long")
AMOUNTS_SCHEMA = "month string, amount long"


@pytest.fixture
def orders(warehouse):
    return EditableTable(warehouse, "raw_orders", ORDER)


@pytest.fixture
def changes(warehouse):
    return EditableTable(warehouse, "raw_changes", CUSTOMER_CHANGE)


def test_running_totals_ignore_replayed_batch(warehouse):
    for tag in ("first", "second", "second"):
        micro_batch = batch(
            warehouse.spark, [("jan", 1), (None, 2), ("feb", None)], AMOUNTS_SCHEMA, tag
        )
        RunningTotals(warehouse, "totals", MONTH, AMOUNT).add(micro_batch)
    assert_same_rows(
        warehouse.read("totals"),
        [("jan", 2, BASE_TIME), (None, 4, BASE_TIME), ("feb", None, BASE_TIME)],
    )


def test_partitioned_totals_rewrite_only_affected_partitions(warehouse):
    table = PartitionedTotals(warehouse, "totals", MONTH, AMOUNT, partition_by="month")
    table.add(
        batch(warehouse.spark, [("jan", 1), ("feb", 2)], AMOUNTS_SCHEMA, "first"), 1
    )
    for _ in range(2):
        table.add(
            batch(warehouse.spark, [("feb", 3), ("mar", 4)], AMOUNTS_SCHEMA, "second"),
            2,
        )
    assert_same_rows(
        warehouse.read("totals"), [("jan", 1, 1), ("feb", 5, 2), ("mar", 4, 2)]
    )
    assert [path.rpartition("/")[2] for path in table.superseded()] == ["month=feb"]


def test_sales_are_restated_to_latest_customer_segment_after_crash(
    warehouse, orders, changes, monkeypatch
):
    def update_and_read_gold():
        job = RestatedSales(warehouse, orders.stream(), changes.stream())
        run_update(warehouse, job.flow)
        return job.gold.read().select("c_mktsegment", "orders_count", "sales_sum")

    orders.insert_values([make_order(1, 6), make_order(None, 7), make_order(3, None)])
    changes.insert_values([make_change(6, "MARINE", 0), make_change(8, "IDLE", 0)])
    assert_same_rows(update_and_read_gold(), [("MARINE", 1, 10), (None, 1, 20)])

    orders.insert_values([make_order(4, 6), make_order(5, None)])
    changes.insert_values(
        [
            make_change(6, "ENERGY", 2),
            make_change(6, "LATE", 1),
            make_change(7, "NEW", 1),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", lambda *args: 1 / 0)
        update_and_read_gold()
    assert_same_rows(
        update_and_read_gold(), [("ENERGY", 2, 20), ("NEW", 0, 10), (None, 2, 20)]
    )


def test_only_unmatched_orders_are_rejoined_to_customers(warehouse, orders, changes):
    customers = CustomerTables(warehouse, changes.stream())
    silver = LateCustomerSilverTable(warehouse, customers.history)
    flows = customers.history_flow(), silver.flow_from(
        to_validated_orders(orders.stream())
    )
    orders.insert_values(
        [make_order(1, 6), make_order(2, 7), make_order(2, 7), make_order(3, None)]
    )
    changes.insert_values([make_change(6, None, 0)])
    run_update(warehouse, *flows, run_time=BASE_TIME)

    orders.insert_values([make_order(4, 6)])
    changes.insert_values([make_change(6, "MARINE", 1), make_change(7, "ENERGY", 1)])
    run_update(warehouse, *flows, run_time=at(1))
    for _ in range(2):
        silver.match_waiting()

    assert_same_rows(
        warehouse.read(silver.name).select(
            "o_orderkey", "c_mktsegment", "_insert_date"
        ),
        [
            (1, None, BASE_TIME),
            *[(2, "ENERGY", BASE_TIME)] * 2,
            (3, None, BASE_TIME),
            (4, "MARINE", at(1)),
        ],
    )
    assert all("=waiting_" in path for path in silver.superseded())
