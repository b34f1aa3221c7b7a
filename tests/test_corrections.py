"""Test customer erasure and rollback of previously ingested data, using synthetic customers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.jobs.erasure import erase_customers
from cupel.jobs.medallion import MedallionJob
from cupel.jobs.reversible import ReversibleJob
from cupel.model import CUSTOMER_CHANGE, ORDER
from cupel.sinks.append import AppendTable
from cupel.sources.files import Location
from cupel.streaming.flows import append_flow
from cupel.streaming.update import run_update
from tests.builders import (
    make_change,
    create_df,
    local,
    generate_incompressible_text,
    make_order,
    reopen_warehouse,
    measure_shuffle_bytes,
)
from tests.comparison import assert_same_rows


def with_name(row, name):
    return row[0], name, *row[2:]


def read_parquet_files(warehouse):
    files = (path for path in local(warehouse.root).rglob("[!.]*") if path.is_file())
    return {
        path: data for path in files if (data := path.read_bytes()).startswith(b"PAR1")
    }


def find_files_containing(warehouse, text):
    return [
        path
        for path in read_parquet_files(warehouse)
        if text in str(pq.ParquetFile(path).read().to_pylist())
    ]


def open_job(warehouse, job_class=MedallionJob):
    orders = AppendTable(warehouse, "raw", ORDER)
    feed = AppendTable(warehouse, "feed", CUSTOMER_CHANGE)
    job = job_class(
        warehouse,
        orders.stream(),
        feed.stream(),
        (warehouse.root / "landing").make_folder().path,
    )

    def load(new_orders, new_changes):
        for table, rows in (orders, new_orders), (feed, new_changes):
            table.append(
                create_df(warehouse.spark, rows, table.schema),
                f"load_{len(table.tags())}",
            )
        job.update()

    return job, feed, load


@pytest.mark.parametrize("in_a_later_run", [False, True])
def test_erasure_removes_or_reports_every_copy_of_pii(warehouse, in_a_later_run):
    job, feed, load = open_job(warehouse)
    for hour in (0, 1):
        pii_changes = [
            with_name(make_change(6, "MARINE", time), "Secret Ltd")
            for time in (hour, None)
        ]
        load(
            [make_order(1, 6), make_order(2, 7)],
            [*pii_changes, with_name(make_change(7, "ENERGY", hour), "Public Ltd")],
        )
    if in_a_later_run:
        job, feed, _ = open_job(warehouse := reopen_warehouse(warehouse))
    requests = create_df(
        warehouse.spark, [(6,), (6,), (None,), (99,)], "c_custkey long"
    )

    residual_paths = [
        Path(path.removeprefix("file:"))
        for path in erase_customers(job, requests, [feed])
    ]
    assert bool(residual_paths) == in_a_later_run
    assert all(
        any(map(path.is_relative_to, residual_paths))
        for path in find_files_containing(warehouse, "Secret")
    )
    silver = warehouse.read("orders_silver").select(
        "c_custkey", "c_name", "c_mktsegment"
    )
    assert_same_rows(silver, [(6, None, "MARINE"), (7, "Public Ltd", "ENERGY")] * 2)

    files_before = read_parquet_files(warehouse)
    erase_customers(job, requests, [feed])
    assert not job.update().reports and read_parquet_files(warehouse) == files_before


def test_erasure_does_not_shuffle_stored_orders(warehouse):
    job, feed, load = open_job(warehouse)
    orders = [
        (*make_order(n, 6 + n % 2)[:-1], generate_incompressible_text(n))
        for n in range(500)
    ]
    load(orders, [make_change(6, "MARINE", 0), make_change(7, "ENERGY", 0)])
    requests = create_df(warehouse.spark, [(6,)], "c_custkey long")
    shuffle_bytes = measure_shuffle_bytes(
        warehouse.spark, lambda: erase_customers(job, requests, [feed])
    )
    assert shuffle_bytes < 100 * len(generate_incompressible_text(0))
    silver = warehouse.read("orders_silver").select("c_custkey", "c_name")
    assert_same_rows(silver, [(6, None), (7, "name")] * 250)


def test_withdraw_rolls_back_bad_load(warehouse):
    job, _, load = open_job(warehouse, ReversibleJob)
    load([make_order(1, 6)], [make_change(6, "FIRST", 0), make_change(7, "FIRST", 0)])
    for name in ("bad.csv", "not bad.csv"):
        (local(warehouse.root) / "landing" / name).write_text(
            f"{','.join(ORDER.names)}\n4,7,O,5\n4,7,?,5"
        )
    load(
        [make_order(2, 6), make_order(666, 7)],
        [make_change(6, "BAD", 1), make_change(None, "BAD", 2, "T")],
    )
    load([make_order(3, 6)], [make_change(6, "LAST", 3)])

    def withdraw_bad_load():
        bad_files_df = create_df(warehouse.spark, [("bad.csv",)], "file_name string")
        job.withdraw(
            F.col("o_orderkey") == 666, bad_files_df, F.col("c_mktsegment") == "BAD"
        )

    withdraw_bad_load()
    silver = warehouse.read("orders_silver").select("o_orderkey", "c_mktsegment")
    assert_same_rows(silver, [(1, "FIRST"), (2, "FIRST"), (3, "LAST"), (4, "FIRST")])
    latest = warehouse.read("customer_scd1").select("c_custkey", "c_mktsegment")
    assert_same_rows(latest, [(6, "LAST"), (7, "FIRST")])
    assert_same_rows(
        warehouse.read("orders_gold").drop("_insert_date"),
        [("FIRST", 3, 25), ("LAST", 1, 10)],
    )
    assert warehouse.read("orders_quarantine").count() == 1

    files_before = read_parquet_files(warehouse)
    withdraw_bad_load()
    assert not job.update().reports and read_parquet_files(warehouse) == files_before


def test_interrupted_amend_completes_on_retry(warehouse, monkeypatch):
    numbers = warehouse.spark.range(9, numPartitions=3)
    source, target = (
        AppendTable(warehouse, name, numbers.schema) for name in ("numbers", "copy")
    )
    source.append(numbers, "all")
    amend_args = (lambda df: df.filter("id < 5")), (lambda df: df.filter("id >= 5"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "find_last", lambda *_: 1 / 0)
        source.amend(*amend_args)
    source.amend(*amend_args)
    run_update(warehouse, append_flow("copy", source.stream(), target))
    assert_same_rows(target.read(), [(n,) for n in range(5, 9)])
