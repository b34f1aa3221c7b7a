"""Tests that a small batch reads, shuffles and rewrites only a small fraction of a large table."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from cupel.jobs.medallion import MedallionJob
from cupel.model import CUSTOMER_CHANGE, ORDER
from cupel.operators.changes import ChangeFeed
from cupel.session import materialize, setting
from cupel.sinks.append import AppendTable
from cupel.sinks.keyed import BUCKET_BYTES_SETTING
from cupel.sinks.warehouse import Warehouse
from cupel.streaming import distinct
from cupel.streaming.dimensions import Scd2Table, Scd1RangeTable
from cupel.streaming.update import Batch
from tests.builders import (
    BASE_TIME,
    batch,
    make_change,
    create_df,
    local,
    generate_incompressible_text,
    make_order,
    get_physical_plan,
    measure_shuffle_bytes,
)
from tests.comparison import assert_same_rows

SCHEMA = "key long, seq long, note string"
FEED = ChangeFeed(("key",), "seq", ("note",))


@pytest.fixture
def warehouse(large_spark):
    return Warehouse.scratch(large_spark, "test")


def count_rows_written(table, rows, tag):
    existing_files = set(table.read().inputFiles())
    table.apply(batch(table.spark, rows, SCHEMA, tag))
    new_files = set(table.read().inputFiles()) - existing_files
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in new_files
    )


def test_late_change_rewrites_small_fraction_of_closed_history(warehouse):
    changes_df = warehouse.spark.range(40_000).selectExpr(
        "id % 4000 AS key", "id AS seq", "'' AS note"
    )
    table = Scd2Table(warehouse, "history", FEED, changes_df.schema)
    with setting(warehouse.spark, BUCKET_BYTES_SETTING, "14000"):
        table.apply(Batch(changes_df, "all", BASE_TIME))
        assert 40 <= len(table.partition_values("closed_")) <= 100
        assert count_rows_written(table, [(7, 8, "late")], "late") < 0.05 * 36_000
    assert table.read().count() == 40_001
    assert_same_rows(
        warehouse.read("history").filter("key = 7 AND __start_at < 4000"),
        [(7, "", 7, 8), (7, "late", 8, 4007)],
    )
    partitions_df = warehouse.spark.sql(
        f"SHOW PARTITIONS {warehouse.qualified('history__files')}"
    )
    assert partitions_df.count() == len(table.partition_values())


def test_merge_into_multiple_buckets_shuffles_rows_once(warehouse):
    rows = [(n % 500, n, generate_incompressible_text(n)) for n in range(1000)]
    change_batch = Batch(
        materialize(create_df(warehouse.spark, rows, SCHEMA)), "all", BASE_TIME
    )
    table = Scd2Table(warehouse, "history", FEED, change_batch.rows.schema)
    with setting(warehouse.spark, BUCKET_BYTES_SETTING, "500000"):
        shuffle_bytes = measure_shuffle_bytes(
            warehouse.spark, lambda: table.apply(change_batch)
        )
    assert len(table.partition_values("closed_")) > 1
    assert shuffle_bytes < 1.5 * len(rows) * len(generate_incompressible_text(0))
    assert_same_rows(table.read().select("key", "__start_at", "note"), rows)


def test_upserting_new_and_recent_keys_rewrites_only_last_range(warehouse):
    initial_df = warehouse.spark.range(8000).selectExpr(
        "id AS key", "0L AS seq", "'old' AS note"
    )
    table = Scd1RangeTable(warehouse, "latest", FEED, initial_df.schema)
    table.apply(Batch(initial_df, "all", BASE_TIME))
    recent_rows = [(key, 1, "new") for key in range(7990, 8050)]
    assert count_rows_written(table, recent_rows, "recent") < 0.1 * 8000
    extreme_key_rows = [(-(2**63), 1, "lowest"), (2**63 - 1, 1, "highest")]
    table.apply(
        batch(
            warehouse.spark, [*extreme_key_rows, (4000, -1, "stale")], SCHEMA, "strays"
        )
    )
    expected = [
        *((key, 0, "old") for key in range(7990)),
        *recent_rows,
        *extreme_key_rows,
    ]
    assert_same_rows(warehouse.read("latest").select("key", "seq", "note"), expected)


def test_deduplication_compares_batch_only_with_candidate_duplicates(
    warehouse, monkeypatch
):
    candidate_dfs = []
    find_candidates = distinct._suspects

    def capture_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(distinct, "_suspects", capture_candidates)
    table = distinct.DeduplicatedTable(
        warehouse, "seen", warehouse.spark.range(0).schema
    )
    table.append_unseen(Batch(warehouse.spark.range(50_000), "all", BASE_TIME))
    small_batch = Batch(warehouse.spark.range(49_900, 50_020), "few", BASE_TIME)
    assert table.append_unseen(small_batch).rows_written == 20
    assert 100 <= candidate_dfs[0].count() < 110
    assert "BroadcastHashJoin" in get_physical_plan(candidate_dfs[0])


def test_landing_and_silver_flows_read_input_once(warehouse):
    spark = warehouse.spark
    landing = (warehouse.root / "landing").make_folder()
    orders = AppendTable(warehouse, "raw", ORDER)
    changes = AppendTable(warehouse, "feed", CUSTOMER_CHANGE)
    orders.append(
        create_df(spark, [make_order(n, min(n % 30, 20)) for n in range(900)], ORDER),
        "all",
    )
    changes.append(
        create_df(
            spark, [make_change(n, "MARINE", 0) for n in range(21)], CUSTOMER_CHANGE
        ),
        "all",
    )
    (local(landing) / "a.csv").write_text(
        "\n".join([",".join(ORDER.names), *["1,6,O,5"] * 99])
    )
    update = MedallionJob(
        warehouse, orders.stream(), changes.stream(), landing.path
    ).update()
    input_rows_by_flow = {
        query.name.rpartition(".")[2]: sum(
            progress.numInputRows for progress in query.recentProgress
        )
        for query in update._queries
    }
    assert 100 <= input_rows_by_flow["landing_files"] < 1.1 * 100
    assert 999 <= input_rows_by_flow["orders_silver"] < 1.1 * 999
