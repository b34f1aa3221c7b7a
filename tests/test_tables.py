import shutil
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.jobs.setup import set_up_sources
from cupel.model import CUSTOMER, ORDER
from cupel.operators.validation import union_with_labels
from cupel.session import materialize, get_scratch_root
from cupel.sinks.append import AppendTable
from cupel.sinks.editable import EditableTable, describe_table
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.snapshot import PartitionedTable, SnapshotTable, save_as_table
from cupel.sinks.warehouse import NameConflictError, Warehouse
from cupel.sources.files import Location
from tests.builders import (
    BASE_TIME,
    at,
    make_change,
    create_df,
    local,
    make_order,
    reopen_warehouse,
)
from tests.comparison import assert_same_rows

PAIR_SCHEMA = StructType().add("key", "string").add("n", "long")


def pairs(warehouse, *rows):
    return create_df(warehouse.spark, rows, PAIR_SCHEMA)


def make_failing_df(warehouse):
    df = warehouse.spark.range(100, numPartitions=4)
    return df.selectExpr("'a' AS key", "IF(id < 99, id, raise_error('disk full')) AS n")


def assert_table_rows(table, expected_rows):
    """Assert that direct and catalog reads both return exactly the expected rows."""
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(table.warehouse.read(table.name), expected_rows)


def test_append_is_idempotent_per_tag(warehouse):
    table = AppendTable(warehouse, "log", PAIR_SCHEMA)
    assert_table_rows(table, [])
    for tag in ("one_0", "other_0", "one_0"):
        assert table.append(pairs(warehouse, ("a", 1), ("a", 1)), tag) == 2
    assert_table_rows(table, [("a", 1)] * 4)


def test_reads_are_isolated_from_later_appends(warehouse):
    table = AppendTable(warehouse, "log", PAIR_SCHEMA)
    counts = {}
    for batch_id in (1, 2):
        table.append(pairs(warehouse, ("a", batch_id)), f"batch_{batch_id}")
        counts[batch_id] = table.read().groupBy("key").count()
    assert_same_rows(union_with_labels(counts, "read"), [(1, "a", 1), (2, "a", 2)])


@pytest.mark.parametrize(
    "kind, options, write",
    [
        (AppendTable, {}, AppendTable.append),
        (SnapshotTable, {}, SnapshotTable.replace),
        (PartitionedTable, {"partition_by": "key"}, PartitionedTable.replace),
    ],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    warehouse, kind, options, write
):
    table = kind(warehouse, "result", PAIR_SCHEMA, **options)
    write(table, pairs(warehouse, ("a", 1)), "first")
    with pytest.raises(Exception, match="disk full"):
        write(table, make_failing_df(warehouse), "second")
    assert_table_rows(table, [("a", 1)])
    write(table, pairs(warehouse, ("b", 2)), "second")
    assert_same_rows(warehouse.read("result").filter("key = 'b'"), [("b", 2)])


@pytest.mark.parametrize(
    "kind, options", [(SnapshotTable, {}), (PartitionedTable, {"partition_by": "key"})]
)
def test_replay_recovers_from_failed_catalog_update(
    warehouse, monkeypatch, kind, options
):
    table = kind(warehouse, "result", PAIR_SCHEMA, **options)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "execute", lambda statement: 1 / 0)
        table.replace(pairs(warehouse, ("a", 1)), "first")
    table.replace(pairs(warehouse, ("a", 1)), "first")
    assert_table_rows(table, [("a", 1)])


def test_snapshot_self_overwrite_is_idempotent_per_tag(warehouse):
    table = SnapshotTable(warehouse, "result", PAIR_SCHEMA)
    table.replace(pairs(warehouse, ("a", 1)), "first")
    original_df = table.read()
    for tag in ("second", "second", "first"):
        table.replace(table.read().withColumn("n", F.col("n") + 1), tag)
    assert_table_rows(table, [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])
    assert [path.rpartition("-")[2] for path in table.superseded()] == ["first"]


def test_save_as_table_overwrites_existing_rows(warehouse):
    save_as_table(warehouse, "result", pairs(warehouse, ("a", 1)))
    save_as_table(warehouse, "result", pairs(warehouse, ("b", 2)))
    assert_same_rows(warehouse.read("result"), [("b", 2)])


def test_only_specified_partitions_are_overwritten(warehouse):
    special_key = "it's 100% a/b=c:007"
    table = PartitionedTable(warehouse, "parts", PAIR_SCHEMA, partition_by="key")
    table.replace(
        pairs(warehouse, (special_key, 1), ("changed", 2), ("emptied", 3)), "first"
    )
    original_files = set(table.read().inputFiles())
    table.replace_partitions(
        pairs(warehouse, ("changed", 4), ("007", 5)), "second", ["emptied"]
    )
    assert_table_rows(table, [(special_key, 1), ("changed", 4), ("007", 5)])
    assert len(original_files & set(table.read().inputFiles())) == 1
    assert len(table.superseded()) == 2


def test_tables_remain_usable_after_deleting_superseded_directories(warehouse):
    snapshot_table = SnapshotTable(warehouse, "whole", PAIR_SCHEMA)
    partitioned_table = PartitionedTable(
        warehouse, "parts", PAIR_SCHEMA, partition_by="key"
    )
    partitioned_table.replace(pairs(warehouse, ("kept", 0)), "start")
    for version in range(3):
        snapshot_table.replace(
            pairs(warehouse, ("changed", version)), f"write_{version}"
        )
        partitioned_table.replace_partitions(snapshot_table.read(), f"write_{version}")
        for path in snapshot_table.superseded() + partitioned_table.superseded():
            shutil.rmtree(local(Location(warehouse.spark, path)))
    assert_table_rows(snapshot_table, [("changed", 2)])
    assert_table_rows(partitioned_table, [("kept", 0), ("changed", 2)])


def test_null_partition_value_is_rejected_and_leaves_no_staged_files(warehouse):
    table = PartitionedTable(warehouse, "parts", PAIR_SCHEMA, partition_by="key")
    with pytest.raises(ValueError, match="null"):
        table.replace(pairs(warehouse, (None, 1)), "first")
    assert_table_rows(table, [])
    assert not list(local(warehouse.root / "drafts").iterdir())


def test_new_session_recovers_tables_from_warehouse_directory(warehouse):
    def declare_tables(target_warehouse):
        return (
            AppendTable(target_warehouse, "log", PAIR_SCHEMA),
            SnapshotTable(target_warehouse, "result", PAIR_SCHEMA),
            PartitionedTable(
                target_warehouse, "parts", PAIR_SCHEMA, partition_by="key"
            ),
        )

    append_table, snapshot_table, partitioned_table = declare_tables(warehouse)
    for write in (
        append_table.append,
        snapshot_table.replace,
        partitioned_table.replace,
    ):
        write(pairs(warehouse, ("a", 1)), "first")
    for table in declare_tables(reopen_warehouse(warehouse)):
        assert_table_rows(table, [("a", 1)])


@pytest.mark.parametrize(
    "kind, options, write",
    [
        (AppendTable, {}, AppendTable.append),
        (
            PartitionedTable,
            {"partition_by": "key"},
            PartitionedTable.replace_partitions,
        ),
    ],
)
def test_redeclaring_table_with_new_columns_evolves_schema(
    warehouse, kind, options, write
):
    write(
        kind(warehouse, "growing", PAIR_SCHEMA, **options),
        pairs(warehouse, ("a", 1)),
        "narrow",
    )
    evolved_df = pairs(warehouse, ("b", 2)).withColumn("flag", F.lit(True))
    table = kind(warehouse, "growing", evolved_df.schema, **options)
    write(table, evolved_df, "wide")
    assert_table_rows(table, [("a", 1, None), ("b", 2, True)])


def add_up(existing, added):
    return existing.unionByName(added).groupBy("key").agg(F.sum("n").alias("n"))


def test_keyed_table_adds_buckets_and_rewrites_only_affected_bucket(large_spark):
    warehouse = Warehouse.scratch(large_spark, "test")
    table = KeyedTable(warehouse, "sums", PAIR_SCHEMA, ["key"])
    table.merge(pairs(warehouse, ("0", 1), (None, 1)), "few", add_up)
    assert len(table.partition_values()) == 1

    table.merge(pairs(warehouse, *((str(n), 1) for n in range(1000))), "many", add_up)
    assert len(table.partition_values()) > 3
    superseded_count = len(table.superseded())
    for _ in range(2):
        table.merge(pairs(warehouse, (None, 5)), "one", add_up)
    assert len(table.superseded()) == superseded_count + 1
    assert_table_rows(
        table, [("0", 2), (None, 6), *((str(n), 1) for n in range(1, 1000))]
    )


def test_clone_is_independent_and_created_only_once(warehouse):
    source = EditableTable(warehouse, "source", PAIR_SCHEMA)
    source.insert_values([("a", 1)])
    copy = EditableTable.clone(warehouse, "copy", source.read())
    source.insert_values([("b", 2)])
    warehouse.spark.sql(f"INSERT INTO {copy.qualified_name} VALUES ('c', 3)")
    assert_table_rows(
        EditableTable.clone(warehouse, "copy", source.read()), [("a", 1), ("c", 3)]
    )
    assert_table_rows(
        EditableTable.clone(warehouse, "source", copy.read()), [("a", 1), ("b", 2)]
    )


def test_inserted_values_are_cast_to_column_types(warehouse):
    schema = StructType.fromDDL("day date, price decimal(6,2), note string")
    table = EditableTable(warehouse, "typed", schema)
    table.insert_values([("2024-02-29", 7, None), (None, 1.005, "x")])
    table.insert(
        create_df(warehouse.spark, [(2.675,), (float("nan"),), (1e9,)], "price double")
    )
    assert_table_rows(
        table,
        [
            (date(2024, 2, 29), Decimal("7.00"), None),
            (None, Decimal("1.01"), "x"),
            (None, Decimal("2.68"), None),
            *[(None, None, None)] * 2,
        ],
    )
    with pytest.raises(ValueError):
        table.insert_values([("2024-02-29", 7)])


def test_adding_columns_does_not_rewrite_files(warehouse):
    table = EditableTable(warehouse, "narrow", PAIR_SCHEMA)
    table.insert_values([("a", 1)])
    original_files = table.read().inputFiles()
    for _ in range(2):
        table.add_columns(StructType().add("flag", "boolean"))
    assert table.read().inputFiles() == original_files
    assert_table_rows(table, [("a", 1, None)])
    table.update({"flag": F.col("n") > 0}, "backfill")
    assert_table_rows(table, [("a", 1, True)])
    with pytest.raises(ValueError, match="flog"):
        table.update({"flog": F.lit(True)}, "typo")


def test_rerunning_setup_preserves_later_changes(warehouse):
    def run_setup(target_warehouse, run_time):
        orders_df = create_df(target_warehouse.spark, [make_order(1, 6)], ORDER)
        customers_df = create_df(
            target_warehouse.spark, [make_change(6, "MARINE", 0)[:8]], CUSTOMER
        )
        return set_up_sources(
            target_warehouse, orders_df, customers_df, run_time
        ).customer_changes

    run_setup(warehouse, BASE_TIME).insert_values([make_change(6, "MARINE", 1, "D")])
    expected = [make_change(6, "MARINE", -72), make_change(6, "MARINE", 1, "D")]
    assert_table_rows(run_setup(warehouse, at(5)), expected)
    assert_table_rows(run_setup(reopen_warehouse(warehouse), at(9)), expected)


def test_externally_created_tables_and_views_are_not_overwritten(warehouse):
    names = "orders_raw", "customer_raw", "orders_bronze"
    for name in names:
        pairs(warehouse, ("mine", 1)).write.saveAsTable(warehouse.qualified(name))
    warehouse.spark.sql(f"CREATE VIEW {warehouse.qualified('report')} AS SELECT 1")
    locations = [warehouse.catalog_entry(name)["location"] for name in names]

    orders_df = create_df(warehouse.spark, [make_order(1, 6)], ORDER)
    customers_df = create_df(warehouse.spark, [], CUSTOMER)
    assert [
        t.location for t in set_up_sources(warehouse, orders_df, customers_df)
    ] == locations[:2]
    with pytest.raises(NameConflictError):
        AppendTable(warehouse, "orders_bronze", ORDER)
    with pytest.raises(NameConflictError):
        warehouse.create_view("report", "SELECT 2")
    for name, location in zip(names, locations):
        assert_same_rows(warehouse.read(name), [("mine", 1)])
        assert warehouse.catalog_entry(name)["location"] == location


def test_describe_table_returns_catalog_metadata(warehouse):
    comment = "the clerk's \\ ${env:HOME} table"
    table = AppendTable(
        warehouse, "log", PAIR_SCHEMA, comment=comment, quality="bronze"
    )
    assert_same_rows(
        describe_table(warehouse.spark, table.qualified_name),
        [
            ("log", "key", 1, "string", False, comment, "bronze", 0),
            ("log", "n", 2, "bigint", False, comment, "bronze", 0),
        ],
    )


@pytest.mark.parametrize("name", ["", "a b", "../up", "x`y"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="unfit"):
        AppendTable(warehouse, name, PAIR_SCHEMA)


def test_scratch_space_uses_shared_checkpoint_directory(spark, warehouse):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir = str(local(Location(spark, checkpoint_dir)))
    assert str(local(warehouse.root.parent)) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
