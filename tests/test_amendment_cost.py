"""Test that corrections shuffle few unaffected rows, using synthetic orders and customers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.jobs.reversible import ReversibleJob
from cupel.operators.joins import sparse_join
from cupel.session import clone_session
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from tests.builders import (
    make_change,
    create_df,
    local,
    generate_incompressible_text,
    make_order,
    measure_shuffle_bytes,
)
from tests.comparison import assert_same_rows
from tests.test_corrections import open_job


def test_withdraw_does_not_shuffle_unaffected_orders(warehouse):
    job, _, load = open_job(warehouse, ReversibleJob)
    load(
        [(*make_order(n, 6)[:-1], generate_incompressible_text(n)) for n in range(500)],
        [make_change(6, "FIRST", 0)],
    )
    load([make_order(500, 6), make_order(666, 6)], [make_change(6, "BAD", 1)])
    bad_files_df = create_df(warehouse.spark, [], "file_name string")
    withdraw_args = (
        F.col("o_orderkey").isin(0, 666),
        bad_files_df,
        F.col("c_mktsegment") == "BAD",
    )
    assert measure_shuffle_bytes(
        warehouse.spark, lambda: job.withdraw(*withdraw_args)
    ) < 100 * len(generate_incompressible_text(0))
    silver = warehouse.read("orders_silver").select("o_orderkey", "c_mktsegment")
    assert_same_rows(silver, [(n, "FIRST") for n in range(1, 501)])


def test_amend_is_atomic_for_file_with_multiple_row_groups(spark):
    small_block_conf = {
        "parquet.block.size": "4096",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    warehouse = Warehouse.scratch(clone_session(spark, small_block_conf), "test")
    numbers = warehouse.spark.range(20_000, numPartitions=1)
    table = AppendTable(warehouse, "numbers", numbers.schema)
    table.append(numbers, "all")
    [file] = local(table.folder).rglob("part-*")
    assert pq.read_metadata(file).num_row_groups > 1
    with pytest.raises(ValueError, match="gathered"):
        table.amend(lambda df: df, lambda df: df.repartition(2), gather=False)
    table.amend(lambda df: df, lambda df: df.filter("id % 2 = 0"), gather=False)
    assert_same_rows(table.read(), numbers.filter("id % 2 = 0"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(large_spark, how):
    facts = large_spark.range(300).selectExpr("id", "nullif(id % 50, 7) AS key")
    lookup = create_df(
        large_spark, [(0, "a"), (5, "b"), (5, "c"), (None, "d")], "key int, name string"
    )
    expected = facts.join(lookup, "key", how)
    assert_same_rows(
        sparse_join(facts, lookup, ["key"], how).select(expected.columns), expected
    )
