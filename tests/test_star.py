"""Test that the star schema shuffles each order once unless corrected, using synthetic data."""

from cupel.jobs.star import CUSTOMER_SK, SalesStar
from cupel.model import CUSTOMER_CHANGE, ORDER
from cupel.sinks.append import AppendTable
from cupel.sinks.warehouse import Warehouse
from tests.builders import (
    make_change,
    create_df,
    generate_incompressible_text,
    make_order,
    measure_shuffle_bytes,
)
from tests.comparison import assert_same_rows


def test_late_change_shuffles_only_affected_facts(large_spark):
    spark = large_spark
    warehouse = Warehouse.scratch(large_spark, "test")
    orders = AppendTable(warehouse, "raw", ORDER)
    feed = AppendTable(warehouse, "feed", CUSTOMER_CHANGE)
    star = SalesStar(warehouse, orders.stream(), feed.stream())
    rows = [
        (*make_order(n, n % 50)[:-1], generate_incompressible_text(n))
        for n in range(1000)
    ]
    payload_bytes = len(rows) * len(generate_incompressible_text(0))
    orders.append(create_df(spark, rows, ORDER), "all")
    feed.append(
        create_df(
            spark, [make_change(n, "OLD", -500) for n in range(50)], CUSTOMER_CHANGE
        ),
        "old",
    )
    assert measure_shuffle_bytes(spark, star.update) < 1.5 * payload_bytes
    original_keys_df = star.customers.read().select("c_custkey", CUSTOMER_SK)

    late_changes = [make_change(6, "LATE", -300), make_change(7, "TIED", -500)]
    feed.append(create_df(spark, late_changes, CUSTOMER_CHANGE), "late")
    assert measure_shuffle_bytes(spark, star.update) < 0.25 * payload_bytes
    dimension_df = star.customers.read()
    assert (
        dimension_df.select(CUSTOMER_SK).distinct().count()
        == dimension_df.count()
        == 52
    )
    assert_same_rows(
        dimension_df.filter("NOT c_mktsegment <=> 'LATE'").select(
            original_keys_df.columns
        ),
        original_keys_df,
    )
    segment_counts_df = (
        star.facts.read()
        .join(dimension_df, CUSTOMER_SK)
        .groupBy("c_mktsegment")
        .count()
    )
    assert_same_rows(segment_counts_df, [("OLD", 960), ("LATE", 20), ("TIED", 20)])
