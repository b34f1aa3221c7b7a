"""Tests for sketches and iterative estimates against exact and brute-force results."""

import math
import statistics
from bisect import bisect_left, bisect_right

import pytest

from cupel.operators.profile import compute_sigma_clipped_range
from cupel.operators.sketches import (
    build_distinct_sketches,
    estimate_distinct,
    find_heavy_hitters,
    estimate_percentiles,
)
from cupel.plans import profiling, profiling_sql
from tests.builders import create_df
from tests.comparison import connect_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql):
    return {row[0]: row[1:] for row in connect_duckdb(data_dir).sql(sql).fetchall()}


def index_by_first_column(df):
    return {row[0]: row[1:] for row in collect_rows(df)}


def test_distinct_customer_and_order_estimates_are_within_tolerance(spark, data_dir):
    expected = query_exact_results(
        data_dir, profiling_sql.EXACT_SEGMENT_DISTINCT_COUNTS
    )
    actual = index_by_first_column(
        profiling.approx_customers_per_segment(spark, data_dir)
    )
    assert actual.keys() == expected.keys()
    for segment, (row_count, *estimates) in actual.items():
        assert row_count == expected[segment][0]
        assert estimates == pytest.approx(list(expected[segment][1:]), rel=0.05, abs=2)


def test_high_cardinality_estimates_are_independent_of_duplicates_and_grouping(spark):
    def estimate_cardinality(num_rows, num_loads):
        numbers_df = spark.range(num_rows).selectExpr(
            "id % 300000 AS n", f"id % {num_loads} AS load"
        )
        sketches_df = build_distinct_sketches(numbers_df, ["load"], ["n"])
        return estimate_distinct(sketches_df, [], {"estimate": "n"}).first().estimate

    assert estimate_cardinality(300_000, num_loads=1) == estimate_cardinality(
        1_000_000, num_loads=7
    )
    assert estimate_cardinality(300_000, num_loads=1) == pytest.approx(
        300_000, rel=0.03
    )


def test_price_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    prices_by_status = query_exact_results(
        data_dir, profiling_sql.SORTED_PRICES_PER_STATUS
    )
    actual = collect_rows(profiling.approx_price_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (s, p) for s in "FOP" for p in (1, 25, 50, 75, 99)
    ]
    for status, pct, row_count, price in actual:
        (prices,) = prices_by_status[status]
        assert row_count == len(prices) and price in prices
        rank_tolerance = 0.001 * row_count + 1
        assert bisect_left(prices, price) + 1 - rank_tolerance <= row_count * pct / 100
        assert row_count * pct / 100 <= bisect_right(prices, price) + rank_tolerance


def test_percentiles_are_accurate_on_large_input(spark):
    permuted_df = spark.range(2_000_000, numPartitions=16).selectExpr(
        "id * 7919 % 2000000 AS n"
    )
    for _, pct, value in collect_rows(
        estimate_percentiles(permuted_df, [], "n", [1, 50, 99])
    ):
        assert value == pytest.approx(20_000 * pct, abs=1000)


def test_finds_all_heavy_hitter_customers(spark, data_dir):
    exact_counts = query_exact_results(data_dir, profiling_sql.ORDERS_PER_CUSTOMER)
    total = sum(count for (count,) in exact_counts.values())
    actual = index_by_first_column(profiling.approx_heavy_customers(spark, data_dir))
    assert actual.keys() >= {
        key for key, (count,) in exact_counts.items() if count >= 0.005 * total
    }
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == total and exact_counts[key][0] >= 0.004 * total
        assert abs(estimate - exact_counts[key][0]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 10000 >= 9961 THEN -2 ELSE id END AS key"
    actual = index_by_first_column(
        find_heavy_hitters(spark.range(10**6).selectExpr(key_expr), "key", 0.005, 0.001)
    )
    assert actual == {-1: (pytest.approx(5000, abs=500), 10**6)}


def compute_expected_clipping(prices, max_passes=20):
    inliers = [math.log(price) for price in prices]
    for _ in range(max_passes):
        mean, three_sigma = statistics.mean(inliers), 3 * statistics.pstdev(inliers)
        inliers = [x for x in inliers if abs(x - mean) <= three_sigma * (1 + 1e-12)]
    mean, three_sigma = statistics.mean(inliers), 3 * statistics.pstdev(inliers)
    return pytest.approx(
        (
            len(prices),
            len(inliers),
            math.exp(mean - three_sigma),
            math.exp(mean + three_sigma),
        )
    )


def test_price_bounds_match_reference_sigma_clipping(spark, data_dir):
    prices_by_priority = query_exact_results(
        data_dir, profiling_sql.PRICES_PER_PRIORITY
    )
    actual = index_by_first_column(profiling.price_rule_bounds(spark, data_dir))
    assert actual == {
        priority: compute_expected_clipping(prices)
        for priority, (prices,) in prices_by_priority.items()
    }


def test_sigma_clipping_edge_cases(large_spark):
    groups = {
        "equal": [0.1] * 7,
        "exactly three deviations": [1.0] * 9 + [50.0],
        "just beyond": [1.0] * 10 + [50.0],
        None: [1.0] * 20 + [math.exp(5**exponent) for exponent in range(-1, 4)],
    }
    rows = [(name, price) for name, prices in groups.items() for price in prices]
    values_df = create_df(large_spark, rows, "g string, x double")
    bounds_df = compute_sigma_clipped_range(values_df, ["g"], "x", max_passes=2)
    actual = index_by_first_column(bounds_df)
    assert actual == {
        name: compute_expected_clipping(prices, 2) for name, prices in groups.items()
    }
    assert [actual[name][1] for name in groups] == [7, 10, 10, 23]
