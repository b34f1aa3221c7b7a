from fractions import Fraction

from cupel.model import ORDER_RULES
from cupel.operators.quality import (
    flag_invalid,
    evaluate_quality_gate,
    filter_invalid,
    filter_valid,
    compute_rule_metrics,
)
from cupel.sources.tables import read_input
from tests.builders import create_df, get_physical_plan
from tests.comparison import assert_same_rows

RULES = {"either": "a = 1 OR b = 1", 'b\'s "small"': "b < 5"}
ROWS = [(1, 1), (1, 9), (0, 9), (None, 2), (1, None)]


def numbers(spark, rows=ROWS):
    return create_df(spark, rows, "a int, b int")


def test_null_rule_result_fails_under_every_policy(spark):
    assert_same_rows(filter_valid(numbers(spark), RULES), [(1, 1)])
    assert_same_rows(
        flag_invalid(numbers(spark), RULES), [(*row, row != (1, 1)) for row in ROWS]
    )
    assert_same_rows(
        filter_invalid(numbers(spark), RULES),
        [
            (1, 9, 'b\'s "small"'),
            (0, 9, 'either,b\'s "small"'),
            (None, 2, "either"),
            (1, None, 'b\'s "small"'),
        ],
    )


def test_metrics_count_row_for_each_failed_rule(spark):
    expected = [("either", 3, 2, 1, 1), ('b\'s "small"', 2, 3, 1, 2)]
    assert_same_rows(compute_rule_metrics(numbers(spark), RULES), expected)


def test_metrics_are_zero_for_empty_input(spark):
    assert_same_rows(
        compute_rule_metrics(numbers(spark, []), RULES),
        [(name, 0, 0, 0, 0) for name in RULES],
    )


def test_all_rows_are_valid_without_rules(spark):
    assert_same_rows(filter_valid(numbers(spark), {}), ROWS)
    assert filter_invalid(numbers(spark), {}).isEmpty()
    assert compute_rule_metrics(numbers(spark), {}).isEmpty()


def test_metrics_for_many_rules_use_single_scan(spark):
    rules = {f"above {threshold}": f"id >= {threshold}" for threshold in range(100)}
    metrics_df = compute_rule_metrics(spark.range(100), rules)
    assert get_physical_plan(metrics_df).count("Range (") == 1
    assert_same_rows(
        metrics_df.select("expectation", "failed_records"), zip(rules, range(100))
    )


def test_quality_gate_threshold_is_inclusive(spark):
    loads_df = create_df(
        spark, [(load, n) for load in (19, 20) for n in range(load)], "load int, n int"
    )
    result_df = evaluate_quality_gate(
        loads_df, {"positive": "n > 0"}, ["load"], Fraction(1, 20)
    )
    assert_same_rows(result_df, [(19, 19, 1, False), (20, 20, 1, True)])


def test_rule_filters_are_pushed_down_to_parquet_scan(spark, small_dir):
    valid_df = filter_valid(
        read_input(spark, small_dir, "orders_raw"), ORDER_RULES
    ).select("o_custkey")
    scan = get_physical_plan(valid_df).partition("PushedFilters")[2]
    assert "In(o_orderstatus" in scan and "GreaterThan(o_totalprice" in scan
    assert "o_comment" not in scan
