"""Test category prediction and data quality rule inference."""

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel.operators.impute import CategoryClassifier
from cupel.operators.suggest import infer_rules, evaluate_candidate_rules
from cupel.plans.profiling import suggest_quality_rules
from cupel.plans.remediation import predict_missing_segment, predict_order_status
from cupel.plans.remediation_sql import SCORED_CUSTOMERS, SCORED_ORDERS
from cupel.sources.tables import read_input
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import create_df, make_order
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

MODELS = [
    pytest.param(
        predict_missing_segment, "actual_segment", SCORED_CUSTOMERS, id="segment"
    ),
    pytest.param(predict_order_status, "o_orderstatus", SCORED_ORDERS, id="status"),
]


@pytest.mark.parametrize("plan, actual, scored", MODELS)
def test_predictions_beat_majority_class_baseline(
    spark, medium_dir, caplog, plan, actual, scored
):
    with caplog.at_level(logging.INFO, "cupel"):
        result_df = plan(spark, medium_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(result_df.drop(prediction_col), scored, medium_dir)

    holdout = collect_rows(
        result_df.filter("row_role = 'holdout'").select(actual, prediction_col)
    )
    accuracy = sum(label == prediction for label, prediction in holdout) / len(holdout)
    baseline = max(Counter(label for label, _ in holdout).values()) / len(holdout)
    assert accuracy >= baseline + 0.25
    assert (
        f"'accuracy': {accuracy}" in caplog.text and "baseline_accuracy" in caplog.text
    )


@pytest.mark.parametrize("plan, actual, scored", MODELS)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, plan, actual, scored
):
    tables = generate_edge_case_tables(seed=4)
    original_dir = write_tables(tmp_path / "original", tables)
    relabelled_tables = {
        "customer_snapshot": [
            (
                (*row[:6], "OTHER", row[7])
                if row[0] % 5 == 0 and row[6] is not None
                else row
            )
            for row in tables["customer_snapshot"]
        ],
        "orders_raw": [
            (
                (*row[:2], "P", *row[3:])
                if row[2] in ("O", "F") and (row[0] or 1) % 5 == 0
                else row
            )
            for row in tables["orders_raw"]
        ],
    }
    original_df = plan(spark, original_dir)
    assert_matches_sql(original_df.drop(original_df.columns[-1]), scored, original_dir)
    assert None not in [row[-1] for row in collect_rows(original_df)]
    relabelled_df = plan(
        spark, write_tables(tmp_path / "relabelled", relabelled_tables)
    )
    assert_same_rows(relabelled_df.drop(actual), original_df.drop(actual))


def test_model_is_independent_of_training_partitioning_and_order(spark):
    df = spark.range(60_000).selectExpr(
        "pmod(hash(id), 10000) - 500 AS x",
        "IF(x + pmod(hash(-id), 4000) > 6000, 'a', 'b') AS y",
    )
    first_df, second_df = (
        CategoryClassifier(training_df, "y", ["x"], []).predict(df, "guess")
        for training_df in (df, df.repartition(5).sortWithinPartitions("x"))
    )
    assert_same_rows(first_df, second_df)
    assert first_df.filter("y = guess").count() > 0.85 * 60_000


@pytest.mark.parametrize(
    "training, suggestion",
    [
        ([], None),
        ([make_order(1, 6, "F")], "F"),
        ([make_order(1, 6, "O", None), *[make_order(None, 6, "P", None)] * 9], "P"),
    ],
)
def test_predictions_with_minimal_training_data(spark, tmp_path, training, suggestion):
    orders = [(*row, 0) for row in (*training, make_order(2, 6, "?", None))]
    data_dir = write_tables(tmp_path, {"orders_raw": orders})
    assert predict_order_status(spark, data_dir).first().predicted_status == suggestion


def test_classifier_learns_high_cardinality_labels(spark):
    df = spark.range(5000).selectExpr(
        "id % 250 AS code", "concat('label ', code) AS label"
    )
    predictions_df = CategoryClassifier(df, "label", [], ["code"]).predict(df, "guess")
    assert predictions_df.filter("guess = label").count() == 5000


def test_inferred_value_and_pattern_lists_are_not_truncated(spark):
    df = spark.range(2000).selectExpr(
        "concat('v', id % 40) AS v", "concat(id, repeat('-', id % 6)) AS s"
    )
    rules = {rule.name: rule.predicate for rule in infer_rules(df)}
    assert rules["v: allowed_values"].count("'v") == 40
    assert rules["s: pattern"].count("|") == 5


def test_infers_expected_rules_and_counts_violations(spark):
    def make_row(n, load):
        colour = ["red", "it's"][n % 2] if load < 2 and n else "RED"
        code = f"AB.{n}" if n > 1 else f"AB-{n}"
        return (
            n + 1000 * load,
            colour,
            code,
            n * 1.5,
            date(2024, 1, 1 + n % 28),
            None,
            load,
        )

    schema = "id int, colour string, code string, size double, day date, unused string, load int"
    df = create_df(
        spark, [make_row(n, load) for load in range(3) for n in range(400)], schema
    )
    is_first_load = F.col("load") == 0
    candidates = infer_rules(df.filter(is_first_load).drop("load"), identifiers=["id"])
    evaluation_df = evaluate_candidate_rules(df, candidates, "load", is_first_load)
    assert_same_rows(
        evaluation_df.select(
            "column_name",
            "rule_kind",
            "learned_failures",
            "later_failures",
            "recommended",
        ),
        [
            *(
                (name, "required", 0, 0, True)
                for name in ("id", "colour", "code", "size", "day")
            ),
            ("colour", "allowed_values", 1, 401, False),
            ("code", "pattern", 2, 4, True),
            ("size", "range", 0, 0, True),
            ("day", "range", 0, 0, True),
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_suggested_rules_report_accurate_failure_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    suggestions = suggest_quality_rules(spark, data_dir).collect()
    for dataset in ("orders_raw", "customer_feed"):
        rules = [rule for rule in suggestions if rule.dataset == dataset]
        assert rules
        predicates = [rule.predicate for rule in rules]
        evaluation_df = read_input(spark, data_dir, dataset).selectExpr(
            *predicates, "load_no"
        )
        rule_results = collect_rows(evaluation_df)
        first_load = min(row[-1] for row in rule_results)
        later_rows = [row for row in rule_results if row[-1] > first_load]
        for rule_index, rule in enumerate(rules):
            assert rule.later_rows == len(later_rows)
            assert rule.later_failures == sum(not row[rule_index] for row in later_rows)
            assert rule.learned_failures <= 0.05 * rule.learned_rows
