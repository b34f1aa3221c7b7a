"""DuckDB SQL for the data quality rule results."""

from cupel.plans.inputs_sql import FAILED_RULES, IS_VALID, ORDER_COLUMNS, UNIONED_ORDERS

FLAGGED_ORDERS = (
    f"SELECT {ORDER_COLUMNS}, NOT {IS_VALID} AS _is_quarantined FROM {UNIONED_ORDERS}"
)

SEGMENT_WARNINGS_PER_LOAD = """
SELECT load_no, count(c_mktsegment) AS passed_records,
    count(*) - count(c_mktsegment) AS failed_records, count(*) AS rows_delivered
FROM customer_feed GROUP BY load_no"""

DROPPED_ORDERS = (
    f"SELECT *, {FAILED_RULES} AS failed_rules FROM orders_raw WHERE NOT {IS_VALID}"
)

REPAIRED_ORDERS = f"""
SELECT {ORDER_COLUMNS}, original_status, {IS_VALID} AS released
FROM (
    SELECT * REPLACE (translate(trim(o_orderstatus, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS o_orderstatus)
    FROM (SELECT *, o_orderstatus AS original_status FROM orders_raw WHERE NOT {IS_VALID}))"""

CUSTOM_RULE_METRICS = """
WITH checked AS (
    SELECT load_no, [
        o_orderkey IS NOT NULL AND o_custkey IS NOT NULL,
        o_clerk LIKE 'Desk-%',
        o_shippriority = 0 OR o_orderpriority IN ('1-RUSH', '2-FAST'),
        o_orderdate >= DATE '2024-01-01',
        NOT (o_orderstatus = 'O' AND o_totalprice > 50000)] AS outcomes
    FROM orders_raw
), single AS (
    SELECT load_no, unnest(outcomes) AS outcome,
        unnest(['has keys', 'clerk''s desk', 'flag needs rush', 'recent', 'no large open'])
            AS expectation,
        len(list_filter(outcomes, lambda o: o IS NOT TRUE)) AS failures
    FROM checked
)
SELECT load_no, expectation,
    count(*) FILTER (outcome) AS passed_records,
    count(*) FILTER (outcome IS NOT TRUE) AS failed_records,
    count(*) FILTER (outcome IS NULL) AS unknown_records,
    count(*) FILTER (outcome IS NOT TRUE AND failures = 1) AS sole_failures
FROM single GROUP BY ALL"""

QUALITY_GATE_RESULTS = f"""
SELECT *, invalid_rows * 20 <= total_rows AS published,
    if(published, total_rows - invalid_rows, 0) AS bronze_rows,
    if(published, 0, total_rows) AS held_rows
FROM (
    SELECT load_no, count(*) AS total_rows, count(*) FILTER (NOT {IS_VALID}) AS invalid_rows
    FROM orders_raw GROUP BY load_no)"""

QUARANTINE_TRANSITIONS = f"""
SELECT load_no, NOT {IS_VALID} AS was_quarantined,
    (o_orderstatus IN ('O', 'F', 'P') AND o_totalprice BETWEEN 0 AND 100000
        AND o_custkey IS NOT NULL) IS NOT TRUE AS is_quarantined,
    count(*) AS order_rows, sum(o_totalprice)::DECIMAL(28,2) AS sales_sum
FROM orders_raw GROUP BY ALL"""
