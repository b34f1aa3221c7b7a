"""DuckDB SQL for the end-to-end results of the medallion job."""

from cupel.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    FILE_ORDERS,
    HAS_VALID_PRICE,
    HAS_VALID_STATUS,
    IS_VALID,
    KEYED_CHANGES,
    ORDER_COLUMNS,
    RUN_TIMESTAMP,
    SALES_MEASURES,
    TIE_BREAK,
    UNIONED_ORDERS,
    VALID_ORDERS,
    VERSIONS,
    latest_customers,
    join_customers_sql,
    join_customers_on_arrival_sql,
)

VALIDATED_ORDERS = f"(SELECT * FROM {UNIONED_ORDERS} WHERE {IS_VALID})"

COMBINED_FEED_GOLD = f"SELECT c_mktsegment, {SALES_MEASURES} FROM {join_customers_sql(VALIDATED_ORDERS)} GROUP BY ALL"

GOLD_AFTER_EACH_UPDATE = f"""
SELECT update_no, c_mktsegment, {SALES_MEASURES}
FROM {join_customers_on_arrival_sql(VALIDATED_ORDERS)}
JOIN (VALUES (1), (2)) updates(update_no) ON update_no = 2 OR load_no <= 3
GROUP BY ALL"""

LAYER_ROW_COUNTS = f"""
SELECT 'orders_bronze' AS dataset, count(*) AS row_count FROM {VALID_ORDERS}
UNION ALL SELECT 'files_bronze', count(*) FROM {FILE_ORDERS}
UNION ALL SELECT 'orders_union', count(*) FROM {UNIONED_ORDERS}
UNION ALL SELECT 'orders_quarantine', count(*) FROM {FILE_ORDERS} WHERE NOT {IS_VALID}
UNION ALL SELECT 'orders_silver', count(*) FROM {VALIDATED_ORDERS}
UNION ALL SELECT 'customer_scd1', count(*) FROM {latest_customers()}
UNION ALL SELECT 'customer_scd2', count(*) FROM {VERSIONS}
UNION ALL SELECT 'gold_orders', count(o_orderkey) FROM {VALIDATED_ORDERS}"""

UNVALIDATED_SALES_BY_EXPORT_SEGMENT = f"""
SELECT c_mktsegment, {SALES_MEASURES}, {RUN_TIMESTAMP} AS _insert_date
FROM orders_raw LEFT JOIN customer_snapshot ON o_custkey = c_custkey
GROUP BY c_mktsegment"""

SINGLE_UPDATE_RULE_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{rule}' AS expectation,
        count(*) FILTER ({predicate}) AS passing_records, count(*) FILTER (NOT {predicate}) AS failing_records
    FROM {relation}"""
    for dataset, relation, rule, predicate in [
        ("orders_bronze", "orders_raw", "Valid Order Status", HAS_VALID_STATUS),
        ("orders_bronze", "orders_raw", "Valid Order Price", HAS_VALID_PRICE),
        ("orders_flagged", UNIONED_ORDERS, "Valid Order Status", HAS_VALID_STATUS),
        ("orders_flagged", UNIONED_ORDERS, "Valid Order Price", HAS_VALID_PRICE),
        (
            "customer_changes",
            "customer_feed",
            "Valid Market Segment",
            "c_mktsegment IS NOT NULL",
        ),
    ]
)

SILVER_WITH_LOAD_NUMBERS = f"""
SELECT * FROM (
    SELECT {ORDER_COLUMNS}, load_no FROM {VALID_ORDERS}
    UNION ALL SELECT {ORDER_COLUMNS}, NULL FROM {FILE_ORDERS} WHERE {IS_VALID})
LEFT JOIN (
    SELECT {CUSTOMER_COLUMNS}, load_no AS c_load_no, _src_insert_dt AS __start_at
    FROM {KEYED_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY c_custkey
        ORDER BY _src_insert_dt DESC, {TIE_BREAK.replace(", _src_action", ", load_no")}) = 1
) ON o_custkey = c_custkey"""

_JOINED = join_customers_sql(VALIDATED_ORDERS)
_INVALID = f"(SELECT * FROM {FILE_ORDERS} WHERE NOT {IS_VALID})"
_SEGMENT_COUNT = "count(c_mktsegment)"
ROWS_PER_VIEW = " UNION ALL ".join(
    f"""
    SELECT '{view}' AS view_name, {comment}::VARCHAR AS view_comment, count(*) AS row_count,
        {segment_count}::BIGINT AS segment_rows FROM {relation}"""
    for view, comment, segment_count, relation in [
        ("valid_order_data", "NULL", "NULL", VALIDATED_ORDERS),
        ("invalid_order_data", "NULL", "NULL", _INVALID),
        (
            "customer_bronze_vw",
            "'customer bronze view'",
            _SEGMENT_COUNT,
            "customer_feed",
        ),
        (
            "joined_vw",
            "'join customer and orders unioned bronze tables'",
            _SEGMENT_COUNT,
            _JOINED,
        ),
        *(
            (
                f"orders_gold_{status.lower()}",
                f"'aggregated gold table for {status}'",
                _SEGMENT_COUNT,
                f"(SELECT DISTINCT c_mktsegment FROM {_JOINED} WHERE o_orderstatus = '{status}')",
            )
            for status in "OF"
        ),
    ]
)
