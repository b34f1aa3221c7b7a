"""DuckDB reference queries for the backfill plans that have no equivalent streaming table."""

from cupel.plans.inputs_sql import (
    ATTRIBUTES,
    FILE_ORDERS,
    IS_DELETE,
    IS_TRUNCATE,
    IS_VALID,
    KEYED_CHANGES,
    ORDER_COLUMNS,
    TIE_BREAK,
    UNIONED_ORDERS,
)

RULE_OUTCOMES_PER_FEED = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{rule}' AS expectation,
        count(*) FILTER ({predicate}) AS passed_records,
        count(*) FILTER (({predicate}) IS NOT TRUE) AS failed_records,
        count(*) FILTER (({predicate}) IS NULL) AS unknown_records
    FROM {source}"""
    for dataset, source, rule, predicate in [
        (
            "orders_raw",
            "orders_raw",
            "Valid Order Status",
            "o_orderstatus IN ('O', 'F', 'P')",
        ),
        ("orders_raw", "orders_raw", "Valid Order Price", "o_totalprice > 0"),
        (
            "landing_files",
            FILE_ORDERS,
            "Valid Order Status",
            "o_orderstatus IN ('O', 'F', 'P')",
        ),
        ("landing_files", FILE_ORDERS, "Valid Order Price", "o_totalprice > 0"),
        (
            "customer_feed",
            "customer_feed",
            "Valid Market Segment",
            "c_mktsegment IS NOT NULL",
        ),
    ]
)

UNFLAGGED_VALID_ORDERS = f"""
SELECT {ORDER_COLUMNS}, false AS _is_quarantined FROM {UNIONED_ORDERS} WHERE {IS_VALID}"""

LAST_DELIVERED_ROWS = f"""
SELECT * EXCLUDE (load_no) FROM {KEYED_CHANGES}
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY _src_insert_dt DESC,
    {ATTRIBUTES.replace(",", " DESC,")} DESC, _src_action DESC) = 1"""

CUSTOMERS_IGNORING_DELETES = f"""
SELECT * EXCLUDE (load_no) FROM {KEYED_CHANGES} WHERE NOT {IS_TRUNCATE}
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {TIE_BREAK}) = 1
    AND NOT {IS_DELETE}"""
