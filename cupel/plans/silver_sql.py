"""DuckDB SQL queries that join orders to customers."""

from cupel.plans.inputs_sql import (
    CUSTOMER_COLUMNS,
    HISTORY,
    KEYED_CHANGES,
    ORDER_COLUMNS,
    RUN_TIMESTAMP,
    VALID_ORDERS,
    join_customers_sql,
)

SILVER_ORDERS = f"""
SELECT {ORDER_COLUMNS}, false AS _is_quarantined, {CUSTOMER_COLUMNS}, __start_at,
    NULL::TIMESTAMPTZ AS __end_at, {RUN_TIMESTAMP} AS _insert_date
FROM {join_customers_sql(VALID_ORDERS)}"""

LATE_MATCHED_ORDERS = f"""
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment, __start_at
FROM {join_customers_sql(VALID_ORDERS)}
WHERE load_no <= 3 AND c_custkey IS NOT NULL
  AND c_custkey NOT IN (SELECT c_custkey FROM {KEYED_CHANGES} WHERE load_no <= 3)"""

SEGMENTS_ON_ORDER_DATES = f"""
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, h.__start_at AS version_start_at,
    h.c_mktsegment AS segment_then, o.c_mktsegment AS segment_now
FROM {join_customers_sql(VALID_ORDERS)} o
LEFT JOIN {HISTORY} h ON h.c_custkey = o_custkey
    AND h.__start_at <= o_orderdate AND o_orderdate < coalesce(h.__end_at, 'infinity')"""

ORPHANS_PER_CUSTOMER = f"""
SELECT o_custkey, count(*) AS orphan_rows, sum(o_totalprice)::DECIMAL(28,2) AS orphan_sales,
    min(load_no) AS first_order_load, first_known_load
FROM {VALID_ORDERS}
LEFT JOIN (SELECT c_custkey, min(load_no) AS first_known_load FROM {KEYED_CHANGES} GROUP BY ALL)
    ON o_custkey = c_custkey
WHERE first_known_load IS NULL OR first_known_load > load_no
GROUP BY ALL"""
