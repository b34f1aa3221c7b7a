"""DuckDB SQL queries for cross-layer validation."""

from cupel.plans.inputs_sql import (
    FILE_ORDERS,
    IS_DELETE,
    IS_TRUNCATE,
    IS_VALID,
    KEYED_CHANGES,
    ORDER_COLUMNS,
    VALID_ORDERS,
    latest_customers,
    join_customers_sql,
)

KEYED_ORDERS = f"""(
    SELECT *, {IS_VALID} AS valid FROM (
        SELECT {ORDER_COLUMNS}, 'table' AS feed FROM orders_raw
        UNION ALL SELECT {ORDER_COLUMNS}, 'file' FROM {FILE_ORDERS})
    WHERE o_orderkey IS NOT NULL)"""

SOURCE_ROWS_PER_LOAD = """
SELECT load_no,
    (SELECT count(*) FROM orders_raw WHERE load_no = loads.load_no) AS orders,
    (SELECT count(*) FROM landing_lines WHERE load_no = loads.load_no) AS file_lines,
    (SELECT count(*) FROM customer_feed WHERE load_no = loads.load_no) AS changes
FROM (
    SELECT load_no FROM orders_raw
    UNION SELECT load_no FROM landing_lines
    UNION SELECT load_no FROM customer_feed) loads"""

SILVER_GOLD_RECONCILIATION = f"""
SELECT o_orderstatus, count(o_totalprice) AS silver_rows, count(o_orderkey) AS gold_orders,
    count(DISTINCT [c_mktsegment]) FILTER (o_totalprice IS NOT NULL) AS gold_rows,
    silver_rows - gold_orders AS null_key_rows, silver_rows = gold_orders AS counts_match
FROM (VALUES ('O'), ('F')) listed(o_orderstatus)
LEFT JOIN {join_customers_sql(VALID_ORDERS)} USING (o_orderstatus)
GROUP BY o_orderstatus"""

INVALID_ORDERS_PER_LAYER = f"""
SELECT o_orderkey,
    count(*) FILTER (feed = 'table') AS raw_rows,
    count(*) FILTER (feed = 'table' AND valid) AS bronze_rows,
    count(*) FILTER (feed = 'file') AS file_rows,
    bronze_rows + file_rows AS union_rows,
    count(*) FILTER (feed = 'file' AND NOT valid) AS quarantine_rows,
    union_rows - quarantine_rows AS silver_rows
FROM {KEYED_ORDERS} GROUP BY o_orderkey HAVING NOT bool_and(valid)"""

INVALID_CUSTOMERS_PER_TABLE = f"""
SELECT c_custkey, count(*) AS raw_rows, count(*) - count(c_mktsegment) AS failing_rows,
    (c_custkey IN (SELECT c_custkey FROM {latest_customers()}))::BIGINT AS scd1_rows,
    count(DISTINCT _src_insert_dt) AS scd2_rows
FROM customer_feed WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING failing_rows > 0"""

DUPLICATE_ORDERS = f"""
SELECT o_orderkey, count(*) FILTER (feed = 'table') AS table_rows,
    count(*) FILTER (feed = 'file') AS file_rows, count(DISTINCT ({ORDER_COLUMNS})) AS variants,
    (sum(o_totalprice) - max(o_totalprice))::DECIMAL(28,2) AS excess_sales
FROM {KEYED_ORDERS} WHERE valid GROUP BY o_orderkey HAVING count(*) > 1"""

REMOVED_BUT_CURRENT_CUSTOMERS = f"""
WITH newest AS (
    SELECT c_custkey, _src_insert_dt AS last_change_at,
        CASE WHEN _src_insert_dt <= (
                 SELECT max(_src_insert_dt) FROM customer_feed WHERE {IS_TRUNCATE}) THEN 'truncated'
             WHEN {IS_DELETE} THEN 'deleted' END AS reason
    FROM {KEYED_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {IS_DELETE} DESC) = 1
)
SELECT c_custkey, last_change_at, reason, count(o_custkey) AS order_rows,
    coalesce(sum(o_totalprice), 0)::DECIMAL(28,2) AS sales_sum
FROM newest LEFT JOIN {VALID_ORDERS} ON o_custkey = c_custkey
WHERE reason IS NOT NULL GROUP BY ALL"""
