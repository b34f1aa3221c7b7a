"""DuckDB SQL for the sales aggregations."""

from cupel.plans.inputs_sql import (
    IS_VALID,
    RUN_TIMESTAMP,
    SALES_MEASURES,
    VALID_ORDERS,
    join_customers_sql,
    join_customers_on_arrival_sql,
)
from cupel.plans.silver_sql import SEGMENTS_ON_ORDER_DATES

SILVER = join_customers_sql(VALID_ORDERS)

PLAIN_TABLE_SEGMENT_SALES = f"""
SELECT c_mktsegment, {SALES_MEASURES}
FROM (
    SELECT * REPLACE (try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2)) AS o_totalprice) FROM orders)
LEFT JOIN customer ON o_custkey = c_custkey
WHERE {IS_VALID} GROUP BY ALL"""

STAMPED_SEGMENT_SALES = f"""
SELECT c_mktsegment, {SALES_MEASURES}, {RUN_TIMESTAMP} AS _insert_date FROM {SILVER} GROUP BY c_mktsegment"""

SALES_OF_LISTED_STATUSES = f"""
SELECT o_orderstatus, c_mktsegment, {SALES_MEASURES} FROM {SILVER}
WHERE o_orderstatus IN ('O', 'F', 'NA') GROUP BY ALL"""

REFRESH_DRIFT = f"""
SELECT c_mktsegment,
    count(o_orderkey) FILTER (NOT fresh) AS incremental_count,
    count(o_orderkey) FILTER (fresh) AS refreshed_count,
    sum(if(fresh, 0, o_totalprice))::DECIMAL(28,2) AS incremental_sales,
    sum(if(fresh, o_totalprice, 0))::DECIMAL(28,2) AS refreshed_sales
FROM (
    SELECT *, false AS fresh FROM {join_customers_on_arrival_sql(VALID_ORDERS)}
    UNION ALL SELECT *, true FROM {SILVER})
GROUP BY ALL"""

RESTATED_SALES_PER_UPDATE = " UNION ALL ".join(
    f"""
    SELECT {update_no} AS update_no, c_mktsegment, {SALES_MEASURES}
    FROM {join_customers_sql(VALID_ORDERS, cumulative_filter)} WHERE {cumulative_filter} GROUP BY c_mktsegment"""
    for update_no, cumulative_filter in enumerate(
        ["load_no <= 0", "load_no <= 3", "true"], start=1
    )
)

SALES_AT_EVERY_GRAIN = f"""
WITH silver AS MATERIALIZED {SILVER}
SELECT 'status_segment' AS grain, o_orderstatus, c_mktsegment, {SALES_MEASURES} FROM silver GROUP BY 2, 3
UNION ALL SELECT 'status', o_orderstatus, NULL, {SALES_MEASURES} FROM silver GROUP BY 2
UNION ALL SELECT 'segment', NULL, c_mktsegment, {SALES_MEASURES} FROM silver GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, {SALES_MEASURES} FROM silver HAVING count(*) > 0"""

SALES_BY_HISTORICAL_AND_CURRENT_SEGMENT = f"""
SELECT segment_then, segment_now, {SALES_MEASURES} FROM ({SEGMENTS_ON_ORDER_DATES}) GROUP BY ALL"""

TOP_CUSTOMERS = f"""
SELECT c_mktsegment,
    row_number() OVER (PARTITION BY c_mktsegment ORDER BY sales_sum DESC, c_custkey)::INTEGER
        AS sales_rank,
    c_custkey, c_name, orders_count, sales_sum
FROM (
    SELECT c_mktsegment, c_custkey, c_name, {SALES_MEASURES} FROM {SILVER}
    WHERE c_custkey IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 10"""

DAILY_SALES = f"""
SELECT order_month, o_orderdate, o_orderstatus, {SALES_MEASURES}, written_by_update
FROM (
    SELECT *, coalesce(strftime(o_orderdate, '%Y-%m'), 'unknown') AS order_month,
        max(if(load_no <= 6, 1, 2)) OVER (PARTITION BY order_month) AS written_by_update
    FROM {VALID_ORDERS})
GROUP BY ALL"""
