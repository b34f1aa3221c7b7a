"""DuckDB SQL for the order profiles and the exact reference values for approximate results."""

from cupel.plans.inputs_sql import ORDER_COLUMNS, VALID_ORDERS, join_customers_sql

ORDER_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT load_no, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
        min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value
    FROM orders_raw GROUP BY load_no""" for column in ORDER_COLUMNS.split(", "))

DRIFT_FROM_FIRST_LOAD = """
WITH counts AS (
    SELECT *, sum(n) OVER (PARTITION BY load_no, column_name) AS size
    FROM (
        SELECT load_no, column_name, value, count(*) AS n
        FROM (
            SELECT load_no,
                unnest(['o_orderstatus', 'o_orderpriority', 'o_clerk', 'o_shippriority'])
                    AS column_name,
                unnest([o_orderstatus, o_orderpriority, o_clerk, o_shippriority::VARCHAR]) AS value
            FROM orders_raw)
        GROUP BY ALL)
), initial AS (FROM counts WHERE load_no = (SELECT min(load_no) FROM counts)
), overlap AS (
    SELECT c.load_no, c.column_name, c.size, (SELECT max(size) FROM initial) AS initial_size,
        sum(if(i.n IS NULL, c.n, 0)) AS unseen,
        sum(if(i.n IS NULL, 0, least(c.n * i.size, i.n * c.size))) AS shared
    FROM counts c
    LEFT JOIN initial i ON c.column_name = i.column_name AND c.value IS NOT DISTINCT FROM i.value
    GROUP BY c.load_no, c.column_name, c.size
)
SELECT load_no, column_name, size::BIGINT AS total_rows, unseen::BIGINT AS unseen_rows,
    (size * initial_size - shared) / size / initial_size AS drift
FROM overlap"""

EXACT_SEGMENT_DISTINCT_COUNTS = f"""
SELECT c_mktsegment, count(*), count(DISTINCT o_custkey), count(DISTINCT o_orderkey)
FROM {join_customers_sql(VALID_ORDERS)} GROUP BY c_mktsegment"""

SORTED_PRICES_PER_STATUS = f"""
SELECT o_orderstatus, list(o_totalprice ORDER BY o_totalprice) FROM {VALID_ORDERS} GROUP BY ALL"""

PRICES_PER_PRIORITY = (
    f"SELECT o_orderpriority, list(o_totalprice) FROM {VALID_ORDERS} GROUP BY ALL"
)

ORDERS_PER_CUSTOMER = (
    "SELECT o_custkey, count(o_custkey) FROM orders_raw GROUP BY o_custkey"
)
