"""DuckDB SQL for the bronze order tables."""

from cupel.plans.inputs_sql import (
    FILE_ORDERS,
    LOADED_FILES,
    ORDER_COLUMNS,
    SPLIT_LINES,
    UNIONED_ORDERS,
    VALID_ORDERS,
)

BRONZE_ORDERS = f"SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS}"

BRONZE_FILE_ORDERS = f"SELECT {ORDER_COLUMNS} FROM {FILE_ORDERS}"

COMBINED_FEED_ORDERS = f"SELECT {ORDER_COLUMNS} FROM {UNIONED_ORDERS}"

APPEND_MEASURES = (
    "count(*) AS rows_appended, sum(o_totalprice)::DECIMAL(28,2) AS sales_appended"
)
APPENDS_PER_FLOW = f"""
SELECT 1 AS update_no, 'table' AS flow_name, {APPEND_MEASURES} FROM {VALID_ORDERS} WHERE load_no <= 3
UNION ALL SELECT 2, 'table', {APPEND_MEASURES} FROM {VALID_ORDERS} WHERE load_no > 3
UNION ALL SELECT 2, 'files', {APPEND_MEASURES} FROM {FILE_ORDERS}"""

DISTINCT_ORDERS = f"SELECT DISTINCT {ORDER_COLUMNS} FROM {VALID_ORDERS}"

LATEST_ORDERS = f"""
SELECT * FROM {VALID_ORDERS} WHERE o_orderkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY load_no DESC,
    {", ".join(f"{column} DESC NULLS LAST" for column in ORDER_COLUMNS.split(", "))}) = 1"""

ORDER_STATUS_HISTORY = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, load_no AS __start_at,
    lead(load_no) OVER (PARTITION BY o_orderkey, o_custkey ORDER BY load_no) AS __end_at
FROM (
    SELECT * FROM orders_raw WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_orderkey, o_custkey, load_no
        ORDER BY o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST) = 1)"""

_UPDATE_NO = "CASE WHEN load_no <= 0 THEN 1 WHEN load_no <= 3 THEN 2 ELSE 3 END"
FILE_ORDERS_WITH_ADDED_COLUMNS = f"""
WITH names AS (
    SELECT file_name, {_UPDATE_NO} AS update_no, min(place) AS place,
        translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (
        SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM {SPLIT_LINES} WHERE line_no = 1 AND file_name IN {LOADED_FILES})
    WHERE field != '' GROUP BY ALL HAVING min(place) > 9
), added AS (
    SELECT u.update_no, string_agg(DISTINCT name, ',' ORDER BY name) AS added_columns
    FROM (VALUES (1), (2), (3)) u(update_no) JOIN names ON names.update_no <= u.update_no
    GROUP BY ALL
)
SELECT {ORDER_COLUMNS}, nullif(fields[place], '') AS o_channel, update_no,
    coalesce(added_columns, '') AS added_columns
FROM (SELECT *, {_UPDATE_NO} AS update_no FROM {FILE_ORDERS})
LEFT JOIN (SELECT file_name, place FROM names WHERE name = 'o_channel') USING (file_name)
LEFT JOIN added USING (update_no)"""
