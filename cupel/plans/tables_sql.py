"""DuckDB SQL queries for the contents and metadata of the catalog tables."""

from cupel.plans.inputs_sql import IS_VALID, ORDER_COLUMNS, RUN_TIMESTAMP, VALID_ORDERS

INITIAL_CHANGE_FEED = """
SELECT *, 'I' AS _src_action, TIMESTAMPTZ '2024-01-07 00:00:00+00' AS _src_insert_dt
FROM customer_snapshot"""

RAW_ORDERS = "SELECT * FROM orders_raw"


def _describe_table_sql(
    name: str, query: str, comment: str = "NULL", quality: str = "NULL"
) -> str:
    return f"""
        SELECT '{name}' AS table_name, column_name, row_number() OVER ()::INTEGER AS column_no,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type,
            column_name = '_is_quarantined' AS is_partition, {comment} AS table_comment,
            {quality} AS quality, (SELECT count(*) FROM ({query})) AS row_count
        FROM (DESCRIBE {query})"""


DATA_DICTIONARY = " UNION ALL ".join(
    [
        _describe_table_sql(
            "orders_bronze",
            f"SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS}",
            "'orders bronze table'",
            "'bronze'",
        ),
        _describe_table_sql(
            "customer_bronze",
            "SELECT * FROM customer_snapshot",
            "'customer bronze table'",
            "'bronze'",
        ),
        _describe_table_sql(
            "orders_flagged",
            f"SELECT {ORDER_COLUMNS}, NOT {IS_VALID} AS _is_quarantined FROM orders_raw",
        ),
    ]
)

WIDENED_ORDERS = f"""
SELECT {ORDER_COLUMNS}, if(load_no > 3, load_no, NULL) AS load_no,
    if(load_no > 3, {RUN_TIMESTAMP}, NULL) AS _insert_date
FROM orders_raw"""
