"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

Each input table must be registered as a view of the same name, and the time zone must be UTC.
"""

ORDER_COLUMNS = (
    "o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, "
    "o_orderpriority, o_clerk, o_shippriority, o_comment"
)
ATTRIBUTES = (
    "c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment"
)
CUSTOMER_COLUMNS = f"c_custkey, {ATTRIBUTES}"
RUN_TIMESTAMP = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

HAS_VALID_STATUS = "coalesce(o_orderstatus IN ('O', 'F', 'P'), false)"
HAS_VALID_PRICE = "coalesce(o_totalprice > 0, false)"
IS_VALID = f"({HAS_VALID_STATUS} AND {HAS_VALID_PRICE})"
FAILED_RULES = f"""concat_ws(',',
    CASE WHEN NOT {HAS_VALID_STATUS} THEN 'Valid Order Status' END,
    CASE WHEN NOT {HAS_VALID_PRICE} THEN 'Valid Order Price' END)"""
SALES_MEASURES = (
    "count(o_orderkey) AS orders_count, sum(o_totalprice)::DECIMAL(28,2) AS sales_sum"
)

VALID_ORDERS = f"(SELECT * FROM orders_raw WHERE {IS_VALID})"

SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM landing_lines)"""
LOADED_FILES = f"""(
    SELECT file_name FROM {SPLIT_LINES}
    WHERE line_no = 1 AND suffix(file_name, '.csv')
      AND fields[1:9] = {ORDER_COLUMNS.split(", ")})"""
FILE_ORDERS = f"""(
    SELECT file_name, line_no, fields,
        (SELECT load_no FROM landing_lines h WHERE h.file_name = l.file_name AND h.line_no = 1)
            AS load_no,
        try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS o_orderkey,
        try_cast(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS o_custkey,
        nullif(fields[3], '') AS o_orderstatus,
        try_cast(regexp_extract(fields[4], '^-?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(18,2))
            AS o_totalprice,
        CASE WHEN regexp_full_match(fields[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND fields[5] >= '0001' THEN try_cast(fields[5] AS DATE) END AS o_orderdate,
        nullif(fields[6], '') AS o_orderpriority,
        nullif(fields[7], '') AS o_clerk,
        try_cast(regexp_extract(fields[8], '^-?[0-9]+$') AS INTEGER) AS o_shippriority,
        nullif(fields[9], '') AS o_comment
    FROM {SPLIT_LINES} l
    WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND file_name IN {LOADED_FILES})"""
UNIONED_ORDERS = f"""(
    SELECT {ORDER_COLUMNS}, load_no FROM {VALID_ORDERS}
    UNION ALL SELECT {ORDER_COLUMNS}, load_no FROM {FILE_ORDERS})"""

IS_DELETE = "(_src_action IS NOT DISTINCT FROM 'D')"
IS_TRUNCATE = "(_src_action IS NOT DISTINCT FROM 'T')"
TIE_BREAK = ", ".join(
    f"{sort_key} DESC NULLS LAST"
    for sort_key in [IS_DELETE, *ATTRIBUTES.split(", "), "_src_action"]
)
KEYED_CHANGES = """(
    SELECT * FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL)"""


def versions(load_filter: str = "true") -> str:
    """Return SQL that deduplicates changes matching ``load_filter`` by customer and timestamp."""
    return f"""(
        SELECT {CUSTOMER_COLUMNS}, _src_insert_dt AS __start_at FROM {KEYED_CHANGES} WHERE {load_filter}
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey, _src_insert_dt ORDER BY {TIE_BREAK}) = 1)"""


VERSIONS = versions()
HISTORY = f"""(
    SELECT *, lead(__start_at) OVER (PARTITION BY c_custkey ORDER BY __start_at) AS __end_at
    FROM {VERSIONS})"""


def current_customers_sql(load_filter: str = "true") -> str:
    """Return SQL for each customer's latest version among changes matching ``load_filter``."""
    return f"""(
        SELECT {CUSTOMER_COLUMNS}, _src_insert_dt AS __start_at FROM {KEYED_CHANGES} WHERE {load_filter}
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {TIE_BREAK}) = 1)"""


def latest_changes_sql(load_filter: str = "true") -> str:
    """Return SQL for each customer's latest change after the last truncate, including deletes."""
    return f"""(
        SELECT {CUSTOMER_COLUMNS}, _src_action, _src_insert_dt FROM {KEYED_CHANGES}
        WHERE {load_filter} AND NOT {IS_TRUNCATE} AND _src_insert_dt > (
            SELECT coalesce(max(_src_insert_dt), '-infinity') FROM customer_feed
            WHERE {load_filter} AND {IS_TRUNCATE})
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {TIE_BREAK}) = 1)"""


def latest_customers(load_filter: str = "true") -> str:
    """Return SQL for the SCD Type 1 table built from changes matching ``load_filter``."""
    return f"(SELECT * FROM {latest_changes_sql(load_filter)} WHERE NOT {IS_DELETE})"


def join_customers_sql(orders: str, load_filter: str = "true") -> str:
    """Return SQL that left joins orders to the latest customer versions matching ``load_filter``."""
    return f"(SELECT * FROM {orders} LEFT JOIN {current_customers_sql(load_filter)} ON o_custkey = c_custkey)"


def join_customers_on_arrival_sql(orders: str) -> str:
    """Return SQL that joins orders to the customer versions available at ingestion time.

    Orders up to load 3 use customers as of load 3; later orders use the current versions.
    """
    return f"""(
        SELECT * FROM {join_customers_sql(orders, "load_no <= 3")} WHERE load_no <= 3
        UNION ALL SELECT * FROM {join_customers_sql(orders)} WHERE load_no > 3)"""
