"""DuckDB reference queries for the job's layers after PII erasure and after a load rollback."""

from cupel.plans.inputs_sql import (
    IS_VALID,
    UNIONED_ORDERS,
    VERSIONS,
    current_customers_sql,
    latest_customers,
    join_customers_sql,
    versions,
)
from cupel.plans.medallion_sql import VALIDATED_ORDERS

_PII_COLUMNS = "c_custkey, c_name, c_address, c_phone, c_comment"

LAYERS_AFTER_ERASURE = f"""
WITH layers AS (
    SELECT 'customer_feed' AS dataset, {_PII_COLUMNS}, c_acctbal AS amount FROM customer_feed
    UNION ALL SELECT 'customer_scd1', {_PII_COLUMNS}, c_acctbal FROM {latest_customers()}
    UNION ALL SELECT 'customer_scd2', {_PII_COLUMNS}, c_acctbal FROM {VERSIONS}
    UNION ALL SELECT 'orders_silver', {_PII_COLUMNS}, o_totalprice FROM {join_customers_sql(VALIDATED_ORDERS)}
), requests AS (
    SELECT DISTINCT c_custkey, true AS is_erased FROM customer_feed
    WHERE c_custkey = 6 OR _src_action = 'D'
)
SELECT dataset, c_custkey, count(*) AS row_count,
    CASE WHEN is_erased THEN 0
        ELSE count(c_name) + count(c_address) + count(c_phone) + count(c_comment)
    END AS personal_values,
    coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM layers LEFT JOIN requests USING (c_custkey) GROUP BY dataset, c_custkey, is_erased
UNION ALL
SELECT 'orders_gold', NULL, count(o_orderkey), 0, coalesce(sum(o_totalprice), 0)::DECIMAL(28,2)
FROM {VALIDATED_ORDERS}"""


def _layers_sql(load_filter: str) -> str:
    """Build SQL for each layer's rows after two updates over the loads matching ``load_filter``."""
    orders_sql = f"(SELECT * FROM united WHERE {load_filter})"
    valid_sql = f"(SELECT * FROM {orders_sql} WHERE {IS_VALID})"
    silver_sql = f"""(
        SELECT * FROM {join_customers_sql(valid_sql, f"{load_filter} AND load_no <= 3")} WHERE load_no <= 3
        UNION ALL SELECT * FROM {join_customers_sql(valid_sql, load_filter)} WHERE load_no > 3)"""
    return f"""(
        SELECT 'orders_union' AS dataset, NULL::VARCHAR AS c_mktsegment, 1 AS n,
            o_totalprice AS amount FROM {orders_sql}
        UNION ALL SELECT 'orders_quarantine', NULL, 1, o_totalprice FROM {orders_sql}
            WHERE NOT {IS_VALID}
        UNION ALL SELECT 'customer_scd1', c_mktsegment, 1, c_acctbal FROM {latest_customers(load_filter)}
        UNION ALL SELECT 'customer_scd2', c_mktsegment, 1, c_acctbal FROM {versions(load_filter)}
        UNION ALL SELECT 'customer_current', c_mktsegment, 1, c_acctbal
            FROM {current_customers_sql(load_filter)}
        UNION ALL SELECT 'orders_silver', c_mktsegment, 1, o_totalprice FROM {silver_sql}
        UNION ALL SELECT 'orders_gold', c_mktsegment, (o_orderkey IS NOT NULL)::INT, o_totalprice
            FROM {silver_sql})"""


LAYERS_BEFORE_AND_AFTER_RETRACTION = f"""
WITH united AS MATERIALIZED {UNIONED_ORDERS}
SELECT dataset, c_mktsegment,
    coalesce(sum(n) FILTER (is_before), 0)::BIGINT AS rows_before,
    coalesce(sum(n) FILTER (NOT is_before), 0)::BIGINT AS rows_after,
    coalesce(sum(amount) FILTER (is_before), 0)::DECIMAL(28,2) AS amount_before,
    coalesce(sum(amount) FILTER (NOT is_before), 0)::DECIMAL(28,2) AS amount_after
FROM (
    SELECT *, true AS is_before FROM {_layers_sql("true")}
    UNION ALL SELECT *, false FROM {_layers_sql("load_no != 5")})
GROUP BY ALL"""
