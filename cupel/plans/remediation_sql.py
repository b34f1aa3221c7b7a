"""DuckDB SQL for the rows to be scored. The predictions themselves have no SQL equivalent."""

SCORED_CUSTOMERS = """
SELECT c_custkey, if(c_mktsegment IS NULL, 'missing', 'holdout') AS row_role,
    c_mktsegment AS actual_segment
FROM customer_snapshot WHERE c_mktsegment IS NULL OR c_custkey % 5 = 0"""

SCORED_ORDERS = """
SELECT o_orderkey, o_orderdate, o_orderstatus,
    if(o_orderstatus IN ('O', 'F', 'P'), 'holdout', 'repair') AS row_role
FROM orders_raw WHERE row_role = 'repair' OR o_orderkey % 5 = 0"""
