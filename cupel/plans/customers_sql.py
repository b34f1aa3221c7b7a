"""DuckDB SQL for the SCD Type 1 customer table and its CDC feed metrics."""

from cupel.plans.inputs_sql import (
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    IS_DELETE,
    IS_TRUNCATE,
    KEYED_CHANGES,
    RUN_TIMESTAMP,
    TIE_BREAK,
    latest_changes_sql,
    latest_customers,
)

LATEST_CUSTOMERS = f"SELECT * FROM {latest_customers()}"

LAST_KNOWN_VALUES = ", ".join(
    f"first({name} ORDER BY _src_insert_dt DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ATTRIBUTES.split(", ")
)
PATCHED_CUSTOMERS = f"""
SELECT c_custkey, {LAST_KNOWN_VALUES}, max(_src_insert_dt) AS _src_insert_dt
FROM {KEYED_CHANGES} c
WHERE NOT {IS_DELETE} AND NOT {IS_TRUNCATE}
  AND NOT EXISTS (FROM customer_feed t
      WHERE t._src_action = 'T' AND t._src_insert_dt >= c._src_insert_dt)
  AND NOT EXISTS (FROM customer_feed d
      WHERE d._src_action = 'D' AND d.c_custkey = c.c_custkey
        AND d._src_insert_dt >= c._src_insert_dt)
GROUP BY c_custkey"""

DIMENSION_SIZES_PER_UPDATE = " UNION ALL ".join(
    f"""
    SELECT {update_no} AS update_no,
        (SELECT count(*) FROM customer_feed WHERE {incremental_filter}) AS changes_read,
        (SELECT count(*) FROM {latest_customers(cumulative_filter)}) AS scd1_rows,
        (SELECT sum(c_acctbal)::DECIMAL(28,2) FROM {latest_customers(cumulative_filter)}) AS scd1_balance,
        count(DISTINCT (c_custkey, _src_insert_dt)) AS scd2_rows,
        count(DISTINCT c_custkey) AS scd2_open_rows
    FROM {KEYED_CHANGES} WHERE {cumulative_filter}"""
    for update_no, incremental_filter, cumulative_filter in [
        (1, "load_no <= 0", "load_no <= 0"),
        (2, "load_no BETWEEN 1 AND 3", "load_no <= 3"),
        (3, "load_no > 3", "true"),
    ]
)

REJECTED_CHANGES = f"""
SELECT *, if(_src_insert_dt IS NULL, 'null_sequence', 'null_key') AS reason,
    if({IS_TRUNCATE} AND _src_insert_dt IS NOT NULL, 'scd2', 'both') AS rejected_by
FROM customer_feed WHERE c_custkey IS NULL OR _src_insert_dt IS NULL"""

COMPACTED_FEED = f"""
SELECT * FROM {latest_changes_sql()}
UNION ALL BY NAME
SELECT _src_action, max(_src_insert_dt) AS _src_insert_dt FROM customer_feed
WHERE {IS_TRUNCATE} AND _src_insert_dt IS NOT NULL GROUP BY _src_action"""

SEQUENCE_CONFLICTS = f"""
SELECT c_custkey, _src_insert_dt, count(*) AS change_rows,
    count(DISTINCT ({ATTRIBUTES}, _src_action)) AS variants,
    count(DISTINCT load_no) AS loads,
    bool_or({IS_DELETE}) AS has_delete,
    first(c_mktsegment ORDER BY {TIE_BREAK}) AS winning_segment,
    first(c_acctbal ORDER BY {TIE_BREAK}) AS winning_balance
FROM {KEYED_CHANGES} GROUP BY c_custkey, _src_insert_dt HAVING variants > 1"""

EXPORT_CORRECTIONS = f"""
WITH stored AS (SELECT {CUSTOMER_COLUMNS} FROM {latest_customers()})
SELECT *, 'I' AS _src_action, {RUN_TIMESTAMP} AS _src_insert_dt,
    if(c_custkey IN (SELECT c_custkey FROM stored), 'changed', 'new') AS change_kind
FROM (FROM customer_snapshot EXCEPT FROM stored)
UNION ALL
SELECT *, 'D', {RUN_TIMESTAMP}, 'gone' FROM stored ANTI JOIN customer_snapshot USING (c_custkey)"""

NET_CHANGES_PER_LOAD = f"""
WITH loads AS (
    SELECT load_no AS upto, lead(load_no) OVER (ORDER BY load_no) AS next_load
    FROM (SELECT DISTINCT load_no FROM customer_feed)
), known AS (
    SELECT *, max(_src_insert_dt) FILTER ({IS_TRUNCATE}) OVER (PARTITION BY upto) AS cut
    FROM loads JOIN customer_feed ON load_no <= upto
), winners AS (
    SELECT * FROM known
    WHERE c_custkey IS NOT NULL AND NOT {IS_TRUNCATE}
      AND _src_insert_dt > coalesce(cut, '-infinity')
    QUALIFY row_number() OVER (
        PARTITION BY upto, c_custkey ORDER BY _src_insert_dt DESC, {TIE_BREAK}) = 1
), states AS (
    SELECT upto, next_load, c_custkey, to_json(struct_pack({ATTRIBUTES}))::VARCHAR AS image
    FROM winners WHERE NOT {IS_DELETE}
), compared AS (
    SELECT coalesce(a.upto, b.next_load) AS upto, b.image AS before, a.image AS after
    FROM states a FULL JOIN states b ON a.upto = b.next_load AND a.c_custkey = b.c_custkey
)
SELECT upto AS load_no,
    count(after) FILTER (before IS NULL) AS inserted,
    count(*) FILTER (before <> after) AS updated,
    count(before) FILTER (after IS NULL) AS removed,
    count(after) AS total_rows
FROM loads LEFT JOIN compared USING (upto) GROUP BY upto"""

LATENESS_PER_LOAD = f"""
SELECT load_no, count(*) AS changes, count(*) FILTER (behind > 0) AS late_changes,
    count(DISTINCT c_custkey) FILTER (behind > 0) AS late_keys,
    max(behind) FILTER (behind > 0) // 1000000 AS max_lateness_seconds
FROM (
    SELECT *, max(epoch_us(_src_insert_dt)) OVER (PARTITION BY c_custkey ORDER BY load_no
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(_src_insert_dt) AS behind
    FROM {KEYED_CHANGES})
GROUP BY load_no"""
