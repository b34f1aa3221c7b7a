"""DuckDB SQL for building and querying the SCD Type 2 customer history."""

from cupel.plans.inputs_sql import (
    ATTRIBUTES,
    CUSTOMER_COLUMNS,
    HISTORY,
    IS_DELETE,
    IS_TRUNCATE,
    KEYED_CHANGES,
    TIE_BREAK,
    VERSIONS,
)

VERSION_WINDOW = "WINDOW w AS (PARTITION BY c_custkey ORDER BY __start_at)"

CUSTOMER_VERSIONS = f"SELECT * FROM {HISTORY}"

SINGLE_CUSTOMER_VERSIONS = f"""
SELECT row_number() OVER (ORDER BY __start_at) AS version_no, *
FROM {HISTORY} WHERE c_custkey = 6 ORDER BY __start_at"""

OPEN_VERSIONS = f"SELECT * EXCLUDE (__end_at) FROM {HISTORY} WHERE __end_at IS NULL"

MERGED_INTERVALS = f"""
WITH starts AS (
    SELECT c_custkey, _src_insert_dt AS __start_at, bool_or(load_no <= 3) AS is_old
    FROM {KEYED_CHANGES} GROUP BY ALL
), ends AS (
    SELECT *, lead(__start_at) OVER w AS new_end_at,
        lead(if(is_old, __start_at, NULL) IGNORE NULLS) OVER w AS next_old
    FROM starts {VERSION_WINDOW}
)
SELECT c_custkey, __start_at, if(is_old, next_old, NULL) AS old_end_at, new_end_at,
    if(is_old, if(next_old IS NULL, 'closed', 'shortened'),
               if(next_old IS NULL, 'appended', 'backfilled')) AS effect
FROM ends WHERE NOT is_old OR next_old IS DISTINCT FROM new_end_at"""

VERSIONS_ENDED_BY_DELETES = f"""
WITH changes AS (
    SELECT {CUSTOMER_COLUMNS}, _src_insert_dt AS __start_at, {IS_DELETE} AS deletes
    FROM {KEYED_CHANGES} WHERE NOT {IS_TRUNCATE}
    QUALIFY row_number() OVER (PARTITION BY c_custkey, _src_insert_dt ORDER BY {TIE_BREAK}) = 1
)
SELECT * EXCLUDE (deletes), lead(__start_at) OVER w AS __end_at,
    lead(deletes, 1, false) OVER w AS ended_by_delete
FROM changes {VERSION_WINDOW} QUALIFY NOT deletes"""

SEGMENT_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w
        - row_number() OVER (PARTITION BY c_custkey, c_mktsegment ORDER BY __start_at) AS island
    FROM {VERSIONS} {VERSION_WINDOW}
), runs AS (
    SELECT c_custkey, c_mktsegment, min(__start_at) AS __start_at, count(*) AS versions
    FROM numbered GROUP BY c_custkey, c_mktsegment, island
)
SELECT c_custkey, c_mktsegment, __start_at, lead(__start_at) OVER w AS __end_at, versions
FROM runs {VERSION_WINDOW}"""

SEGMENT_TRANSITIONS = f"""
SELECT from_segment, to_segment, count(*) AS moves, count(DISTINCT c_custkey) AS customers
FROM (
    SELECT c_custkey, lag(c_mktsegment) OVER w AS from_segment, c_mktsegment AS to_segment
    FROM {VERSIONS} {VERSION_WINDOW} QUALIFY row_number() OVER w > 1)
WHERE from_segment IS DISTINCT FROM to_segment GROUP BY ALL"""

SEGMENTS_AT_MONTH_STARTS = f"""
SELECT as_of_date, c_mktsegment, count(*) AS customers, sum(c_acctbal)::DECIMAL(28,2) AS balance_sum
FROM (SELECT make_date(2024, m, 1) AS as_of_date FROM range(1, 13) months(m))
JOIN {HISTORY} ON __start_at <= as_of_date AND as_of_date < coalesce(__end_at, 'infinity')
GROUP BY ALL"""

COLUMN_CHANGES = f"WITH versions AS MATERIALIZED {VERSIONS}" + " UNION ALL ".join(
    f"""
    SELECT c_custkey, __start_at AS changed_at, '{name}' AS column_name,
        lag({name}::VARCHAR) OVER w AS old_value, {name}::VARCHAR AS new_value
    FROM versions {VERSION_WINDOW}
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in ATTRIBUTES.split(", ")
)

HISTORY_FROM_EXPORTS = f"""
WITH exports AS (
    SELECT exported_at, row_number() OVER w AS place, lead(exported_at) OVER w AS next_at
    FROM (SELECT DISTINCT exported_at FROM customer_exports) WINDOW w AS (ORDER BY exported_at)
), winners AS (
    SELECT {CUSTOMER_COLUMNS}, exported_at, place
    FROM customer_exports JOIN exports USING (exported_at)
    WHERE c_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey, place
        ORDER BY {ATTRIBUTES.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
), runs AS (
    SELECT {CUSTOMER_COLUMNS}, min(exported_at) AS __start_at, max(place) AS place
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY {CUSTOMER_COLUMNS} ORDER BY place) AS run
        FROM winners)
    GROUP BY {CUSTOMER_COLUMNS}, run
)
SELECT {CUSTOMER_COLUMNS}, __start_at, next_at AS __end_at,
    next_at IS NOT NULL AND NOT EXISTS (
        FROM winners w WHERE w.c_custkey = runs.c_custkey AND w.place = runs.place + 1
    ) AS ended_by_absence
FROM runs JOIN exports USING (place)"""
