"""DuckDB SQL for the landing file reports."""

from cupel.plans.inputs_sql import (
    FAILED_RULES,
    FILE_ORDERS,
    IS_VALID,
    LOADED_FILES,
    ORDER_COLUMNS,
)

FILE_LOAD_AUDIT = f"""
WITH files AS (
    SELECT file_name, count(*) AS line_count, list(line_text ORDER BY line_no) AS content
    FROM landing_lines GROUP BY file_name
), counted AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (NOT {IS_VALID}) AS invalid_records
    FROM {FILE_ORDERS} GROUP BY file_name
)
SELECT file_name,
    CASE WHEN NOT suffix(file_name, '.csv') THEN 'ignored'
         WHEN file_name IN {LOADED_FILES} THEN 'loaded' ELSE 'bad_header' END AS outcome,
    line_count, coalesce(records, 0) AS records, coalesce(invalid_records, 0) AS invalid_records,
    nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM files LEFT JOIN counted USING (file_name)"""

PARSE_PROBLEMS = f"WITH records AS MATERIALIZED {FILE_ORDERS}" + " UNION ALL ".join(
    f"""
    SELECT file_name, line_no, '{column}' AS column_name,
        if(len(fields) < {position}, 'missing', 'unparsable') AS problem,
        fields[{position}] AS raw_value
    FROM records WHERE len(fields) < {position} OR (fields[{position}] <> '' AND {column} IS NULL)"""
    for position, column in enumerate(ORDER_COLUMNS.split(", "), start=1)
)

INVALID_FILE_ORDERS = f"""
SELECT file_name, line_no, {ORDER_COLUMNS}, {FAILED_RULES} AS failed_rules
FROM {FILE_ORDERS} WHERE NOT {IS_VALID}"""
