"""DuckDB SQL for the event log reports."""

DELIVERED_EVENTS = """(
    SELECT event_id, event_time, event_type, origin.job_id AS job_id, origin.update_id AS update_id,
        origin.flow_name AS flow_name, origin.batch_id AS batch_id,
        CASE WHEN json_valid(details) THEN details END AS details
    FROM event_log)"""
EVENTS = f"(SELECT DISTINCT * FROM {DELIVERED_EVENTS})"
UPDATE_STARTS = f"""(
    SELECT event_id, job_id, update_id, event_time FROM {EVENTS}
    WHERE event_type = 'create_update' AND job_id IS NOT NULL AND update_id IS NOT NULL)"""


def _counter_sql(json_expr: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({json_expr}, '{path}') AS BIGINT) END"""


def _rule_results_sql(events: str) -> str:
    return f"""(
        SELECT event_id, result_no::INTEGER AS result_no, event_time, job_id, update_id, flow_name,
            batch_id, json_extract_string(item, '$.dataset') AS dataset,
            json_extract_string(item, '$.name') AS expectation,
            {_counter_sql("item", "$.passed_records")} AS passed_records,
            {_counter_sql("item", "$.failed_records")} AS failed_records
        FROM (
            SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS result_no
            FROM (
                SELECT *, json_extract(details, '$.flow_progress.data_quality.expectations[*]')
                    AS items
                FROM {events} WHERE event_type = 'flow_progress')))"""


DISTINCT_EVENTS = """
SELECT DISTINCT event_id, event_time, event_type, origin.*, details FROM event_log"""

RULE_RESULTS = f"SELECT * FROM {_rule_results_sql(EVENTS)}"

LATEST_UPDATE_RULE_TOTALS = f"""
SELECT job_id, dataset, expectation,
    sum(passed_records)::BIGINT AS passing_records, sum(failed_records)::BIGINT AS failing_records
FROM {_rule_results_sql(DELIVERED_EVENTS)}
JOIN (
    SELECT job_id, first(update_id ORDER BY event_time DESC, update_id DESC) AS update_id
    FROM {UPDATE_STARTS} GROUP BY job_id) USING (job_id, update_id)
GROUP BY ALL"""

FAILURE_TREND = f"""
WITH totals AS (
    SELECT job_id, update_id, dataset, expectation, started_at,
        sum(passed_records + failed_records) AS checked, sum(failed_records) AS failing
    FROM {_rule_results_sql(EVENTS)}
    JOIN (SELECT job_id, update_id, min(event_time) AS started_at FROM {UPDATE_STARTS} GROUP BY ALL)
        USING (job_id, update_id)
    WHERE dataset IS NOT NULL AND expectation IS NOT NULL
      AND passed_records IS NOT NULL AND failed_records IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(checked) OVER w AS checked_before, sum(failing) OVER w AS failing_before
    FROM totals
    WINDOW w AS (PARTITION BY job_id, dataset, expectation ORDER BY started_at, update_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT job_id, update_id, dataset, expectation, started_at,
    checked::BIGINT AS checked_records, failing::BIGINT AS failing_records,
    failing / nullif(checked, 0) AS failure_rate,
    failing_before / nullif(checked_before, 0) AS baseline_rate,
    coalesce(checked > 0 AND checked_before > 0
        AND failing * checked_before > 3 * failing_before * checked, false) AS is_spike
FROM compared"""

UPDATE_SUMMARIES = f"""
SELECT job_id, update_id,
    min(event_time) FILTER (event_type = 'create_update') AS started_at,
    max(event_time) AS last_event_at,
    (epoch_us(last_event_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
    first(state ORDER BY event_time DESC, event_id DESC)
        FILTER (event_type = 'update_progress' AND state IS NOT NULL) AS final_state,
    count(DISTINCT flow_name) FILTER (event_type = 'flow_progress') AS flows,
    coalesce(sum(written) FILTER (event_type = 'flow_progress'), 0)::BIGINT AS output_rows
FROM (
    SELECT *, json_extract_string(details, '$.update_progress.state') AS state,
        {_counter_sql("details", "$.flow_progress.metrics.num_output_rows")} AS written
    FROM {EVENTS} WHERE job_id IS NOT NULL AND update_id IS NOT NULL)
GROUP BY job_id, update_id HAVING started_at IS NOT NULL"""

JOB_HEALTH = f"""
SELECT job_id, last_completed_start, count(*) AS updates,
    count(*) FILTER (final_state = 'COMPLETED') AS completed,
    count(*) FILTER (final_state = 'FAILED') AS failed,
    count(*) FILTER (final_state = 'CANCELED') AS canceled,
    updates - completed - failed - canceled AS unfinished,
    count(*) FILTER (started_at > coalesce(last_completed_start, '-infinity')) AS updates_since
FROM (
    SELECT *, max(started_at) FILTER (final_state = 'COMPLETED') OVER (PARTITION BY job_id)
        AS last_completed_start
    FROM ({UPDATE_SUMMARIES}))
GROUP BY job_id, last_completed_start"""

VOLUME_TREND = f"""
WITH updates AS (
    SELECT job_id, update_id, started_at, final_state,
        row_number() OVER (PARTITION BY job_id ORDER BY started_at, update_id) AS place
    FROM ({UPDATE_SUMMARIES})
), reported AS (
    SELECT job_id, update_id, flow_name, started_at,
        sum({_counter_sql("details", "$.flow_progress.metrics.num_output_rows")})::BIGINT AS output_rows
    FROM {EVENTS}
    JOIN (SELECT job_id, update_id, min(event_time) AS started_at FROM {UPDATE_STARTS} GROUP BY ALL)
        USING (job_id, update_id)
    WHERE event_type = 'flow_progress' AND flow_name IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT * FROM reported WHERE output_rows IS NOT NULL
    UNION
    SELECT u.job_id, u.update_id, r.flow_name, u.started_at, 0
    FROM reported r JOIN updates earlier USING (job_id, update_id)
    JOIN updates u ON u.job_id = r.job_id AND u.place - earlier.place BETWEEN 1 AND 5
    WHERE r.output_rows IS NOT NULL AND u.final_state = 'COMPLETED' AND NOT EXISTS (
        FROM reported own WHERE own.job_id = u.job_id AND own.update_id = u.update_id
          AND own.flow_name = r.flow_name)
)
SELECT *, sum(output_rows) OVER w / count(*) OVER w AS baseline_rows,
    coalesce(2 * output_rows * count(*) OVER w < sum(output_rows) OVER w, false) AS is_drop
FROM totals
WINDOW w AS (PARTITION BY job_id, flow_name ORDER BY started_at, update_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

DAILY_RULE_TOTALS = f"""
SELECT event_time::DATE AS event_day, dataset, expectation, count(*) AS results,
    coalesce(sum(passed_records), 0)::BIGINT AS passing_records,
    coalesce(sum(failed_records), 0)::BIGINT AS failing_records
FROM {_rule_results_sql(EVENTS)} GROUP BY ALL"""

STALLED_UPDATES = f"""
SELECT * FROM (
    SELECT event_id, job_id, update_id, event_time AS started_at,
        event_time + INTERVAL 10 MINUTE AS deadline_at
    FROM {UPDATE_STARTS}) s
WHERE deadline_at < (SELECT max(event_time) FROM event_log)
  AND NOT EXISTS (
    FROM {EVENTS} p WHERE p.event_type = 'flow_progress' AND p.job_id = s.job_id
      AND p.update_id = s.update_id AND p.event_time BETWEEN s.started_at AND s.deadline_at)"""
