"""DuckDB reference queries for batch log maintenance and auditing."""

BATCH_LOG_OPEN = """
SELECT tablename, coalesce(max(batch_id), 0) + 1 AS batch_id, TIMESTAMP '2024-04-01' AS batch_ts,
    TIMESTAMP '2024-04-01' AS start_ts, NULL::TIMESTAMP AS end_ts, 'INITIALIZED' AS batch_status
FROM (SELECT tablename, batch_id FROM batch_log UNION ALL SELECT 'FIRST_LOAD', NULL) GROUP BY tablename"""

BATCH_LOG_CLOSE = """
SELECT tablename, batch_id, batch_ts, start_ts, CASE WHEN latest THEN TIMESTAMP '2024-04-01' ELSE end_ts END AS end_ts,
    CASE WHEN latest THEN 'DONE' ELSE batch_status END AS batch_status
FROM (
    SELECT *, batch_id = max(batch_id) FILTER (batch_status = 'INITIALIZED') OVER (PARTITION BY tablename) AS latest
    FROM batch_log
)"""

BATCH_LOG_AUDIT = """
WITH log AS (SELECT *, count(*) OVER (PARTITION BY tablename, batch_id) AS uses FROM (SELECT DISTINCT * FROM batch_log))
SELECT tablename, count(*) AS entries, max(batch_id) FILTER (batch_status = 'DONE') AS last_done,
    count(DISTINCT batch_id) - count(DISTINCT batch_id) FILTER (batch_status = 'DONE') AS stuck_batches,
    count(DISTINCT batch_id) FILTER (uses > 1) AS reused_ids,
    max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS skipped_ids,
    count(*) FILTER (overlapping) AS overlapping_entries
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM log o WHERE o.tablename = e.tablename AND o.start_ts < e.start_ts AND o.end_ts > e.start_ts
    ) AS overlapping FROM log e
) GROUP BY tablename"""
