"""DuckDB SQL queries for collected metrics and metric point statistics."""

from loadledger.plans import shared_sql as shared


def _measured_jobs_cte(*excluded_jobs: str) -> str:
    """Build a WITH clause defining the ``measured`` jobs and their first-period metric values, ``first_values``."""
    return f"""
    WITH measured AS (
        SELECT *, property['TestSource'] AS source, property['TestTarget'] AS target,
            {shared.count("property['TestRows']")} AS number_of_rows,
            {shared.count("property['TestColumns']")} AS number_of_columns,
            strftime(collected_at, '%Y-%m-%d-%H-%M-%S') AS execution_timestamp
        FROM {shared.workflow_run_jobs(*excluded_jobs)} JOIN {shared.JOBS} USING (job_name)
        JOIN (SELECT job_run_id, job_name, execution_time FROM job_runs) USING (job_run_id, job_name)
        WHERE collected_at IS NOT NULL
    ), first_values AS (
        SELECT workflow_run_id, job_name, map(list(metric_name), list(value)) AS metric FROM (
            SELECT workflow_run_id, job_name, metric_name, {shared.CONFIGURED_VALUE} AS value
            FROM measured JOIN {shared.CONFIGURED_POINTS} USING (job_run_id, job_name)
            WHERE ts >= collected_at - INTERVAL 10800 SECOND AND ts < collected_at
            GROUP BY workflow_run_id, job_name, metric_name, period_start
            QUALIFY period_start = min(period_start) OVER (PARTITION BY workflow_run_id, job_name, metric_name)
        ) GROUP BY ALL
    )"""


def _resource_usage_sql(statistic: str, name: str, metric_type: str) -> str:
    return f"coalesce({statistic}(metric_value) FILTER (metric_name = 'driver.{name}' AND metric_type = '{metric_type}'), -1)"


_RUN_COLUMNS = "workflow_run_id, workflow_name, job_run_id, job_name, job_language, source, target, runtime_version"
_ETL_POINTS = f"(SELECT * FROM {shared.POINTS} WHERE metric_namespace = 'Etl')"

METRICS_COLLECT_LONG = f"""{_measured_jobs_cte("performance_test_adhoc")}
SELECT {_RUN_COLUMNS}, number_of_workers, worker_type, number_of_rows, number_of_columns, metric_name,
    execution_timestamp, CASE metric_name WHEN 'job_execution_time' THEN execution_time
        ELSE coalesce(metric[metric_name], -1) END AS metric_value
FROM measured LEFT JOIN first_values USING (workflow_run_id, job_name),
    (SELECT metric_name FROM {shared.CONFIGURED_METRICS} UNION ALL SELECT 'job_execution_time')"""

METRICS_REPORT_WIDE = f"""{_measured_jobs_cte()}
SELECT {_RUN_COLUMNS}, worker_type, number_of_workers, number_of_rows, number_of_columns,
    coalesce(metric['driver.aggregate.elapsedTime'], -1) AS elapsed_time,
    coalesce(metric['driver.aggregate.bytesRead'], -1) AS bytes_read,
    coalesce(metric['driver.aggregate.recordsRead'], -1) AS records_read,
    coalesce(metric['driver.system.cpuSystemLoad'], -1) AS cpu_system_load,
    coalesce(metric['driver.jvm.heap.usage'], -1) AS heap_usage,
    coalesce(metric['driver.BlockManager.disk.diskSpaceUsed_MB'], -1) AS disk_space_used_mb,
    execution_timestamp
FROM measured LEFT JOIN first_values USING (workflow_run_id, job_name)"""

METRIC_PERIOD_STATS = shared.period_statistics("true")

METRIC_CONFIGURED_SERIES = f"""
SELECT job_name, job_run_id, metric_name, period_start,
    row_number() OVER (PARTITION BY job_name, job_run_id, metric_name ORDER BY period_start)::INT AS period_no,
    statistic, {shared.CONFIGURED_VALUE} AS metric_value
FROM {shared.CONFIGURED_POINTS} WHERE job_name IS NOT NULL AND job_run_id IS NOT NULL
GROUP BY job_name, job_run_id, metric_name, period_start, statistic"""

METRIC_ARRIVAL_DELAYS = f"""
SELECT job_name, count(*) AS sample_count, count(*) FILTER (delay > 300) AS late_points,
    count(*) FILTER (delay > 10800) AS too_late_points, max(delay) AS longest_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM {shared.POINTS}) GROUP BY job_name"""

CUSTOM_COUNTER_SUM = f"""
SELECT workflow_run_id, collected_at - INTERVAL 60000 SECOND AS window_start, count(ts) AS sample_count,
    sum(metric_value) AS value_sum
FROM workflow_runs LEFT JOIN (
    SELECT * FROM {_ETL_POINTS} WHERE metric_name = 'CUSTOM_1' AND metric_type = 'count' AND extra_dimension = 'xyz=ABC'
) ON ts >= collected_at - INTERVAL 60000 SECOND AND ts < collected_at
WHERE collected_at IS NOT NULL GROUP BY ALL"""

JOB_RUN_RESOURCE_SUMMARY = f"""
SELECT job_run_id, job_name, run_state, execution_time::BIGINT * number_of_workers AS worker_seconds,
    {_resource_usage_sql("sum", "aggregate.bytesRead", "count")} AS bytes_read,
    {_resource_usage_sql("sum", "aggregate.recordsRead", "count")} AS records_read,
    {_resource_usage_sql("avg", "system.cpuSystemLoad", "gauge")} AS cpu_avg,
    {_resource_usage_sql("max", "jvm.heap.usage", "gauge")} AS heap_max,
    {_resource_usage_sql("max", "BlockManager.disk.diskSpaceUsed_MB", "gauge")} AS disk_max_mb
FROM job_runs LEFT JOIN job_defs USING (job_name) LEFT JOIN {_ETL_POINTS} USING (job_run_id, job_name) GROUP BY ALL"""

RECORDS_READ_CHECK = f"""
SELECT workflow_run_id, job_run_id, job_name, number_of_rows::BIGINT AS expected_rows,
    sum(metric_value) AS records_read, records_read / number_of_rows AS read_ratio,
    CASE sign(records_read - number_of_rows) WHEN -1 THEN 'short' WHEN 0 THEN 'exact' WHEN 1 THEN 'over'
        ELSE 'no_data' END AS verdict
FROM {shared.LOADS} LEFT JOIN (
    SELECT DISTINCT job_run_id, job_name, ts, metric_value FROM {_ETL_POINTS}
    WHERE metric_name = 'driver.aggregate.recordsRead' AND metric_type = 'count'
) USING (job_run_id, job_name)
WHERE number_of_rows > 0 GROUP BY workflow_run_id, job_run_id, job_name, number_of_rows"""
