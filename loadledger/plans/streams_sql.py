"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from loadledger.plans import shared_sql as shared
from loadledger.plans.loads_sql import CODED_PARQUET_LOAD

STREAM_HISTORY_LOAD = CODED_PARQUET_LOAD

STREAM_NOTIFIED_INGEST = f"""
SELECT file_path, line_no, id, col1, col2, col3, col4, col5 FROM {shared.FAKEDATA_CSV}
WHERE file_path IN (SELECT file_location FROM file_notices)"""

STREAM_FEED_VALIDATION = f"""
SELECT delivery, outcome, count(*) AS row_count, sum(totalrevenue) FILTER (outcome = 'accepted') AS revenue
FROM (
    SELECT * REPLACE ({shared.cast_sales_numbers()}) FROM (
        SELECT *, CASE WHEN NOT ({shared.SALES_TEXT_LENGTHS_VALID}) THEN 'too_long'
            WHEN NOT ({shared.SALES_NUMBERS_VALID}) THEN 'bad_number' ELSE 'accepted' END AS outcome
        FROM {shared.FEED}
    )
) GROUP BY ALL"""

STREAM_METRIC_PERIOD_STATS = shared.period_statistics(
    "received_at <= ts + INTERVAL 10800 SECOND"
)

STREAM_RUN_METRICS_UPSERT = f"""
SELECT job_run_id, metric_name, job_name, period_start, count(*) AS sample_count,
    {shared.CONFIGURED_VALUE} AS metric_value
FROM {shared.CONFIGURED_POINTS} JOIN job_runs USING (job_run_id, job_name)
GROUP BY job_run_id, metric_name, job_name, period_start
QUALIFY period_start = max(period_start) OVER (PARTITION BY job_run_id, metric_name)"""
