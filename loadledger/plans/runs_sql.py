"""DuckDB SQL for the workflow run and job run reports."""

from loadledger.plans import shared_sql as shared

RUN_PROPERTIES_FLATTEN = f"""
SELECT *, {shared.count("property_value")} AS int_value
FROM (SELECT 'workflow_run', * FROM {shared.PROPERTIES} UNION ALL SELECT 'job', * FROM {shared.ARGUMENTS})
    AS entries(owner_kind, owner_id, property_name, property_value)"""

SCHEMA_CODE_COLUMNS = f"""
WITH tests AS (
    SELECT workflow_run_id, {shared.count("property['TestPrimaryKeys']")} AS keys,
        {shared.count("property['TestMaxStrLen']")} AS longest,
        'l' || coalesce(array_to_string([
            repeat(part[1], part[2:]::INT) FOR part IN regexp_extract_all(property['TestSchema'], '[sldb][0-9]{{1,3}}')
        ], ''), '') AS letters
    FROM {shared.RUNS} WHERE regexp_full_match(property['TestSchema'], '([sldb][0-9]{{1,3}})+')
)
SELECT workflow_run_id, column_no, CASE column_no WHEN 0 THEN 'id' ELSE 'col' || column_no END AS column_name,
    source_type, replace(target_type, '(n)', '(' || longest || ')') AS target_type, column_no <= keys AS is_key
FROM (SELECT *, unnest(range(length(letters)))::INT AS column_no FROM tests)
JOIN (VALUES ('s', 'string', 'VARCHAR(n)'), ('l', 'long', 'NUMBER(38,0)'), ('d', 'double', 'NUMBER(30,4)'),
    ('b', 'boolean', 'BOOLEAN')) AS types(letter, source_type, target_type) ON letter = letters[column_no + 1]
WHERE keys IS NOT NULL AND longest IS NOT NULL"""

TEST_RUN_ROUTES = f"""
WITH tests AS (
    SELECT workflow_run_id, property['TestName'] AS name, property['TestOutdir'] AS folder,
        property['TestFormat'] AS format, property['TestSource'] AS source, property['TestTarget'] AS target
    FROM {shared.RUNS}
), routes AS (
    SELECT workflow_run_id, CASE
            WHEN ('' IN (name, folder, format, source, target)) IS NOT false THEN 'incomplete'
            WHEN format NOT IN ('csv', 'json', 'parquet') THEN 'bad_format'
            WHEN source = 'files' AND target = 'warehouse' THEN 'merge'
            WHEN source = 'files' AND target = 'files' THEN 'copy' ELSE 'unsupported' END AS route,
        CASE WHEN route IN ('merge', 'copy') THEN folder || format || '/baseline/' END AS input_path,
        CASE route WHEN 'merge' THEN name || '_' || upper(format) || '_PYTHON'
            WHEN 'copy' THEN name || '_' || format || '_Python/' END AS destination
    FROM tests
)
SELECT routes.*, CASE WHEN input_path IS NOT NULL THEN count(file_path) END AS input_files,
    input_files = 0 AS needs_data
FROM routes LEFT JOIN landing_files ON starts_with(file_path, input_path)
GROUP BY workflow_run_id, route, input_path, destination"""

JOB_RUN_LOOKUP = f"""
SELECT workflow_run_id, j.job_name, j.job_run_id, job_language, own.run_state, own.execution_time, CASE
    WHEN d.job_name IS NULL THEN 'no_definition' WHEN j.job_run_id IS NULL THEN 'no_run_id'
    WHEN named.job_run_id IS NULL THEN 'unknown_run' WHEN own.job_run_id IS NULL THEN 'wrong_job'
    ELSE 'ok' END AS status
FROM {shared.workflow_run_jobs("performance_test_adhoc")} j
LEFT JOIN {shared.JOBS} d ON d.job_name = j.job_name
LEFT JOIN job_runs named ON named.job_run_id = j.job_run_id
LEFT JOIN job_runs own ON own.job_run_id = j.job_run_id AND own.job_name = j.job_name"""

JOB_RETRY_CHAINS = """
WITH RECURSIVE chains AS (
    SELECT job_run_id, job_run_id AS first_run_id, 1 AS attempt_no,
        coalesce(execution_time, 0)::BIGINT AS seconds_so_far, previous_run_id IS NOT NULL AS chain_broken
    FROM job_runs WHERE previous_run_id IS NULL OR previous_run_id NOT IN (SELECT job_run_id FROM job_runs)
    UNION ALL
    SELECT r.job_run_id, first_run_id, attempt_no + 1, seconds_so_far + coalesce(execution_time, 0), chain_broken
    FROM chains c JOIN job_runs r ON r.previous_run_id = c.job_run_id
)
SELECT * FROM (SELECT job_run_id FROM job_runs) LEFT JOIN chains USING (job_run_id)"""

LOAD_SPEED_COMPARISON = f"""
SELECT test_format, target, job_language, worker_type, count(*) AS loads, sum(number_of_rows)::BIGINT AS total_rows,
    sum(execution_time)::BIGINT AS total_seconds, total_rows / total_seconds AS rows_per_second,
    median(execution_time) AS median_seconds
FROM {shared.LOADS} JOIN {shared.JOBS} USING (job_name) WHERE number_of_rows IS NOT NULL GROUP BY 1, 2, 3, 4"""

SLOW_RUN_DETECTION = f"""
SELECT *, coalesce(execution_time > 1.5 * baseline_seconds, false) AS is_slow FROM (
    SELECT workflow_run_id, job_run_id, job_name, test_name, execution_time,
        CASE WHEN count(*) OVER recent >= 3 THEN median(execution_time) OVER recent END AS baseline_seconds
    FROM {shared.LOADS} WHERE test_name IS NOT NULL AND test_format IS NOT NULL AND target IS NOT NULL
    WINDOW recent AS (
        PARTITION BY job_name, test_name, test_format, target ORDER BY started_at, job_run_id, workflow_run_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
)"""

EXECUTION_TIME_FIT = f"""
SELECT job_name, test_format, target, loads,
    CASE WHEN sizes < 2 THEN NULL WHEN abs(intercept) < 1e-6 THEN 0 ELSE intercept END AS startup_seconds,
    CASE WHEN sizes < 2 THEN NULL WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS seconds_per_million_cells
FROM (
    SELECT job_name, test_format, target, count(*) AS loads, count(DISTINCT x) AS sizes,
        loads * sum(x * x) - sum(x) * sum(x) AS spread,
        (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / spread AS intercept,
        (loads * sum(x * y) - sum(x) * sum(y)) / spread * 1e6 AS slope
    FROM (SELECT *, number_of_rows::HUGEINT * number_of_columns AS x, execution_time AS y FROM {shared.LOADS})
    WHERE x IS NOT NULL GROUP BY ALL
)"""
