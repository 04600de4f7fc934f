"""Shared DuckDB SQL fragments, written for readability rather than performance."""

ORDER_FIELDS = """region, country, itemtype, saleschannel, orderpriority, orderdate, orderid, shipdate, unitssold,
    unitprice, unitcost, totalrevenue, totalcost, totalprofit"""
INTEGER_FIELDS = ("orderid", "unitssold")
MONEY_FIELDS = ("unitprice", "unitcost", "totalrevenue", "totalcost", "totalprofit")

SALES_INTEGER = "[+-]?[0-9]{1,18}"
SALES_MONEY = SALES_INTEGER + "([.][0-9]+)?"
SALES_TEXT_LENGTHS_VALID = """coalesce(length(itemtype), 0) <= 64 AND coalesce(greatest(length(region), length(country),
    length(saleschannel), length(orderpriority), length(orderdate), length(shipdate)), 0) <= 128"""
_SALES_NUMBER_CHECKS = {
    name: f"regexp_full_match(trim({name}, ' '), '{SALES_MONEY if name in MONEY_FIELDS else SALES_INTEGER}')"
    for name in (*INTEGER_FIELDS, *MONEY_FIELDS)
}
SALES_INTEGERS_VALID = " AND ".join(
    f"coalesce({_SALES_NUMBER_CHECKS[name]}, true)" for name in INTEGER_FIELDS
)
SALES_NUMBERS_VALID = " AND ".join(
    f"coalesce({is_valid}, true)" for is_valid in _SALES_NUMBER_CHECKS.values()
)
_BLANKS_TO_NULL = ", ".join(
    f"nullif(trim({name}, ' '), '') AS {name}" for name in _SALES_NUMBER_CHECKS
)
FEED = f"(SELECT * REPLACE ({_BLANKS_TO_NULL}) FROM order_feed AS feed({ORDER_FIELDS}, delivery))"

CONFIGURED_METRICS = """(VALUES
    ('driver.aggregate.elapsedTime', 'count', 'Average'),
    ('driver.aggregate.bytesRead', 'count', 'Sum'),
    ('driver.aggregate.recordsRead', 'count', 'Sum'),
    ('driver.system.cpuSystemLoad', 'gauge', 'Average'),
    ('driver.jvm.heap.usage', 'gauge', 'Average'),
    ('driver.BlockManager.disk.diskSpaceUsed_MB', 'gauge', 'Average')
) AS configured(metric_name, metric_type, statistic)"""
POINTS = """(SELECT *, time_bucket(INTERVAL 300 SECOND, ts, TIMESTAMP '1970-01-01') AS period_start
    FROM metric_points WHERE isfinite(metric_value))"""
CONFIGURED_POINTS = f"""(SELECT * FROM {POINTS} JOIN {CONFIGURED_METRICS} USING (metric_name, metric_type)
    WHERE metric_namespace = 'Etl')"""
CONFIGURED_VALUE = "CASE any_value(statistic) WHEN 'Sum' THEN sum(metric_value) ELSE avg(metric_value) END"

_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def cast_sales_numbers(money_type: str = "DECIMAL(30,4)") -> str:
    """Build a select list that casts an order's numeric fields, returning null for invalid values."""
    types = dict.fromkeys(INTEGER_FIELDS, "BIGINT") | dict.fromkeys(
        MONEY_FIELDS, money_type
    )
    return ", ".join(
        f"CASE WHEN {is_valid} THEN TRY_CAST(trim({name}, ' ') AS {types[name]}) END AS {name}"
        for name, is_valid in _SALES_NUMBER_CHECKS.items()
    )


def period_statistics(condition: str) -> str:
    return f"""
    SELECT metric_namespace, metric_name, metric_type, job_name, job_run_id, extra_dimension, period_start,
        count(*) AS sample_count, sum(metric_value) AS value_sum, avg(metric_value) AS value_avg,
        min(metric_value) AS value_min, max(metric_value) AS value_max
    FROM {POINTS} WHERE {condition} GROUP BY ALL"""


def files(prefix: str, suffix: str) -> str:
    return f"""(SELECT * FROM landing_files
        WHERE starts_with(file_path, '{prefix}') AND ends_with(file_path, '{suffix}'))"""


def lines(prefix: str, suffix: str) -> str:
    return rf"""(SELECT * FROM (
        SELECT file_path, delivery, CAST(generate_subscripts(lines, 1) AS INT) AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM {files(prefix, suffix)})
    ) WHERE line <> '')"""


def csv_lines_sql(prefix: str) -> str:
    """Build a subquery of non-empty CSV lines with their ``fields``, ``record_no`` and normalized header ``names``."""
    return f"""(SELECT *, row_number() OVER in_file AS record_no,
        [{normalize_name("coalesce(name, '')")} FOR name IN first_value(fields) OVER in_file] AS names
    FROM (
        SELECT *, [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {lines(prefix, ".csv")}
    ) WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no))"""


def normalize_name(name: str) -> str:
    return f"regexp_replace(lower({name}), '[ _]', '', 'g')"


def select_by_name(columns: str) -> str:
    """Build a select list that looks up each comma-separated column in ``fields`` by its position in ``names``."""
    names = [name.strip() for name in columns.split(",")]
    return ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in names
    )


def strict_json(expr: str) -> str:
    """Build SQL returning ``expr`` if it is strict JSON, else null. DuckDB allows trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_type({strict_json(expr)}) = 'OBJECT' THEN {expr} END"


def json_lines(prefix: str) -> str:
    return rf"(SELECT *, {json_object('line')} AS item FROM {lines(prefix, '.json')} WHERE regexp_matches(line, '\S'))"


def json_documents(prefix: str) -> str:
    """Build a subquery of JSON documents with their ``items`` list, which is null unless every item is an object."""
    return f"""(SELECT * REPLACE (
        CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS items
    ) FROM (
        SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [json(document)]
            WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
        FROM (SELECT *, {strict_json("file_text")} AS document FROM {files(prefix, ".json")})
    ))"""


def json_field(name: str, *json_types: str) -> str:
    """Build SQL that extracts a field of ``item`` as a string if its type is in ``json_types``, else null."""
    return f"CASE WHEN json_type(item, '$.{name}') IN {list(json_types)} THEN item ->> '$.{name}' END"


def json_integer(name: str) -> str:
    return f"TRY_CAST({json_field(name, 'BIGINT', 'UBIGINT')} AS BIGINT)"


def json_number(name: str) -> str:
    return json_field(name, "BIGINT", "UBIGINT", "DOUBLE")


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def double(expr: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def decimal(expr: str) -> str:
    magnitude = f"abs({double(expr)})"
    return f"CASE WHEN {magnitude} < 1e-5 THEN 0 WHEN {magnitude} < 1e26 THEN TRY_CAST({expr} AS DECIMAL(30,4)) END"


def count(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,9}}') THEN TRY_CAST({expr} AS INT) END"


def order_date(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT ends_with({expr}, '/0000')"
    return f"CASE WHEN {is_valid} THEN try_strptime({expr}, '%m/%d/%Y') END"


def entries(table: str, id_col: str, json_col: str) -> str:
    """Build a subquery that explodes a column of JSON objects into one ``name``, ``value`` row per entry."""
    return f"""(SELECT {id_col}, name, value FROM (
        SELECT {id_col}, unnest(json_keys(item)) AS name, unnest(json_extract_string(item, '$.*')) AS value,
            generate_subscripts(json_keys(item), 1) AS place
        FROM (SELECT *, {json_object(json_col)} AS item FROM {table})
    ) QUALIFY place = max(place) OVER (PARTITION BY {id_col}, name) AND value IS NOT NULL)"""


PROPERTIES = entries("workflow_runs", "workflow_run_id", "run_properties")
ARGUMENTS = entries("job_defs", "job_name", "default_arguments")
RUNS = f"""(SELECT * FROM workflow_runs LEFT JOIN (
    SELECT workflow_run_id, map(list(name), list(value)) AS property FROM {PROPERTIES} GROUP BY ALL
) USING (workflow_run_id))"""
JOBS = f"""(SELECT job_defs.*, coalesce(value, 'python') AS job_language
    FROM job_defs LEFT JOIN (SELECT * FROM {ARGUMENTS} WHERE name = '--job-language') USING (job_name))"""
LOADS = f"""(SELECT workflow_run_id, job_runs.*, property['TestName'] AS test_name,
        property['TestFormat'] AS test_format, property['TestTarget'] AS target,
        {count("property['TestRows']")} AS number_of_rows, {count("property['TestColumns']")} AS number_of_columns
    FROM {RUNS} JOIN {PROPERTIES} USING (workflow_run_id) JOIN job_runs ON name = job_name AND value = job_run_id
    WHERE run_state = 'SUCCEEDED' AND execution_time > 0)"""


def workflow_run_jobs(*excluded_jobs: str) -> str:
    """Build a subquery that joins each workflow run to its jobs, taking each job run ID from the run properties."""
    return f"""(SELECT *, property[job_name] AS job_run_id FROM {RUNS} JOIN (
        SELECT DISTINCT workflow_name, node_name AS job_name FROM workflow_nodes
        WHERE node_type = 'JOB' AND node_name NOT IN {["metrics_collector_job", "fakedata_generator_job", *excluded_jobs]}
    ) USING (workflow_name))"""


FAKEDATA_CSV = f"""(SELECT *, {integer("fields[1]")} AS id, {integer("fields[2]")} AS col1, fields[3] AS col2,
    fields[4] AS col3, {double("fields[5]")} AS col4, {double("fields[6]")} AS col5,
    CASE WHEN len(fields) <> 6 THEN 'field_count'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'null_key'
        WHEN id IS NULL OR col1 IS NULL THEN 'bad_integer'
        WHEN fields[5] IS NOT NULL AND (col4 IS NULL OR abs(col4) >= 1e26) THEN 'bad_number'
        WHEN fields[6] IS NOT NULL AND (col5 IS NULL OR abs(col5) >= 1e26) THEN 'bad_number'
        WHEN length(col2) > 64 OR length(col3) > 64 THEN 'too_long' END AS reason
FROM {csv_lines_sql("fakedata/")} WHERE record_no > 1)"""
