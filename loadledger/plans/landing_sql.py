"""DuckDB SQL queries for the landing store checks."""

from loadledger.plans import shared_sql as shared

LANDING_INVENTORY = r"""
SELECT regexp_extract(file_path, '^([^/]*)/', 1) AS folder,
    CASE WHEN file_path LIKE '%.csv' THEN 'csv' WHEN file_path LIKE '%.json' THEN 'json'
        ELSE 'unsupported' END AS file_format,
    delivery, count(*) AS file_count, count(*) FILTER (file_text = '') AS empty_files,
    sum(strlen(file_text))::BIGINT AS total_bytes, max(strlen(file_text)) AS largest_bytes,
    sum(len([1 FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> '']))::BIGINT AS line_count,
    max(modified_at) AS last_modified
FROM landing_files GROUP BY ALL"""

CSV_HEADER_CHECK = rf"""
WITH headers AS (
    SELECT file_path, coalesce(names, []) AS names, CASE
        WHEN file_path LIKE 'sales/%' THEN regexp_split_to_array('{shared.ORDER_FIELDS}', ',\s*')
        WHEN file_path LIKE 'fakedata/%' THEN ['id', 'col1', 'col2', 'col3', 'col4', 'col5']
        WHEN file_path LIKE 'plain/%' THEN ['id', 'col1', 'col2', 'col3', 'col4'] END AS expected
    FROM {shared.files("", ".csv")}
    LEFT JOIN (SELECT file_path, names FROM {shared.csv_lines_sql("")} WHERE record_no = 1) USING (file_path)
)
SELECT file_path, len(names)::INT AS header_fields, missing_columns, unknown_fields, CASE
    WHEN len(names) = 0 THEN 'empty'
    WHEN missing_columns = len(expected) THEN 'no_header'
    WHEN names = expected THEN 'ok'
    WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
    ELSE 'mismatch' END AS status
FROM (
    SELECT *, len([1 FOR name IN expected IF NOT list_contains(names, name)])::INT AS missing_columns,
        len([1 FOR name IN names IF NOT list_contains(expected, name)])::INT AS unknown_fields
    FROM headers WHERE expected IS NOT NULL
)"""

JSON_FILE_CHECK = rf"""
WITH units AS (
    SELECT file_path, true AS unit, CASE WHEN item IS NOT NULL THEN 1 END AS objects
    FROM {shared.json_lines("fakedata/")}
    UNION ALL
    SELECT file_path, true, len(items) FROM {shared.json_documents("")}
    WHERE file_path NOT LIKE 'fakedata/%' AND regexp_matches(file_text, '\S')
)
SELECT file_path, CASE WHEN file_path LIKE 'fakedata/%' THEN 'lines' ELSE 'document' END AS layout,
    coalesce(sum(objects), 0)::BIGINT AS records, count(unit) - count(objects) AS bad_units,
    CASE WHEN count(unit) = 0 THEN 'empty' WHEN bad_units = 0 THEN 'ok'
        WHEN count(objects) = 0 THEN 'malformed' ELSE 'damaged' END AS status
FROM {shared.files("", ".json")} LEFT JOIN units USING (file_path) GROUP BY file_path"""

CODED_CSV_QUARANTINE = f"""
SELECT file_path, line_no, reason, line AS raw_line FROM {shared.FAKEDATA_CSV} WHERE reason IS NOT NULL"""

SALES_FILE_REJECTS = f"""
SELECT delivery, file_path, CASE
        WHEN NOT list_contains(names, 'orderid') THEN 'header_lacks_orderid'
        WHEN record_no = 1 THEN NULL
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT ({shared.SALES_INTEGERS_VALID}) THEN 'bad_integer'
        WHEN NOT ({shared.SALES_NUMBERS_VALID}) THEN 'bad_number'
        WHEN NOT ({shared.SALES_TEXT_LENGTHS_VALID}) THEN 'too_long' END AS reason,
    count(*) AS rejected_records, min(line_no)::BIGINT AS first_line_no
FROM (SELECT *, {shared.select_by_name(shared.ORDER_FIELDS)} FROM {shared.csv_lines_sql("sales/")})
WHERE reason IS NOT NULL GROUP BY ALL"""

FORMAT_RECONCILE = f"""
SELECT * EXCLUDE (side), count(*) FILTER (side = 'csv') AS csv_rows, count(*) FILTER (side = 'json') AS json_rows
FROM (
    SELECT delivery, id, col1, col2, col3, col4 + 0.0 AS col4, col5 + 0.0 AS col5, 'csv' AS side
    FROM {shared.FAKEDATA_CSV}
    UNION ALL
    SELECT delivery, {shared.json_integer("id")}, {shared.json_integer("col1")},
        nullif({shared.json_field("col2", "VARCHAR")}, ''), nullif({shared.json_field("col3", "VARCHAR")}, ''),
        {shared.double(shared.json_number("col4"))} + 0.0, {shared.double(shared.json_number("col5"))} + 0.0, 'json'
    FROM {shared.json_lines("fakedata/")} WHERE item IS NOT NULL
) GROUP BY ALL HAVING csv_rows <> json_rows"""

FILE_NOTICE_RECONCILE = """
SELECT coalesce(f.file_path, n.file_location) AS file_path,
    CASE WHEN count(message_id) = 0 THEN 'unannounced' WHEN count(f.file_path) = 0 THEN 'missing'
        ELSE 'announced' END AS status,
    count(DISTINCT message_id) AS messages, count(message_id) - count(DISTINCT message_id) AS redeliveries,
    min(sent_at) AS first_sent_at, max(modified_at) AS modified_at
FROM landing_files f
FULL JOIN (SELECT * FROM file_notices WHERE file_location IS NOT NULL) n ON f.file_path = n.file_location
GROUP BY 1"""

JSON_SCHEMA_DISCOVERY = f"""
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record, regexp_extract(file_path, '^([^/]*)/', 1) AS folder, delivery, item
    FROM (
        SELECT file_path, delivery, item FROM {shared.json_lines("fakedata/")} WHERE item IS NOT NULL
        UNION ALL
        SELECT file_path, delivery, unnest(items) FROM {shared.json_documents("")} WHERE file_path NOT LIKE 'fakedata/%'
    )
), entries AS (
    SELECT record, field_name, CASE
        WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'long'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double' WHEN type IN ('ARRAY', 'OBJECT') THEN 'nested'
        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
    FROM (
        SELECT record, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS type,
            unnest(json_extract_string(item, '$.*')) AS value, generate_subscripts(json_keys(item), 1) AS place
        FROM records
    ) QUALIFY place = max(place) OVER (PARTITION BY record, field_name)
), counts AS (
    SELECT folder, delivery, field_name, count(*) - count(kind) AS absent_values, {", ".join(
        f"count(*) FILTER (kind = '{value_type}') AS {value_type}_values"
        for value_type in ("null", "boolean", "long", "double", "string", "nested")
    )},
        count(kind) > 0 AS occurs, list_sort(list(DISTINCT kind) FILTER (kind <> 'null')) AS kinds,
        CASE WHEN kinds IS NULL THEN 'unknown' WHEN len(kinds) = 1 OR kinds = ['double', 'long'] THEN kinds[1]
            ELSE 'mixed' END AS field_type
    FROM records JOIN (SELECT DISTINCT folder, field_name FROM records JOIN entries USING (record)) USING (folder)
    LEFT JOIN entries USING (record, field_name) GROUP BY folder, delivery, field_name
)
SELECT * EXCLUDE (occurs, kinds), CASE WHEN lag(occurs) OVER w IS NULL THEN 'first'
    WHEN NOT lag(occurs) OVER w THEN 'added' WHEN NOT occurs THEN 'dropped'
    WHEN lag(field_type) OVER w <> field_type THEN 'retyped' ELSE 'same' END AS drift
FROM counts WINDOW w AS (PARTITION BY folder, field_name ORDER BY delivery) QUALIFY occurs OR lag(occurs) OVER w"""
