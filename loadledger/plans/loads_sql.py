"""DuckDB SQL queries for the load plans. A recursive CTE merges the batches sequentially."""

from loadledger.plans import shared_sql as shared


def _history_states_cte(
    deliveries: str, accepted_sql: str, keys: str, columns: str, source: str = "''"
) -> str:
    """Build a WITH clause whose ``states`` CTE holds a history snapshot per batch, plus a null recursion seed row."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))
    return f"""
    WITH RECURSIVE batches AS (
        SELECT delivery, row_number() OVER (ORDER BY delivery) AS batch FROM {deliveries} GROUP BY delivery
    ), staged AS MATERIALIZED (
        SELECT batch, CASE WHEN {keys_not_null} THEN [{keys}] END AS key, struct_pack({columns}) AS content,
            {source} AS source
        FROM ({accepted_sql}) JOIN batches USING (delivery)
    ), states AS (
        SELECT 0::BIGINT AS done, NULL::BIGINT AS batchid_in, NULL::BIGINT AS batchid_out,
            first(key) AS key, first(content) AS content, first(source) AS source
        FROM staged WHERE false
        UNION ALL (
            WITH kept AS (
                SELECT done + 1 AS batch, batchid_in,
                    CASE WHEN batchid_out = 999999999 AND EXISTS (
                        SELECT 1 FROM staged s
                        WHERE s.batch = v.done + 1 AND s.key = v.key AND s.content IS DISTINCT FROM v.content
                    ) THEN done ELSE batchid_out END AS batchid_out, key, content, source
                FROM states v WHERE done < (SELECT max(batch) FROM batches)
            )
            SELECT * FROM kept
            UNION ALL
            SELECT batch, batch, 999999999, key, content, source FROM staged s
            WHERE batch IN (SELECT batch FROM kept) AND NOT EXISTS (
                SELECT 1 FROM kept v
                WHERE v.batchid_out = 999999999 AND v.key = s.key AND v.content IS NOT DISTINCT FROM s.content
            )
        )
    )"""


def _history_sql(deliveries: str, accepted_sql: str, keys: str, columns: str) -> str:
    return f"""{_history_states_cte(deliveries, accepted_sql, keys, columns)}
    SELECT batchid_in, batchid_out, content.* FROM states
    WHERE done = (SELECT max(batch) FROM batches) AND batchid_in IS NOT NULL"""


def sales_history_sql(
    deliveries: str,
    records: str,
    valid_condition: str,
    money_type: str = "DECIMAL(30,4)",
) -> str:
    """Build the history query for order ``records`` that satisfy the target's length limits and ``valid_condition``."""
    accepted_sql = f"""SELECT * REPLACE ({shared.cast_sales_numbers(money_type)})
        FROM (SELECT * FROM {records} WHERE {shared.SALES_TEXT_LENGTHS_VALID} AND {valid_condition})"""
    return _history_sql(deliveries, accepted_sql, "orderid", shared.ORDER_FIELDS)


def _json_history_sql(
    prefix: str,
    items: str,
    key_cols: list[str],
    text_cols: list[str],
    decimal_cols: list[str],
) -> str:
    column_exprs = {name: shared.json_integer(name) for name in key_cols}
    column_exprs |= {name: shared.json_field(name, "VARCHAR") for name in text_cols}
    column_exprs |= {
        name: shared.decimal(shared.json_number(name)) for name in decimal_cols
    }
    rules = [f"{name} IS NOT NULL" for name in key_cols]
    rules += [
        f"((item ->> '$.{name}') IS NULL OR length({name}) <= 64)" for name in text_cols
    ]
    rules += [
        f"((item ->> '$.{name}') IS NULL OR {name} IS NOT NULL)"
        for name in decimal_cols
    ]
    projection = ", ".join(
        f"{expr} AS {name.lower()}" for name, expr in column_exprs.items()
    )
    accepted_sql = f"SELECT * FROM (SELECT *, {projection} FROM {items}) WHERE {' AND '.join(rules)}"
    return _history_sql(
        shared.files(prefix, ".json"),
        accepted_sql,
        ", ".join(key_cols),
        ", ".join(column_exprs).lower(),
    )


def _document_items_sql(prefix: str) -> str:
    return (
        f"(SELECT delivery, unnest(items) AS item FROM {shared.json_documents(prefix)})"
    )


_SALES_CSV = f"""(SELECT file_path, delivery, len(fields) = len(names) AS complete,
        {shared.select_by_name(shared.ORDER_FIELDS)}
    FROM {shared.csv_lines_sql("sales/")} WHERE record_no > 1 AND list_contains(names, 'orderid'))"""
_SALES_JSON = f"""(SELECT delivery, {shared.select_by_name(shared.ORDER_FIELDS)} FROM (
    SELECT delivery, [{shared.normalize_name("name")} FOR name IN json_keys(item)] AS names,
        [nullif(field, '') FOR field IN json_extract_string(item, '$.*')] AS fields
    FROM {_document_items_sql("sales/")}))"""
_RECORD_COLUMNS = "id, col1, col2, col3, col4, col5, col6"
_ACCEPTED_RECORDS = f"""
    SELECT * REPLACE ({shared.decimal("col4::VARCHAR")} AS col4, {shared.decimal("col5::VARCHAR")} AS col5)
    FROM test_records
    WHERE id IS NOT NULL AND col1 IS NOT NULL AND coalesce(greatest(length(col2), length(col3)), 0) <= 64
        AND coalesce(greatest(abs(col4), abs(col5)), 0) < 1e26"""


def records_history_sql(condition: str = "true") -> str:
    """Build the history query for valid test records matching ``condition``. Every delivery still counts as a batch."""
    return _history_sql(
        "test_records",
        f"{_ACCEPTED_RECORDS} AND {condition}",
        "id, col1",
        _RECORD_COLUMNS,
    )


_CODED_COLUMNS = "id, col1, col2, col3, col4, col5"
_ACCEPTED_CSV = f"""SELECT * REPLACE ({shared.decimal("fields[5]")} AS col4, {shared.decimal("fields[6]")} AS col5)
    FROM {shared.FAKEDATA_CSV} WHERE reason IS NULL"""

SALES_CSV_LOAD = sales_history_sql(
    shared.files("sales/", ".csv"),
    _SALES_CSV,
    f"complete AND {shared.SALES_NUMBERS_VALID}",
)
SALES_TYPED_LOAD = sales_history_sql(shared.files("sales/", ".csv"), _SALES_CSV, "true")
SALES_WHOLE_NUMBER_LOAD = sales_history_sql(
    shared.files("sales/", ".csv"),
    _SALES_CSV,
    f"complete AND {shared.SALES_NUMBERS_VALID}",
    "DECIMAL(38,0)",
)
SALES_JSON_LOAD = sales_history_sql(
    shared.files("sales/", ".json"), _SALES_JSON, shared.SALES_NUMBERS_VALID
)
SALES_PARQUET_LOAD = sales_history_sql(
    "order_feed", shared.FEED, shared.SALES_NUMBERS_VALID
)

CODED_CSV_LOAD = _history_sql(
    shared.files("fakedata/", ".csv"), _ACCEPTED_CSV, "id, col1", _CODED_COLUMNS
)
CODED_JSON_LOAD = _json_history_sql(
    "fakedata/",
    shared.json_lines("fakedata/"),
    ["id", "col1"],
    ["col2", "col3"],
    ["col4", "col5"],
)
CODED_PARQUET_LOAD = records_history_sql()
LEGACY_JSON_LOAD = _json_history_sql(
    "legacy/",
    _document_items_sql("legacy/"),
    ["Column_1"],
    ["Column_2", "Column_3"],
    ["Column_4"],
)

LOAD_BATCH_REPORT = f"""{_history_states_cte("test_records", _ACCEPTED_RECORDS, "id, col1", _RECORD_COLUMNS)}
SELECT batch AS batch_id, delivery, rows_read, rows_read - accepted AS rows_rejected, rows_inserted,
    accepted - rows_inserted AS rows_skipped, versions_closed, open_after
FROM (
    SELECT *,
        (SELECT count(*) FROM test_records r WHERE r.delivery = b.delivery) AS rows_read,
        (SELECT count(*) FROM staged s WHERE s.batch = b.batch) AS accepted,
        (SELECT count(*) FROM states WHERE done = batch AND batchid_in = batch) AS rows_inserted,
        (SELECT count(*) FROM states WHERE done = batch AND batchid_out = batch - 1) AS versions_closed,
        (SELECT count(*) FROM states WHERE done = batch AND batchid_out = 999999999) AS open_after
    FROM batches b
)"""

_NIGHTLY_FILES = f"""(SELECT file_path, delivery AS own_delivery, modified_at::DATE AS delivery
    FROM {shared.files("sales/", ".csv")})"""
_NIGHTLY_ORDERS = f"""SELECT * REPLACE ({shared.cast_sales_numbers()}) FROM (
    SELECT * EXCLUDE (delivery) FROM {_SALES_CSV}
    WHERE complete AND {shared.SALES_TEXT_LENGTHS_VALID} AND {shared.SALES_NUMBERS_VALID}
) JOIN {_NIGHTLY_FILES} USING (file_path)"""
INCREMENTAL_FILE_LEDGER = f"""{_history_states_cte(_NIGHTLY_FILES, _NIGHTLY_ORDERS, "orderid", shared.ORDER_FIELDS, "file_path")}
SELECT file_path, own_delivery AS delivery, batch AS batch_id, coalesce(lines, 0) AS rows_read,
    rows_read - coalesce(accepted, 0) AS rows_rejected, coalesce(inserted, 0) AS rows_inserted,
    rows_read - rows_rejected - rows_inserted AS rows_skipped, coalesce(still_open, 0) AS rows_open
FROM {_NIGHTLY_FILES} JOIN batches USING (delivery)
LEFT JOIN (SELECT file_path, count(*) - 1 AS lines FROM {shared.lines("sales/", ".csv")} GROUP BY 1) USING (file_path)
LEFT JOIN (SELECT source AS file_path, count(*) AS accepted FROM staged GROUP BY 1) USING (file_path)
LEFT JOIN (
    SELECT source AS file_path, count(*) AS inserted, count(*) FILTER (batchid_out = 999999999) AS still_open
    FROM states WHERE done = (SELECT max(batch) FROM batches) GROUP BY 1
) USING (file_path)"""

# Union of original and repaired files. Each repair gets a synthetic path that matches the landing file filter.
_FILES_WITH_REPAIRS = """(
    SELECT file_path AS original, -1 AS repair_id, file_path, delivery, file_text
    FROM main.landing_files WHERE file_path LIKE 'fakedata/%.csv'
    UNION ALL
    SELECT replaces_path, repair_id, 'fakedata/repair ' || repair_id || '.csv', r.delivery, r.file_text
    FROM repaired_files r JOIN main.landing_files o ON replaces_path = o.file_path AND o.delivery < r.delivery
    WHERE replaces_path LIKE 'fakedata/%.csv')"""
_FIRST_OCCURRENCES = f"""WITH landing_files AS {_FILES_WITH_REPAIRS}
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path, {_CODED_COLUMNS}) AS occurrence
        FROM ({_ACCEPTED_CSV}) JOIN landing_files USING (file_path, delivery)
    )
    QUALIFY row_number() OVER (PARTITION BY original, {_CODED_COLUMNS}, occurrence ORDER BY delivery, repair_id) = 1"""
QUARANTINE_REPLAY = _history_sql(
    _FILES_WITH_REPAIRS, _FIRST_OCCURRENCES, "id, col1", _CODED_COLUMNS
)
