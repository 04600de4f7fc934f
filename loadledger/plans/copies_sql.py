"""DuckDB reference queries for scans and copies. They read the input directly, so they also verify file round trips."""

from loadledger.plans import shared_sql as shared

CODED_CSV_COPY = f"SELECT id, col1, col2, col3, col4, col5 FROM {shared.FAKEDATA_CSV}"

CODED_JSON_COPY = f"""
SELECT {shared.json_integer("id")} AS id, {shared.json_integer("col1")} AS col1,
    item ->> '$.col2' AS col2, item ->> '$.col3' AS col3,
    CAST({shared.json_number("col4")} AS DOUBLE) AS col4, CAST({shared.json_number("col5")} AS DOUBLE) AS col5
FROM {shared.json_lines("fakedata/")}"""

CODED_PARQUET_COPY = "SELECT * EXCLUDE (delivery) FROM test_records"

PLAIN_CSV_COPY = f"""
SELECT {shared.integer("fields[1]")} AS id, {shared.integer("fields[2]")} AS col1,
    {shared.integer("fields[3]")} AS col2, fields[4] AS col3, fields[5] AS col4
FROM {shared.csv_lines_sql("plain/")} WHERE record_no > 1"""

SALES_CSV_SCAN = f"""
SELECT file_path, line_no, {shared.select_by_name(shared.ORDER_FIELDS + ", message_digest")}
FROM {shared.csv_lines_sql("sales/")} WHERE record_no > 1"""


def _cast_columns_sql(names: list[str], pattern: str, sql_type: str) -> str:
    return ", ".join(
        f"CASE WHEN regexp_full_match({name}, ' *{pattern} *') THEN TRY_CAST({name} AS {sql_type}) END AS {name}"
        for name in names
    )


SALES_JSON_EXPORT = f"""
SELECT * EXCLUDE (delivery) REPLACE (
    {_cast_columns_sql(["order_id", "units_sold"], shared.SALES_INTEGER, "BIGINT")},
    {_cast_columns_sql(["unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"], shared.SALES_MONEY, "DOUBLE")}
) FROM order_feed"""
