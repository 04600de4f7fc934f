"""Parse landing files into records with string fields.

Each record also has the ``RECORD_COLUMNS``: its lineage, its ``raw`` text, and a ``defect`` that is null unless the
record is malformed. No records are dropped here; the caller decides how to handle defects.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadledger.functions import json_text
from loadledger.functions.columns import (
    all_of,
    any_of,
    column,
    first_matching_label,
    holds,
    named,
    evaluate_once,
    elements_at,
)
from loadledger.functions.csv_text import field_value, split_fields, split_raw_fields
from loadledger.functions.names import find_name_positions, fold_name
from loadledger.schemas import TableDefinition
from loadledger.sources.landing import Landing, LandingFolder

_LINEAGE_COLUMNS = ("file_path", "delivery", "line_no", "raw")
RECORD_COLUMNS = (*_LINEAGE_COLUMNS, "defect")

FIELD_COUNT = "field_count"
MISSING_COLUMN_PREFIX = "header_lacks_"
MALFORMED_JSON = "malformed_json"
NOT_TEXT = "not_text"

# Default value that distinguishes a missing Parquet column from a null one. Valid for numeric and string types.
_MISSING_SENTINEL = "-2147483648"


def read_csv_by_position(landing: Landing, names: Sequence[str]) -> DataFrame:
    """Read CSV files, skipping each header row and assigning ``names`` to the fields by position."""
    lines_df = _split_csv_fields(landing.lines().where(~F.col("is_header")))
    values = {
        name: field_value(field) for name, field in _fields_by_position(names).items()
    }
    return _records(lines_df, {FIELD_COUNT: F.size("fields") != len(names)}, values)


def read_csv_by_header(
    landing: Landing,
    mapping: Mapping[str, str],
    required: Sequence[str] = (),
    case_sensitive: bool = False,
) -> DataFrame:
    """Read each CSV file using its own header. ``mapping`` maps header names to column names.

    Unless ``case_sensitive``, matching ignores case, spaces and underscores. The first match is used and unmatched
    columns are null. If a ``required`` header name is missing, every line of the file is flagged with a defect,
    including the first, since it may be data rather than a header.
    """
    header_names = list(mapping)

    def parse_header(line: Column) -> Column:
        names = split_fields(line)
        return F.struct(
            F.size(names).alias("width"),
            find_name_positions(names, header_names, case_sensitive).alias("positions"),
        )

    positions = F.col("header.positions")
    missing_checks = {
        MISSING_COLUMN_PREFIX + name: positions[header_names.index(name)] < 0
        for name in required
    }
    df = _split_csv_fields(
        landing.lines(parse_header).where(
            ~F.col("is_header") | any_of(missing_checks.values())
        )
    )
    raw_fields = {
        f"_field_{index}": F.get("fields", positions[index])
        for index in range(len(header_names))
    }
    values = {
        name: field_value(F.col(field))
        for name, field in zip(mapping.values(), raw_fields, strict=True)
    }
    defects = missing_checks | {FIELD_COUNT: F.size("fields") != F.col("header.width")}
    return _records(df.withColumns(raw_fields), defects, values)


def read_json_lines(
    landing: Landing, definition: TableDefinition, strings_only: bool = False
) -> DataFrame:
    """Read one JSON record per non-empty line, matching fields by exact name.

    Numeric columns only get parseable text from JSON numbers. A non-string value in a string column is a defect;
    it is kept as JSON text, or set to null with ``strings_only``.
    """
    return _records_by_exact_name(
        _parse_lines(landing.lines(), definition), definition, strings_only
    )


def read_json_line_values(
    landing: Landing, definition: TableDefinition, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Read only the field values of ``read_json_lines`` in a single scan, skipping whitespace-only lines."""
    lines_df = landing.bare_lines(keep_columns).where(
        json_text.has_content(F.col("line"))
    )
    return _parse_lines(lines_df, definition).select(
        *keep_columns, *named(_fields_by_exact_name(definition))
    )


def read_json_documents(landing: Landing, definition: TableDefinition) -> DataFrame:
    """Read one record per JSON object, numbered per file in ``line_no``, matching fields as in ``read_json_lines``.

    A file that is neither an object nor an array of objects yields a single record with its full text in ``raw``.
    """
    objects_df = _explode_objects(_parse_documents(landing, definition.names))
    return _records_by_exact_name(
        landing.balance(objects_df.select(*_LINEAGE_COLUMNS, "object")), definition
    )


def read_json_documents_by_normalized_name(
    landing: Landing, names: Sequence[str]
) -> DataFrame:
    """Like ``read_json_documents``, but normalize keys as for CSV headers and read all values as strings.

    Empty strings become null. Objects in a file nearly always share the same keys, so key positions are resolved
    once from the first object and reused.
    """
    documents_df = (
        _parse_documents(landing)
        .withColumn("usual_keys", F.map_keys(F.get("objects", 0)))
        .withColumn("usual_positions", find_name_positions(F.col("usual_keys"), names))
    )
    keys = F.map_keys("object")
    positions = F.when(keys == F.col("usual_keys"), F.col("usual_positions")).otherwise(
        find_name_positions(keys, names)
    )
    values = F.transform(
        elements_at(F.map_values("object"), positions), json_text.as_text
    )
    fields = F.transform(values, lambda value: F.when(value != "", value)).alias(
        "fields"
    )
    objects_df = _explode_objects(documents_df).select(
        *_LINEAGE_COLUMNS, F.isnull("object").alias("malformed"), fields
    )
    return _records(
        landing.balance(objects_df),
        {MALFORMED_JSON: F.col("malformed")},
        _fields_by_position(names),
    )


def read_parquet_by_name(landing: LandingFolder, required: Sequence[str]) -> DataFrame:
    """Read Parquet files with their original column names, so one field may appear under several spellings.

    If a file has no column matching a ``required`` name after normalization, all its rows are flagged with a defect.
    """
    merged = landing.parquet_schema()
    defaults = {
        field.name: f"CAST('{_MISSING_SENTINEL}' AS {field.dataType.simpleString()})"
        for field in merged
        if fold_name(field.name) in map(fold_name, required)
    }
    metadata = {name: {"EXISTS_DEFAULT": default} for name, default in defaults.items()}
    schema = StructType(
        [
            StructField(field.name, field.dataType, True, metadata.get(field.name))
            for field in merged
        ]
    )
    missing = {
        name: holds(column(name) == F.expr(default))
        for name, default in defaults.items()
    }
    defects = {
        MISSING_COLUMN_PREFIX
        + field: all_of(
            missing[name] for name in missing if fold_name(name) == fold_name(field)
        )
        for field in required
    }
    values = {
        name: F.when(~is_missing, column(name)) for name, is_missing in missing.items()
    }
    return (
        landing.parquet_rows(schema)
        .withColumn("defect", first_matching_label(defects))
        .withColumns(values)
    )


def _split_csv_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumns(
        {"raw": F.col("line"), "fields": split_raw_fields(F.col("line"))}
    )


def _parse_lines(lines_df: DataFrame, definition: TableDefinition) -> DataFrame:
    line = F.col("line")
    return lines_df.select(
        "*",
        line.alias("raw"),
        evaluate_once(json_text.parse_record(line, definition.names)).alias("object"),
    )


def _parse_documents(landing: Landing, names: Sequence[str] = ()) -> DataFrame:
    text = F.col("file_text")
    parsed_df = landing.files().withColumn(
        "objects", json_text.parse_objects(text, names, allow_array=True)
    )
    return parsed_df.select(
        "file_path",
        "delivery",
        "objects",
        F.when(F.isnull("objects"), text).alias("raw"),
    )


def _explode_objects(documents_df: DataFrame) -> DataFrame:
    return (
        documents_df.select(
            "*", F.posexplode_outer("objects").alias("position", "object")
        )
        .where(F.isnotnull("position") | F.isnotnull("raw"))
        .withColumn("line_no", F.col("position").cast("bigint") + 1)
    )


def _fields_by_position(names: Sequence[str]) -> dict[str, Column]:
    fields = F.col("fields")
    return {name: F.get(fields, position) for position, name in enumerate(names)}


def _fields_by_exact_name(
    definition: TableDefinition, strings_only: bool = False
) -> dict[str, Column]:
    as_text = json_text.as_string if strings_only else json_text.as_text
    return {
        field.name: (as_text if field.kind == "string" else json_text.as_token)(
            F.col("object")[field.name]
        )
        for field in definition.fields
    }


def _records_by_exact_name(
    objects_df: DataFrame, definition: TableDefinition, strings_only: bool = False
) -> DataFrame:
    string_columns = [
        field.name for field in definition.fields if field.kind == "string"
    ]
    has_type_mismatch = any_of(
        ~json_text.is_string(F.col("object")[name]) for name in string_columns
    )
    defects = {MALFORMED_JSON: F.isnull("object"), NOT_TEXT: has_type_mismatch}
    return _records(
        objects_df, defects, _fields_by_exact_name(definition, strings_only)
    )


def _records(
    df: DataFrame, defects: Mapping[str, Column], fields: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        *_LINEAGE_COLUMNS, first_matching_label(defects).alias("defect"), *named(fields)
    )
