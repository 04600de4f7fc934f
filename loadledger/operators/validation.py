"""Validate records against a target table's types and constraints, which Spark does not enforce on file writes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.functions.columns import (
    any_of,
    first_matching_label,
    named,
    null,
    evaluate_once,
)
from loadledger.functions.numbers import PLAIN_NUMBERS, NumberSyntax
from loadledger.operators.mapping import convert_type
from loadledger.operators.versions import SOURCE_FILE, has_non_null_key
from loadledger.schemas import TableDefinition
from loadledger.skew import find_hot_keys, skew_join

# Rejection reasons in priority order. A row gets the first one that applies to any of its values.
REJECTION_REASONS = ("null_key", "bad_integer", "bad_number", "bad_boolean", "too_long")
_PARSE_ERROR_REASONS = {
    "long": "bad_integer",
    "double": "bad_number",
    "boolean": "bad_boolean",
}
DUPLICATE_KEY = "repeated_key"
LATE = "late_for_delivery"

REJECTION_SCHEMA = (
    StructType()
    .add("reason", "string")
    .add("file_path", "string")
    .add("line_no", "long")
    .add("raw", "string")
)


def validate(
    records: DataFrame,
    definition: TableDefinition,
    number_syntax: NumberSyntax = PLAIN_NUMBERS,
    reasons: Sequence[str] = REJECTION_REASONS,
    tolerated_defects: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast records to the stored types of ``definition`` and flag those that must not be loaded.

    The result has ``delivery``, the defined columns, ``source_file``, the ``keep`` columns, and ``rejection``: null for
    a valid row, otherwise the reason, source location and raw text. Structural defects not in ``tolerated_defects``
    take precedence, followed by ``reasons`` in the given order. Omitting a reason disables its check: without
    ``bad_number``, for example, unparseable numbers become null and their rows are accepted.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in records.columns else F.lit(None)

    checks = _build_checks(definition)
    defect = F.when(
        ~col_or_null("defect").isin(list(tolerated_defects)), col_or_null("defect")
    )
    reason = F.coalesce(
        defect,
        first_matching_label(
            {code: any_of(checks[code].values()) for code in reasons if checks[code]}
        ),
    )
    raw = F.coalesce(col_or_null("raw"), F.to_json(F.struct(definition.names)))
    return _with_stored_values(records, definition, number_syntax).select(
        col_or_null("delivery").cast("int").alias("delivery"),
        *named({field.name: _stored_column(field.name) for field in definition.fields}),
        col_or_null("file_path").cast("string").alias(SOURCE_FILE),
        *keep,
        _build_rejection(
            reason, col_or_null("file_path"), col_or_null("line_no"), raw
        ).alias("rejection"),
    )


def find_invalid_values(
    records: DataFrame,
    definition: TableDefinition,
    number_syntax: NumberSyntax,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per invalid string value, with the ``keep`` columns, ``field_name``, ``raw_value`` and ``reason``.

    A numeric value containing only spaces is treated as missing, not as a parse error.
    """
    violations = [
        F.when(
            is_violated,
            F.struct(
                named(
                    {
                        "field_name": F.lit(name),
                        "raw_value": F.col(name),
                        "reason": F.lit(reason),
                    }
                )
            ),
        )
        for reason, column_checks in _build_checks(definition).items()
        for name, is_violated in column_checks.items()
    ]
    is_blank_number = F.col("reason").isin(list(_PARSE_ERROR_REASONS.values())) & (
        F.trim("raw_value") == ""
    )
    typed_records = _with_stored_values(records, definition, number_syntax)
    return typed_records.select(
        *keep, F.inline(F.array_compact(F.array(violations)))
    ).where(~is_blank_number)


def count_rejections(validated: DataFrame) -> DataFrame:
    """Return the rejected record count and first rejected line number per delivery, file and reason."""
    return (
        validated.withColumn("rejection", evaluate_once(F.col("rejection")))
        .where(F.isnotnull("rejection"))
        .groupBy("delivery", "rejection.file_path", "rejection.reason")
        .agg(
            F.count("*").alias("rejected_records"),
            F.min("rejection.line_no").alias("first_line_no"),
        )
    )


def with_violations(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Add ``violations``, listing each row's NOT NULL and length violations (null if none). Values are unchanged."""
    checks = _build_checks(definition)
    labels = [
        F.when(is_violated, f"{name}_{suffix}")
        for reason, suffix in (("null_key", "null"), ("too_long", "too_long"))
        for name, is_violated in checks[reason].items()
    ]
    return df.withColumn("violations", F.nullif(F.concat_ws(",", *labels), F.lit("")))


def accept_all(df: DataFrame, delivery: int | None = None) -> DataFrame:
    """Mark rows that already have their stored types as a single validated delivery, without running checks."""
    metadata = {
        "delivery": F.lit(delivery).cast("int"),
        SOURCE_FILE: null("string"),
        "rejection": null(REJECTION_SCHEMA),
    }
    return df.withColumns(metadata)


def reject(
    validated: DataFrame, definition: TableDefinition, reason: Column
) -> DataFrame:
    """Reject currently valid rows where ``reason`` is not null, serializing their values to JSON as the raw text."""
    rejection = _build_rejection(
        reason, F.col(SOURCE_FILE), F.lit(None), F.to_json(F.struct(definition.names))
    )
    return validated.withColumn("rejection", F.coalesce("rejection", rejection))


def reject_null_or_duplicate_keys(
    validated: DataFrame, definition: TableDefinition, batch_column: str
) -> DataFrame:
    """Reject rows whose key is null or duplicated among a batch's valid rows, including exact duplicates."""
    keys = [*definition.keys, batch_column]
    is_duplicate = F.col("_copies") > 1
    key_counts = (
        validated.where(F.isnull("rejection"))
        .groupBy(keys)
        .agg(F.count("*").alias("_copies"))
    )
    reason = first_matching_label(
        {"null_key": ~has_non_null_key(definition.keys), DUPLICATE_KEY: is_duplicate}
    )
    joined = skew_join(
        validated,
        key_counts.where(is_duplicate),
        keys,
        hot_keys=find_hot_keys(validated, keys),
    )
    return reject(joined, definition, reason).select(validated.columns)


def _build_checks(definition: TableDefinition) -> dict[str, dict[str, Column]]:
    """Build predicates that are true on a violation, keyed by rejection reason and then by column name."""
    checks = {reason: {} for reason in REJECTION_REASONS}
    for field in definition.fields:
        name = field.name
        if not field.nullable:
            checks["null_key"][name] = F.isnull(name)
        if field.kind in _PARSE_ERROR_REASONS:
            checks[_PARSE_ERROR_REASONS[field.kind]][name] = F.isnotnull(
                name
            ) & F.isnull(_stored_column(name))
        if field.max_length is not None:
            checks["too_long"][name] = F.length(name) > field.max_length
    return checks


def _with_stored_values(
    records: DataFrame, definition: TableDefinition, number_syntax: NumberSyntax
) -> DataFrame:
    schema = records.schema
    return records.withColumns(
        {
            f"_stored_{field.name}": convert_type(
                F.col(field.name),
                schema[field.name].dataType,
                field.stored_type,
                number_syntax,
            )
            for field in definition.fields
        }
    )


def _stored_column(name: str) -> Column:
    return F.col(f"_stored_{name}")


def _build_rejection(
    reason: Column, file_path: Column, line_no: Column, raw: Column
) -> Column:
    return F.when(
        reason.isNotNull(),
        F.struct(reason, file_path, line_no, raw).cast(REJECTION_SCHEMA),
    )
