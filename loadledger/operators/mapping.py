"""Rename, select and cast columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from loadledger.functions.columns import any_of, column, null
from loadledger.functions.names import fold_name
from loadledger.functions.numbers import (
    PLAIN_NUMBERS,
    NumberSyntax,
    parse_boolean,
    round_double,
)
from loadledger.schemas import INTEGER_DECIMAL_TYPE, TableDefinition


class ColumnMapping(NamedTuple):
    """A mapping that renames column ``source`` to ``target`` and converts it to ``data_type``."""

    source: str
    target: str
    data_type: DataType = StringType()


def mapping_from_schema(schema: StructType) -> list[ColumnMapping]:
    """Build mappings that convert columns to the schema's types without renaming them."""
    return [ColumnMapping(field.name, field.name, field.dataType) for field in schema]


def apply_mapping(
    df: DataFrame,
    mappings: Sequence[ColumnMapping],
    *,
    case_sensitive: bool = True,
    missing: str = "null",
    numbers: NumberSyntax = PLAIN_NUMBERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the mapped columns. Unconvertible values become null.

    A source column missing from ``df`` is filled with nulls, or raises ``ValueError`` if ``missing`` is ``"error"``.
    """
    if missing not in ("null", "error"):
        raise ValueError(f"missing is {missing!r}; expected 'null' or 'error'")
    normalise_case = str if case_sensitive else str.lower
    columns = [column(name) for name in keep]
    for source, target, data_type in mappings:
        matches = [
            field
            for field in df.schema
            if normalise_case(field.name) == normalise_case(source)
        ]
        if len(matches) > 1:
            raise ValueError(
                f"column {source} is ambiguous: {[field.name for field in matches]}"
            )
        if not matches and missing == "error":
            raise ValueError(f"column {source} is missing")
        value = (
            convert_type(
                column(matches[0].name), matches[0].dataType, data_type, numbers
            )
            if matches
            else null(data_type)
        )
        columns.append(value.alias(target))
    return df.select(columns)


def convert_type(
    value: Column,
    from_type: DataType,
    to_type: DataType,
    numbers: NumberSyntax = PLAIN_NUMBERS,
) -> Column:
    """Convert ``value`` to ``to_type``, returning null if it cannot be parsed or is out of range."""
    match from_type, to_type:
        case StringType(), LongType():
            return numbers.long(value)
        case StringType(), DoubleType():
            return numbers.double(value)
        case StringType(), DecimalType():
            return numbers.decimal(value, to_type)
        case StringType(), BooleanType():
            return parse_boolean(value)
        case DoubleType(), DecimalType():
            return round_double(value, to_type)
        case _:
            return value if from_type == to_type else value.try_cast(to_type)


def normalise_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names and remove spaces and underscores."""
    names = [fold_name(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns {df.columns} do not stay distinct when normalised")
    return df.toDF(*names)


def coalesce_name_variants(df: DataFrame, name: str) -> Column:
    """Coalesce the columns matching ``name``, ignoring case, spaces and underscores. Return null if none match."""
    variants = [
        column(col_name)
        for col_name in df.columns
        if fold_name(col_name) == fold_name(name)
    ]
    return F.coalesce(*variants) if variants else null("string")


def coerce_to_target(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Cast the definition's numeric columns to the warehouse decimal types, flagging failures in ``number_lost``."""
    target_types = {
        field.name: INTEGER_DECIMAL_TYPE if field.kind == "long" else field.stored_type
        for field in definition.fields
        if field.kind in ("long", "double")
    }
    coerced = {
        name: convert_type(F.col(name), df.schema[name].dataType, dtype)
        for name, dtype in target_types.items()
    }
    non_null_flags = {f"_had_{name}": F.isnotnull(name) for name in target_types}
    cast_failed = any_of(
        F.col(flag) & F.isnull(name)
        for flag, name in zip(non_null_flags, target_types, strict=True)
    )
    return (
        df.withColumns(non_null_flags)
        .withColumns(coerced)
        .withColumn("number_lost", cast_failed)
        .drop(*non_null_flags)
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema."""
    return df.limit(0)
