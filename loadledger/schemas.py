"""Table definitions: a dataset's columns and primary key, and the types and constraints of its target table."""

import base64
import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Maps each letter of a schema code such as "l1s2d2" to its column type.
TYPE_CODES = {"s": "string", "l": "long", "d": "double", "b": "boolean"}
CODE_GROUP_PATTERN = "([sldb])([0-9]{1,3})"

# Warehouse DDL type for each column type. VARCHAR is parameterized with the maximum length.
WAREHOUSE_TYPES = {
    "string": "VARCHAR",
    "long": "NUMBER(38,0)",
    "double": "NUMBER(30,4)",
    "boolean": "BOOLEAN",
}
INTEGER_DECIMAL_TYPE = DecimalType(38, 0)
AMOUNT_DECIMAL_TYPE = DecimalType(30, 4)

_SOURCE_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
_TYPE_PROMOTIONS = {
    "byte": "long",
    "short": "long",
    "integer": "long",
    "float": "double",
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``kind`` is its type: string, long, double or boolean.

    ``max_length`` limits string length, in characters. A double is stored as a decimal with scale 4, or 0 if ``whole``.
    """

    name: str
    kind: str
    nullable: bool = True
    max_length: int | None = None
    whole: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _SOURCE_TYPES:
            raise ValueError(f"column {self.name} has the unsupported type {self.kind}")
        if not re.fullmatch(r"[^_.`*][^.`*]*", self.name):
            raise ValueError(
                f"column name {self.name!r} is empty, starts with _ or holds one of . ` *"
            )

    @property
    def source_type(self) -> DataType:
        """The column's Spark type in source files."""
        return _SOURCE_TYPES[self.kind]

    @property
    def stored_type(self) -> DataType:
        """The column's Spark type in a history table."""
        if self.kind == "double":
            return INTEGER_DECIMAL_TYPE if self.whole else AMOUNT_DECIMAL_TYPE
        return self.source_type

    @property
    def declaration(self) -> str:
        """The column definition in warehouse DDL."""
        length = "" if self.max_length is None else f"({self.max_length})"
        constraint = "" if self.nullable else " NOT NULL"
        return f"{self.name} {WAREHOUSE_TYPES['long' if self.whole else self.kind]}{length}{constraint}"


@dataclass(frozen=True)
class TableDefinition:
    """A dataset's column definitions and primary key column names."""

    fields: tuple[Field, ...]
    keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError("a table needs at least one column")
        if len({name.lower() for name in self.names}) < len(self.fields):
            raise ValueError(f"column names repeat: {self.names}")
        if unknown_keys := [key for key in self.keys if key not in self.names]:
            raise ValueError(f"key columns {unknown_keys} are not among {self.names}")

    @classmethod
    def from_code(
        cls, code: str, key_count: int, max_length: int, legacy: bool = False
    ) -> Self:
        """Build a definition from a schema code, in which each type letter is followed by a column count.

        The columns are ``id, col1, col2, ...`` and the primary key is ``id`` plus the next ``key_count`` columns. The
        ``legacy`` format has no ``id`` and names the columns ``Column_1, Column_2, ...``.
        """
        if not is_schema_code(code):
            raise ValueError(
                f"{code!r} is not a schema code; expected letters s, l, d or b, each with a count"
            )
        type_names = [
            TYPE_CODES[letter]
            for letter, count in re.findall(CODE_GROUP_PATTERN, code)
            for _ in range(int(count))
        ]
        if legacy:
            return cls.from_kinds(type_names, key_count, max_length)
        column_types = {"id": "long"} | {
            f"col{position}": type_name
            for position, type_name in enumerate(type_names, 1)
        }
        return cls._with_leading_keys(column_types, key_count + 1, max_length)

    @classmethod
    def from_kinds(
        cls, type_names: Sequence[str], key_count: int, max_length: int
    ) -> Self:
        """Define columns ``Column_1, Column_2, ...`` of the given types, keyed by the first ``key_count`` columns."""
        column_types = {
            f"Column_{position}": type_name
            for position, type_name in enumerate(type_names, 1)
        }
        return cls._with_leading_keys(column_types, key_count, max_length)

    @classmethod
    def from_schema(
        cls,
        schema: StructType,
        max_length: int | None = None,
        keys: Sequence[str] | None = None,
    ) -> Self:
        """Convert a Spark schema, preserving names and nullability. ``keys`` defaults to the non-nullable columns."""
        fields = []
        for column in schema:
            type_name = _TYPE_PROMOTIONS.get(
                column.dataType.typeName(), column.dataType.typeName()
            )
            fields.append(
                Field(
                    column.name,
                    type_name,
                    column.nullable,
                    max_length if type_name == "string" else None,
                )
            )
        if keys is None:
            keys = [field.name for field in fields if not field.nullable]
        return cls(tuple(fields), tuple(keys))

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize a definition produced by ``to_json``."""
        document = json.loads(json_str)
        return cls(
            tuple(Field(**field) for field in document["fields"]),
            tuple(document["keys"]),
        )

    @classmethod
    def _with_leading_keys(
        cls, column_types: dict[str, str], key_count: int, max_length: int
    ) -> Self:
        fields = [
            StructField(name, _SOURCE_TYPES[type_name], nullable=position >= key_count)
            for position, (name, type_name) in enumerate(column_types.items())
        ]
        return cls.from_schema(StructType(fields), max_length)

    def to_json(self) -> str:
        """Serialize the definition to JSON for storage as table metadata."""
        return json.dumps(asdict(self))

    def in_whole_numbers(self) -> Self:
        """Return a copy of the definition that stores double columns as decimals with scale 0."""
        return replace(
            self,
            fields=tuple(
                replace(field, whole=field.kind == "double") for field in self.fields
            ),
        )

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def source_schema(self) -> StructType:
        """The schema used to read and write this dataset's files."""
        return StructType(
            [
                StructField(field.name, field.source_type, field.nullable)
                for field in self.fields
            ]
        )

    @property
    def stored_schema(self) -> StructType:
        """The schema of these columns in a history table."""
        return StructType(
            [StructField(field.name, field.stored_type) for field in self.fields]
        )

    @property
    def target_ddl(self) -> str:
        """The target table's column list in warehouse DDL."""
        return ", ".join(field.declaration for field in self.fields)


def is_schema_code(text: str) -> bool:
    """Return whether ``text`` is a well-formed schema code."""
    return re.fullmatch(f"(?:{CODE_GROUP_PATTERN})+", text) is not None


def schema_from_json(schema_json: str | bytes) -> StructType:
    """Parse a Spark schema from JSON."""
    try:
        return StructType.fromJson(json.loads(schema_json))
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise ValueError(f"unreadable schema document: {error!r}") from error


def schema_from_base64(encoded: str) -> StructType:
    """Parse a JSON schema that was base64-encoded so it could be passed as a single job argument."""
    try:
        schema_json = base64.b64decode(encoded, validate=True)
    except ValueError as error:
        raise ValueError(f"unreadable schema argument: {error}") from error
    return schema_from_json(schema_json)
