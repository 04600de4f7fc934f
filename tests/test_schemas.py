import base64

import pytest
from pyspark.sql.types import StructType

from loadledger.orders import ORDERS
from loadledger.schemas import Field, TableDefinition, schema_from_base64
from loadledger.workload import LoadTest


def test_from_code_adds_id_and_uses_leading_columns_as_keys():
    definition = TableDefinition.from_code("l2s1d1b1", key_count=1, max_length=8)
    assert definition.keys == ("id", "col1")
    assert definition.target_ddl == (
        "id NUMBER(38,0) NOT NULL, col1 NUMBER(38,0) NOT NULL, col2 NUMBER(38,0), col3 VARCHAR(8), "
        "col4 NUMBER(30,4), col5 BOOLEAN"
    )


def test_from_code_omits_id_in_legacy_mode():
    definition = TableDefinition.from_code(
        "l1s1d1", key_count=1, max_length=8, legacy=True
    )
    assert (
        definition.source_schema.simpleString()
        == "struct<Column_1:bigint,Column_2:string,Column_3:double>"
    )
    assert definition.keys == ("Column_1",)


def test_from_code_accepts_zero_and_multi_digit_counts_and_caps_key_count():
    definition = TableDefinition.from_code("s0l012", key_count=99, max_length=8)
    assert len(definition.fields) == len(definition.keys) == 13


@pytest.mark.parametrize(
    "code", ["", "l", "1", "L1", "x1", "l1s", "l1 ", "l1\n", "l1000"]
)
def test_from_code_rejects_invalid_codes(code):
    with pytest.raises(ValueError, match="not a schema code"):
        TableDefinition.from_code(code, key_count=1, max_length=8)


def test_base64_schema_preserves_names_types_and_nullability():
    schema = StructType().add("Order ID", "long", nullable=False).add("note", "string")
    definition = TableDefinition.from_schema(
        schema_from_base64(base64.b64encode(schema.json().encode()).decode())
    )
    assert (definition.source_schema, definition.keys) == (schema, ("Order ID",))


@pytest.mark.parametrize(
    "encoded",
    [
        "?",
        *(
            base64.b64encode(payload).decode()
            for payload in (b"{", b"[]", b"{}", b"\xff")
        ),
    ],
)
def test_schema_from_base64_rejects_malformed_input(encoded):
    with pytest.raises(ValueError, match="unreadable schema"):
        schema_from_base64(encoded)


def test_rejects_invalid_field_and_table_definitions():
    with pytest.raises(ValueError, match="unsupported type"):
        Field("day", "date")
    with pytest.raises(ValueError, match="column name"):
        Field("a.b", "long")
    with pytest.raises(ValueError, match="repeat"):
        TableDefinition((Field("a", "long"), Field("A", "long")))
    with pytest.raises(ValueError, match="not among"):
        TableDefinition((Field("a", "long"),), keys=("b",))


def test_table_definition_round_trips_through_json():
    integer_definition = ORDERS.in_whole_numbers()
    assert (
        TableDefinition.from_json(integer_definition.to_json())
        == integer_definition
        != ORDERS
    )
    assert integer_definition.target_ddl.endswith("totalprofit NUMBER(38,0)")


def test_load_test_derives_destination_from_name_and_format():
    assert LoadTest("five", "in", "csv", "l1").destination == "five_CSV_PYTHON"
    assert (
        LoadTest("five", "in", "json", "l1", target="files").destination
        == "five_json_Python/"
    )


def test_load_test_rejects_invalid_config():
    with pytest.raises(ValueError, match="unknown file format"):
        LoadTest("five", "in", "xml", "l1")
    with pytest.raises(ValueError, match="cannot load from 'warehouse'"):
        LoadTest("five", "in", "csv", "l1", source="warehouse")
    with pytest.raises(ValueError, match="cannot name a table"):
        LoadTest("../five", "in", "csv", "l1")
    with pytest.raises(ValueError, match="leads out of"):
        LoadTest.from_properties({"TestOutdir": "../"}, "root")
