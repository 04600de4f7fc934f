"""Split a dataset into valid and invalid rows according to its target table definition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.validation import with_violations, validate
from loadledger.schemas import TableDefinition
from loadledger.warehouse.store import Store

BAD_RECORD_MODES = ("quarantine", "null", "drop", "fail")


class BadRecordError(ValueError):
    """Raised when a malformed record is found in ``fail`` mode."""


def validate_and_write_records(
    records_df: DataFrame,
    definition: TableDefinition,
    store: Store,
    on_bad: str = "quarantine",
) -> None:
    """Cast and validate records, appending valid ones to the store's ``good`` table in one pass and one commit.

    ``on_bad`` controls how invalid records are handled: ``quarantine`` appends their location, reason and raw text to
    the quarantine table, ``null`` keeps them with nulls for unparseable values, ``drop`` discards them, and ``fail``
    raises ``BadRecordError`` without committing anything.
    """
    if on_bad not in BAD_RECORD_MODES:
        raise ValueError(f"on_bad is {on_bad!r}; expected one of {BAD_RECORD_MODES}")
    output_columns = ("delivery", *definition.names)
    with store.transaction() as txn:
        valid, invalid = txn.write_split(
            validate(records_df, definition), F.isnull("rejection")
        )
        if on_bad == "fail" and invalid.folders:
            raise BadRecordError(
                f"malformed records, such as {store.scan(invalid).first().rejection.asDict()}"
            )
        txn.append("good", valid.select(*output_columns))
        if on_bad == "quarantine":
            txn.append("quarantine", invalid.select("delivery", "rejection"))
        elif on_bad == "null":
            txn.append("good", invalid.select(*output_columns))
        else:
            txn.discard(invalid)


def enforce_constraints(
    df: DataFrame, definition: TableDefinition, store: Store
) -> None:
    """Append valid rows unchanged to the store's ``good`` table, and invalid rows with their ``violations`` to ``bad``."""
    with store.transaction() as txn:
        valid, invalid = txn.write_split(
            with_violations(df, definition), F.isnull("violations")
        )
        txn.append("good", valid.select(*df.columns))
        txn.append("bad", invalid)
