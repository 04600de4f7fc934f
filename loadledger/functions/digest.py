"""Row digest used for change detection during merges."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadledger.functions.columns import column

DIGEST_COLUMN = "message_digest"
DIGEST_LENGTH = 32


def row_digest(fields: Iterable[StructField]) -> Column:
    """Hash an unambiguous encoding of the row with SHA-256 and return the first 128 bits as hex.

    Two rows have the same encoding only if all their values are equal. Strings are length-prefixed to preserve field
    boundaries. Every value is followed by an empty terminator, and a null is encoded as the terminator alone.
    NaN equals NaN and -0.0 equals 0.0.

    Digests do not compress, and a full-length one would take more space than all other columns of a typical row. At
    half length, the probability of any collision among a trillion rows is still below one in 10**14.
    """
    empty_string = F.lit("")
    parts = [part for field in fields for part in (*_encode_field(field), empty_string)]
    # Make the digest non-nullable; otherwise Spark recomputes it for the null check before a join.
    return F.coalesce(
        F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, DIGEST_LENGTH),
        empty_string,
    )


def _encode_field(field: StructField) -> list[Column]:
    value = column(field.name)
    match field.dataType.typeName():
        case "array" | "map" | "struct" | "binary" | "variant":
            raise ValueError(
                f"cannot digest column {field.name} of type {field.dataType.simpleString()}"
            )
        case "string":
            return [F.octet_length(value), value]
        case "double" | "float":
            return [value + 0.0]
        case _:
            return [value]
