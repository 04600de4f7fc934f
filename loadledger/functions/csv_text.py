"""Split text into lines and CSV fields without knowing the column count in advance, which ``from_csv`` requires."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_FIELD_AND_COMMA = '("(?:[^"]++|"")*+"|[^,]*+),'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _FIRST_LINE, 1), F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into field values. Empty fields, quoted or not, are null. Stray or unclosed quotes are literal."""
    return F.transform(split_raw_fields(line), field_value)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Unlike ``split_fields``, this and ``field_value`` support codegen."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from ``split_raw_fields``, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.like('"%"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, F.when(field != '""', unquoted)).when(field != "", field)
