"""Date and time window helpers. All timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import full_match

# Order dates use month/day/year. Year 0000 is not a valid calendar year.
_ORDER_DATE = "([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(time: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds for timestamp arithmetic."""
    return F.lit(timedelta(seconds=count))


def period_start(time: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``window_seconds`` that contains ``time``.

    Spark allows one such expression per ``select`` and drops rows where ``time`` is null.
    """
    return F.window(time, f"{window_seconds} seconds")["start"]


def parse_order_date(text: Column) -> Column:
    """Parse a valid month/day/year date as a DATE, returning null for anything else."""
    return F.when(
        full_match(text, _ORDER_DATE),
        F.regexp_replace(text, _ORDER_DATE, "$3-$1-$2").try_cast("date"),
    )


def dashed_time(time: Column) -> Column:
    """Format as yyyy-MM-dd-HH-mm-ss. ``date_format`` would shift timestamps in the session time zone's DST gap."""
    return F.translate(time.cast("string").substr(1, 19), " :", "--")
