from datetime import date, datetime

from loadledger.functions.times import dashed_time, parse_order_date, period_start
from tests.support import evaluate, settings


def test_parses_only_valid_month_day_year_dates(spark):
    valid = {
        "2/29/2024": date(2024, 2, 29),
        "01/02/0987": date(987, 1, 2),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "2/29/2023",
        "13/1/2024",
        "1/1/0000",
        "2024-02-03",
        " 1/2/2024",
        "1/2/24",
        "1/2/2024\n",
    ]
    assert evaluate(spark, parse_order_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 7,
    ]


def test_periods_are_epoch_aligned_before_and_after_1970(spark):
    timestamps = [
        datetime(1970, 1, 2, 0, 1),
        datetime(1970, 1, 2, 0, 0, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    starts = evaluate(
        spark,
        lambda timestamp: period_start(timestamp, 86460),
        timestamps,
        "TIMESTAMP_NTZ",
    )
    assert starts == [
        datetime(1970, 1, 2, 0, 1),
        datetime(1970, 1, 1),
        datetime(1969, 12, 30, 23, 59),
    ]


def test_formats_timestamp_in_session_dst_gap_without_shifting(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted = evaluate(
            spark, dashed_time, [datetime(2024, 3, 10, 2, 30, 0, 999)], "TIMESTAMP_NTZ"
        )
    assert formatted == ["2024-03-10-02-30-00"]
