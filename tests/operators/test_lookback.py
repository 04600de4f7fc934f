import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadledger.operators.lookback import Lookback, Measure
from loadledger.operators.metrics import (
    BYTES_READ,
    HEAP_USAGE,
    NAMESPACE,
    NO_DATA,
    with_collected_values,
)
from loadledger.sources.tables import SCHEMAS
from tests.support import make_df, collect_rows

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize("period", [10, 60])
def test_totals_match_brute_force_window_aggregates(spark, period):
    rng = random.Random(period)

    def random_series_and_ts() -> tuple[str, datetime]:
        offset = timedelta(
            seconds=rng.randrange(-300, 300, 5), microseconds=rng.randrange(2)
        )
        return rng.choice("ab"), EPOCH + offset

    points = [
        (*random_series_and_ts(), float(rng.randrange(100))) for _ in range(150)
    ] + [("a", EPOCH, 1e300)]
    windows = [random_series_and_ts() for _ in range(200)]
    measures = {
        "total": Measure(F.col("value")),
        "least": Measure(F.col("value"), F.min),
    }
    totals_df = Lookback(60, period, measures, ["series"]).totals(
        make_df(spark, "series STRING, window_end TIMESTAMP_NTZ", windows),
        make_df(spark, "series STRING, ts TIMESTAMP_NTZ, value DOUBLE", points),
    )
    expected = {}
    for series, end in windows:
        start = end - timedelta(seconds=60)
        if window_values := [
            value for name, ts, value in points if name == series and start <= ts < end
        ]:
            expected[series, end, sum(window_values), min(window_values)] = 1
    assert collect_rows(totals_df.dropna()) == expected


def test_window_must_be_multiple_of_period():
    with pytest.raises(ValueError, match="do not divide"):
        Lookback(60, 7, {})


@pytest.mark.parametrize(("latest", "peak"), [(False, 3.0), (True, 5.0)])
def test_collected_values_use_first_or_latest_period_in_lookback(spark, latest, peak):
    def make_point(hour: int, minute: int, value: float) -> tuple:
        ts = datetime(2024, 3, 1, hour, minute)
        return (
            "run",
            "job",
            NAMESPACE,
            HEAP_USAGE.name,
            HEAP_USAGE.type,
            None,
            ts,
            ts,
            value,
        )

    points = [
        make_point(9, 1, 9.0),
        make_point(9, 2, 2.0),
        make_point(9, 4, 3.0),
        make_point(10, 0, 8.0),
    ]
    points += [make_point(12, 1, 5.0), make_point(12, 2, 9.0)]
    job = ("run", "job", datetime(2024, 3, 1, 12, 2))
    result_df = with_collected_values(
        make_df(
            spark,
            "job_run_id STRING, job_name STRING, collected_at TIMESTAMP_NTZ",
            [job],
        ),
        make_df(spark, SCHEMAS["metric_points"], points),
        [HEAP_USAGE._replace(statistic="Maximum"), BYTES_READ],
        latest,
    )
    assert collect_rows(result_df) == {(*job, peak, NO_DATA): 1}
