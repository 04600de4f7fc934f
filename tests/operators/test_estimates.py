"""Compare sketch estimates with exact results, including on tables large enough for the sketches to be approximate."""

from bisect import bisect_left, bisect_right

import pytest

from loadledger.orders import FEED, ORDERS
from loadledger.plans.merges import merge_size_estimate
from loadledger.plans.metrics import metric_percentiles_approx
from loadledger.plans.quality import feed_profile_approx
from tests.support import multiset, run_sql


@pytest.fixture(scope="module", params=["large", "hostile"])
def data_dir(request, data_root, hostile_dir) -> str:
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.1")


def test_feed_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    list_aggs = ", ".join(f"list({name}) AS {name}" for name in FEED.names)
    deliveries = run_sql(
        data_dir, f"SELECT delivery, {list_aggs} FROM order_feed GROUP BY ALL"
    ).to_pylist()
    column_values = {
        (row["delivery"], name): row[name] for row in deliveries for name in FEED.names
    }
    profiles = feed_profile_approx(spark, data_dir).collect()
    assert sorted(profile[:2] for profile in profiles) == sorted(column_values)
    for profile in profiles:
        values = column_values[profile.delivery, profile.column_name]
        distinct = set(values) - {None}
        assert profile[2:5] == (len(values), values.count(None), values.count(""))
        assert profile.max_length == max(map(len, distinct), default=None)
        assert profile.approx_distinct == pytest.approx(len(distinct), rel=0.03)


def test_merge_estimate_error_is_within_one_percent_of_row_count(spark, data_dir):
    orders_sql = f"SELECT {', '.join(ORDERS.names)} FROM {{}} WHERE orderid IS NOT NULL"
    staged = multiset(run_sql(data_dir, orders_sql.format("order_stage")))
    current = multiset(
        run_sql(
            data_dir,
            orders_sql.format("order_history") + " AND batchid_out = 999999999",
        )
    )
    staged_ids, current_ids = (
        {row[ORDERS.names.index("orderid")] for row in rows}
        for rows in (staged, current)
    )
    exact = (
        len(staged_ids),
        len(staged_ids - current_ids),
        len(staged.keys() - current.keys()),
    )
    [estimate] = merge_size_estimate(spark, data_dir).collect()
    assert estimate[:2] == (staged.total(), current.total())
    assert estimate[2:] == pytest.approx(
        exact, abs=0.01 * (staged.total() + current.total())
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings_sql = """SELECT job_name, metric_name, list(metric_value ORDER BY metric_value) AS readings FROM metric_points
        WHERE metric_namespace = 'Etl' AND metric_type = 'gauge' AND isfinite(metric_value) GROUP BY ALL"""
    groups = {
        (row["job_name"], row["metric_name"]): row["readings"]
        for row in run_sql(data_dir, readings_sql).to_pylist()
    }
    estimates = metric_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.job_name, row.metric_name]
        assert (row.sample_count, row.value_max) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank = quantile * len(values)
            tolerance = 0.002 * len(values) + 1
            assert estimate in values
            assert (
                bisect_left(values, estimate) - tolerance
                <= rank
                <= bisect_right(values, estimate) + tolerance
            )
