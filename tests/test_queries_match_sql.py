"""Check each named query against the DuckDB result of its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from loadledger.plans.catalog import named_queries
from loadledger.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from loadledger.sources.tables import SCHEMAS
from tests.hostile_tables import write_table
from tests.support import assert_matches_sql, get_physical_plan, settings

# Simulate large tables: hot keys, no broadcast joins and no partition coalescing. Also use a time zone that
# observes daylight saving time.
REMOTE_CLUSTER_SETTINGS = {
    HOT_KEY_SETTING: "3",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "GlobalLimit",
)


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in named_queries().items()
        if get_reference_sql(query)
    ],
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_reference_sql(query))


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_scalable_plans(
    spark, hostile_dir, written_plans, query
):
    with settings(spark, REMOTE_CLUSTER_SETTINGS):
        result_df = query(spark, hostile_dir)
        assert_matches_sql(result_df, hostile_dir, get_reference_sql(query))
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert [operator for operator in NON_SCALABLE_OPERATORS if operator in plans] == []


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_reference_sql(query))


@pytest.mark.parametrize(
    "name",
    [name for name, query in named_queries().items() if not get_reference_sql(query)],
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [(0, 0, 0, 0, 0)] if name == "merge_size_estimate" else []
    assert named_queries()[name](spark, empty_dir).collect() == expected
