"""Derive load test definitions for all workflow runs at once, as ``LoadTest`` does for a single run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import (
    any_of,
    first_matching_label,
    holds,
    full_match,
    map_lookup,
)
from loadledger.operators.workflows import with_test_columns
from loadledger.schemas import CODE_GROUP_PATTERN, TYPE_CODES, WAREHOUSE_TYPES
from loadledger.skew import skew_join
from loadledger.sources.files import FORMATS
from loadledger.workload import DATA_FOLDER, ROUTES, destination_suffix

NO_DATA = "no_data"


def get_schema_error() -> Column:
    """Return the reason a run's test schema cannot be derived, or null if it is valid."""
    error_conditions = {
        "unreadable_properties": F.isnull("properties"),
        "bad_schema_code": ~holds(
            full_match(F.col("schema_code"), f"(?:{CODE_GROUP_PATTERN})++")
        ),
        "bad_key_count": F.isnull("key_count"),
        "bad_string_length": F.isnull("max_length"),
    }
    return first_matching_label(error_conditions)


def route() -> Column:
    """Return the load route for a run's test (``merge`` or ``copy``), or the reason the test is rejected."""
    required_columns = ("test_name", "test_folder", "test_format", "source", "target")
    route_conditions = {
        "incomplete": any_of(~holds(F.col(name) != "") for name in required_columns),
        "bad_format": ~F.col("test_format").isin(*FORMATS),
    }
    for (source, target), name in ROUTES.items():
        route_conditions[name] = (F.col("source") == source) & (
            F.col("target") == target
        )
    return first_matching_label(route_conditions, "unsupported")


def find_invalid_definitions(workflow_runs: DataFrame) -> DataFrame:
    """Return the runs whose schema cannot be derived, with the ``reason``."""
    validated = with_test_columns(workflow_runs).withColumn(
        "reason", get_schema_error()
    )
    return validated.where(F.isnotnull("reason")).select(
        "workflow_run_id", "reason", "run_properties"
    )


def expand_schema_codes(workflow_runs: DataFrame) -> DataFrame:
    """Return one row per column of every valid test, with its source file type and warehouse type."""
    groups = F.regexp_extract_all("schema_code", F.lit(CODE_GROUP_PATTERN), 0)
    expanded_groups = F.transform(
        groups,
        lambda group: F.array_repeat(
            group.substr(1, 1), group.substr(2, 3).cast("int")
        ),
    )
    type_codes = F.array_prepend(F.flatten(expanded_groups), "l")
    column_no = F.col("column_no")
    source_type = map_lookup(F.col("letter"), TYPE_CODES)
    length_suffix = F.when(
        source_type == "string", F.concat(F.lit("("), "max_length", F.lit(")"))
    )
    return (
        with_test_columns(workflow_runs)
        .where(get_schema_error().isNull())
        .select("*", F.posexplode(type_codes).alias("column_no", "letter"))
        .select(
            "workflow_run_id",
            column_no,
            F.when(column_no == 0, "id")
            .otherwise(F.concat(F.lit("col"), column_no))
            .alias("column_name"),
            source_type.alias("source_type"),
            F.concat_ws(
                "", map_lookup(source_type, WAREHOUSE_TYPES), length_suffix
            ).alias("target_type"),
            (column_no <= F.col("key_count")).alias("is_key"),
        )
    )


def route_tests(workflow_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's route, input folder and destination, and the number of ``files`` under that folder."""
    input_files = F.when(F.isnotnull("input_path"), F.zeroifnull("count")).alias(
        "input_files"
    )
    return (
        skew_join(
            _with_routes(workflow_runs),
            _count_files_by_folder(files),
            ["input_path"],
            spread_nulls_by="workflow_run_id",
        )
        .select("workflow_run_id", "route", "input_path", "destination", input_files)
        .withColumn("needs_data", F.col("input_files") == 0)
    )


def plan_ingests(workflow_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run with its test and ``obstacle``: why it cannot be ingested from landed text ``files``, or null."""
    files_with_format = files.withColumn(
        "test_format", F.regexp_extract("file_path", r"\.(csv|json)\z", 1)
    )
    file_counts = _count_files_by_folder(files_with_format, "test_format")
    join_keys = ["input_path", "test_format"]
    route_error = F.when(F.isnull("input_path"), F.col("route"))
    skip_reason = F.coalesce(
        route_error, get_schema_error(), F.when(F.isnull("count"), NO_DATA)
    ).alias("obstacle")
    test_columns = (
        "route",
        "input_path",
        "destination",
        "test_format",
        "schema_code",
        "key_count",
        "max_length",
    )
    joined = skew_join(
        _with_routes(workflow_runs),
        file_counts,
        join_keys,
        spread_nulls_by="workflow_run_id",
    )
    return joined.select("workflow_run_id", "started_at", *test_columns, skip_reason)


def explode_input_folders(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each ``file_path`` into one row per ancestor named like an input folder, as ``input_path``.

    This lets runs be matched to files with an equi-join instead of comparing every path with every prefix.
    """
    depth = F.col("depth") + 1
    folder = F.concat(F.array_join(F.slice("steps", 1, depth), "/"), F.lit("/"))
    return (
        files.select(
            "file_path", *passthrough_columns, F.split("file_path", "/").alias("steps")
        )
        .select("*", F.posexplode("steps").alias("depth", "step"))
        .where((F.col("step") == DATA_FOLDER) & (depth < F.size("steps")))
        .select("file_path", folder.alias("input_path"), *passthrough_columns)
    )


def _with_routes(workflow_runs: DataFrame) -> DataFrame:
    suffixes = {
        f"{name} {file_format}": destination_suffix(name, file_format)
        for name in ROUTES.values()
        for file_format in FORMATS
    }
    suffix = map_lookup(F.concat_ws(" ", "route", "test_format"), suffixes)
    folder = F.concat("test_folder", "test_format", F.lit(f"/{DATA_FOLDER}/"))
    is_supported = F.col("route").isin(*ROUTES.values())
    location_columns = {
        "input_path": F.when(is_supported, folder),
        "destination": F.concat("test_name", suffix),
    }
    return (
        with_test_columns(workflow_runs)
        .withColumn("route", route())
        .withColumns(location_columns)
    )


def _count_files_by_folder(files: DataFrame, *group_columns: str) -> DataFrame:
    return (
        explode_input_folders(files, *group_columns)
        .groupBy("input_path", *group_columns)
        .count()
    )
