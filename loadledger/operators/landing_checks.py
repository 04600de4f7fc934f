"""Data quality checks on the landing zone that catch silent data loss before a load runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions import json_text
from loadledger.functions.columns import any_of, first_matching_label, holds
from loadledger.functions.csv_text import first_line, split_fields, split_lines
from loadledger.functions.names import fold_name, casefold_names
from loadledger.sources.landing import Landing


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Count files, bytes and non-empty lines per top-level folder, format and delivery."""
    path = F.col("file_path")
    size = F.octet_length("file_text").cast("bigint")
    folder = F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise("")
    file_format = first_matching_label(
        {name: path.endswith(f".{name}") for name in ("csv", "json")}, "unsupported"
    )
    return files_df.groupBy(
        folder.alias("folder"), file_format.alias("file_format"), "delivery"
    ).agg(
        F.count("*").alias("file_count"),
        F.count_if(size == 0).alias("empty_files"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("largest_bytes"),
        F.sum(F.size(F.array_remove(split_lines(F.col("file_text")), ""))).alias(
            "line_count"
        ),
        F.max("modified_at").alias("last_modified"),
    )


def check_headers(
    files_df: DataFrame, expected_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Validate each CSV file's header against the column names expected for its path prefix.

    ``status`` is ``empty``, ``no_header`` (no expected column found), ``ok``, ``reordered`` or ``mismatch``.
    """
    path = F.col("file_path")
    expected = F.col("expected")
    actual = F.col("found")
    expected_by_prefix = [
        F.when(path.startswith(prefix), F.lit([fold_name(name) for name in names]))
        for prefix, names in expected_names.items()
    ]
    all_names = [name for names in expected_names.values() for name in names]
    counts = {
        "header_fields": F.size(actual),
        "missing_columns": F.size(F.array_except(expected, actual)),
        "unknown_fields": F.size(
            F.filter(actual, lambda name: ~holds(F.array_contains(expected, name)))
        ),
    }
    status_conditions = {
        "empty": F.col("header_fields") == 0,
        "no_header": F.col("missing_columns") == F.size(expected),
        "ok": actual == expected,
        "reordered": (F.col("missing_columns") == 0)
        & (F.col("header_fields") == F.size(expected)),
    }
    return (
        files_df.where(
            path.endswith(".csv")
            & any_of(path.startswith(prefix) for prefix in expected_names)
        )
        .withColumns(
            {
                "expected": F.coalesce(*expected_by_prefix),
                "header": first_line(F.col("file_text")),
            }
        )
        .withColumn(
            "found",
            F.coalesce(
                casefold_names(split_fields(F.col("header")), all_names), F.array()
            ),
        )
        .withColumns(counts)
        .select(
            "file_path",
            *counts,
            first_matching_label(status_conditions, "mismatch").alias("status"),
        )
    )


def check_json(landing: Landing, lines_prefix: str) -> DataFrame:
    """Count the records and unparseable units in each JSON file.

    A unit is one line for files under ``lines_prefix`` (JSON Lines) and the whole file otherwise.
    ``status`` is ``empty`` (no units), ``ok``, ``malformed`` (no unit parses) or ``damaged`` (only some parse).
    """

    def parse_units(df: DataFrame, text: Column, allow_array: bool) -> DataFrame:
        record_count = F.array_size(
            json_text.parse_objects(text, allow_array=allow_array)
        )
        return df.select(
            "file_path",
            json_text.has_content(text).alias("is_unit"),
            record_count.alias("records"),
        )

    landing = landing.select(suffix=".json")
    is_json_lines = F.col("file_path").startswith(lines_prefix)
    counts_df = (
        parse_units(
            landing.where(is_json_lines).lines(), F.col("line"), allow_array=False
        )
        .union(
            parse_units(
                landing.where(~is_json_lines).files(),
                F.col("file_text"),
                allow_array=True,
            )
        )
        .unionByName(
            landing.where(is_json_lines).files().select("file_path"),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            F.count_if("is_unit").alias("units"),
            F.count("records").alias("good"),
            F.sum("records").alias("records"),
        )
    )
    valid_count = F.col("good")
    invalid_count = F.col("units") - F.col("good")
    return counts_df.select(
        "file_path",
        F.when(is_json_lines, "lines").otherwise("document").alias("layout"),
        F.zeroifnull("records").alias("records"),
        invalid_count.alias("bad_units"),
        first_matching_label(
            {
                "empty": F.col("units") == 0,
                "ok": invalid_count == 0,
                "malformed": valid_count == 0,
            },
            "damaged",
        ).alias("status"),
    )


def find_row_count_mismatches(copies: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows whose occurrence count differs between copies of a dataset, with a ``<name>_rows`` count per copy.

    Empty strings are treated as null and -0.0 as 0.0, since not every format can distinguish them.
    """
    reference_df = next(iter(copies.values()))
    normalised_cols = {
        name: F.nullif(F.col(name), F.lit(""))
        for name, dtype in reference_df.dtypes
        if dtype == "string"
    }
    normalised_cols |= {
        name: F.col(name) + 0.0
        for name, dtype in reference_df.dtypes
        if dtype == "double"
    }
    tagged_dfs = (df.withColumn("_copy", F.lit(name)) for name, df in copies.items())
    counts = [F.col(f"{name}_rows") for name in copies]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumns(normalised_cols)
        .groupBy(reference_df.columns)
        .agg(
            *(
                F.count_if(F.col("_copy") == name).alias(f"{name}_rows")
                for name in copies
            )
        )
        .where(any_of(count != counts[0] for count in counts[1:]))
    )


def reconcile_notices(notices_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Classify each path as ``announced``, ``unannounced`` or ``missing``, with message and redelivery counts."""
    announced_df = (
        notices_df.where(F.isnotnull("file_location"))
        .groupBy(F.col("file_location").alias("file_path"))
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.count("*").alias("notices"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    landed_df = files_df.select("file_path", "modified_at", F.lit(True).alias("landed"))
    return announced_df.join(landed_df, "file_path", "full").select(
        "file_path",
        first_matching_label(
            {"unannounced": F.isnull("messages"), "missing": F.isnull("landed")},
            "announced",
        ).alias("status"),
        F.zeroifnull("messages").alias("messages"),
        F.zeroifnull(F.col("notices") - F.col("messages")).alias("redeliveries"),
        "first_sent_at",
        "modified_at",
    )
