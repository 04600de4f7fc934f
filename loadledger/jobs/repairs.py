"""Load repaired copies of malformed CSV files without reloading previously accepted rows.

A repaired file does not indicate which lines were fixed, and loading all of it would restore stale values for keys that
have since been updated. Instead, rows are compared by their typed values, and a repair contributes only the occurrences
of a row that exceed its highest count in the original or any earlier repair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import null
from loadledger.jobs.ingest import read_text_files
from loadledger.operators.validation import REJECTION_SCHEMA
from loadledger.operators.versions import SOURCE_FILE
from loadledger.schemas import TableDefinition
from loadledger.session import Workspace
from loadledger.skew import skew_join, repeat_rows
from loadledger.sources.landing import Landing, LandingTable
from loadledger.warehouse.history_table import HistoryTable, LogEntry
from loadledger.warehouse.store import Store


def replay_repairs(
    table: HistoryTable, originals: Landing, repairs_df: DataFrame, report_store: Store
) -> list[LogEntry]:
    """Load the original and repaired files that the table has not loaded yet, one batch per delivery.

    A repair is matched if its ``replaces_path`` refers to an original from an earlier delivery. Repairs are tracked by
    ``repair_id``, so each is replayed once. Two tables covering all repairs are written to ``report_store``: ``copies``
    has the new, already accepted and rejected line counts per matched repair, and ``unmatched`` lists the rest.
    """
    definition = table.definition
    original_files_df = originals.files().select("file_path", "delivery")
    with Workspace(table.store.spark) as workspace:
        links_df = workspace.keep(
            _match_repairs_to_originals(repairs_df, original_files_df), "links"
        )
        matched_df = links_df.where(F.isnull("problem"))
        lines_df = workspace.keep(
            _read_repaired_files(repairs_df, matched_df, definition), "lines"
        )
        replaced_files_df = (
            matched_df.select("replaces_path", "original_delivery")
            .toDF(*original_files_df.columns)
            .distinct()
        )
        original_lines_df = read_text_files(
            originals.only(replaced_files_df), "csv", definition
        )
        counts_df = workspace.keep(
            _count_new_rows(lines_df, original_lines_df, definition), "counts"
        )

        def read_rows(files_df: DataFrame) -> DataFrame:
            new_rows_df = repeat_rows(counts_df, F.col("_new")).withColumn(
                "rejection", null(REJECTION_SCHEMA)
            )
            original_df = read_text_files(originals.only(files_df), "csv", definition)
            replay_df = new_rows_df.select(original_df.columns).union(
                lines_df.where(F.isnotnull("rejection")).select(original_df.columns)
            )
            pending_files_df = files_df.select(F.col("file_path").alias(SOURCE_FILE))
            return original_df.unionByName(
                skew_join(replay_df, pending_files_df, [SOURCE_FILE], "left_semi")
            )

        entries = table.load_new_files(
            original_files_df.union(matched_df.select(SOURCE_FILE, "delivery")),
            read_rows,
        )
        unmatched_df = links_df.where(F.isnotnull("problem")).select(
            "repair_id", "file_path", "replaces_path", "problem"
        )
        with report_store.transaction() as txn:
            txn.replace(
                "copies",
                txn.write(_build_repair_report(matched_df, lines_df, counts_df)),
            )
            txn.replace("unmatched", txn.write(unmatched_df))
    return entries


def _match_repairs_to_originals(
    repairs_df: DataFrame, original_files_df: DataFrame
) -> DataFrame:
    """Join repairs to originals, adding a unique name (paths may repeat) and a ``problem`` if the match fails."""
    metadata_df = repairs_df.select(
        "repair_id", "file_path", "replaces_path", "delivery"
    )
    originals_df = original_files_df.toDF("replaces_path", "original_delivery")
    match_error = F.when(F.isnull("original_delivery"), "no_original")
    match_error = match_error.when(
        F.col("original_delivery") >= F.col("delivery"), "not_later_than_original"
    )
    joined_df = skew_join(
        metadata_df, originals_df, ["replaces_path"], spread_nulls_by="repair_id"
    )
    return joined_df.withColumns(
        {SOURCE_FILE: _repair_file_name(), "problem": match_error}
    )


def _read_repaired_files(
    repairs_df: DataFrame, matched_df: DataFrame, definition: TableDefinition
) -> DataFrame:
    """Read and validate matched repairs, tagging each line with its ``_original`` path and ``_repair`` ID."""
    landing = LandingTable(
        repairs_df.select(
            _repair_file_name().alias("file_path"), "delivery", "file_text"
        )
    )
    files_df = matched_df.select(F.col(SOURCE_FILE).alias("file_path"), "delivery")
    lineage_df = matched_df.select(
        SOURCE_FILE, "replaces_path", "repair_id", "file_path"
    )
    lineage_df = lineage_df.toDF(SOURCE_FILE, "_original", "_repair", "_path")
    lines_df = skew_join(
        read_text_files(landing.only(files_df), "csv", definition),
        lineage_df,
        [SOURCE_FILE],
        "inner",
    )
    return lines_df.withColumn(
        "rejection", F.col("rejection").withField("file_path", F.col("_path"))
    ).drop("_path")


def _count_new_rows(
    lines_df: DataFrame, original_lines_df: DataFrame, definition: TableDefinition
) -> DataFrame:
    """Count the total (``_lines``) and new (``_new``) occurrences of each distinct valid row per repair."""
    combined_df = lines_df.unionByName(
        original_lines_df.withColumn("_original", F.col(SOURCE_FILE)),
        allowMissingColumns=True,
    )
    row_keys = ["_original", *definition.names]
    grouped = combined_df.where(F.isnull("rejection")).groupBy(
        *row_keys, "delivery", "_repair", SOURCE_FILE
    )
    window = Window.partitionBy(row_keys).orderBy("delivery", "_repair")
    previous_max = F.zeroifnull(
        F.max("_lines").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    counts_df = grouped.agg(F.count("*").alias("_lines"))
    return counts_df.withColumn(
        "_new", F.greatest(F.col("_lines") - previous_max, F.lit(0))
    ).where(F.isnotnull("_repair"))


def _build_repair_report(
    matched_df: DataFrame, lines_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    valid_counts_df = counts_df.groupBy(SOURCE_FILE).agg(
        F.sum("_new").alias("new"), F.sum("_lines").alias("good")
    )
    rejected_counts_df = (
        lines_df.where(F.isnotnull("rejection"))
        .groupBy(SOURCE_FILE)
        .agg(F.count("*").alias("bad"))
    )
    return (
        matched_df.join(valid_counts_df, SOURCE_FILE, "left")
        .join(rejected_counts_df, SOURCE_FILE, "left")
        .select(
            "repair_id",
            "file_path",
            F.zeroifnull("new").alias("lines_loaded"),
            F.zeroifnull(F.col("good") - F.col("new")).alias("lines_already_accepted"),
            F.zeroifnull("bad").alias("lines_rejected"),
        )
    )


def _repair_file_name() -> Column:
    return F.concat(F.lit("repair #"), "repair_id")
