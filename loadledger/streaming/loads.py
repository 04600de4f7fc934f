"""Streaming ingestion of deliveries, files from arrival notifications, and the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.columns import first_matching_label
from loadledger.operators.mapping import apply_mapping, mapping_from_schema
from loadledger.operators.sales import validate_feed
from loadledger.operators.validation import validate
from loadledger.orders import ORDERS
from loadledger.schemas import TableDefinition
from loadledger.skew import skew_join
from loadledger.sources.landing import LandingTable
from loadledger.sources.records import read_csv_by_position
from loadledger.streaming.microbatch import start_stream, start_transactions
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.store import Store, Transaction


def start_history_load(
    deliveries_df: DataFrame, table: HistoryTable, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of complete deliveries into a history table, one batch per delivery.

    The batch log tracks which deliveries are DONE, so a delivery replayed by Spark or resent by its producer is not
    merged twice; any rows that were not in the original batch are quarantined. If the stream has no ``delivery``
    column, each micro-batch is treated as one delivery.
    """

    def load_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if "delivery" not in batch_df.columns:
            batch_df = batch_df.withColumn("delivery", F.lit(micro_batch_id))
        table.load(validate(batch_df, table.definition))

    return start_stream(deliveries_df, table.store, load_batch, interval)


def start_notified_ingest(
    notifications_df: DataFrame,
    landing: LandingTable,
    prefix: str,
    definition: TableDefinition,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each CSV file under ``prefix`` to the ``stage`` table exactly once, when its notification arrives.

    The ``ingested_files`` table tracks loaded files, so duplicate and arbitrarily late notifications are safe.
    Notifications with no matching landing file go to ``set_aside``; if the file lands afterwards, a later
    notification still loads it.
    """
    csv_files = landing.select(prefix, ".csv")
    mapping = mapping_from_schema(definition.source_schema)
    paths_df = landing.files().select(F.col("file_path").alias("file_location"))

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        unmatched_df = skew_join(
            batch_df.distinct(), paths_df, ["file_location"], "left_anti"
        ).select(batch_df.columns)
        txn.append("set_aside", txn.write_unless_empty(unmatched_df))

        notified_paths_df = batch_df.select(
            F.col("file_location").alias("file_path")
        ).distinct()
        new_df = (
            csv_files.files()
            .select("file_path", "delivery")
            .join(notified_paths_df, "file_path", "left_semi")
        )
        if "ingested_files" in txn.commit.tables:
            new_df = new_df.join(store.read("ingested_files"), "file_path", "left_anti")
        staged_manifest = txn.write_unless_empty(new_df)
        txn.append("ingested_files", staged_manifest)

        records_df = read_csv_by_position(
            csv_files.only(store.scan(staged_manifest)), definition.names
        )
        typed_df = apply_mapping(records_df, mapping, keep=["file_path", "line_no"])
        txn.append("stage", txn.write_unless_empty(typed_df))

    return start_transactions(notifications_df, store, ingest_batch, interval)


def start_feed_validation(
    feed_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Route typed valid rows to ``stage`` and rejects ``as_sent`` to ``quarantine``; update ``totals`` per delivery."""
    reason = F.col("rejection.reason")
    is_accepted = F.col("outcome") == "accepted"
    outcome = first_matching_label(
        {"accepted": reason.isNull(), "too_long": reason == "too_long"}, "bad_number"
    )
    validated_df = validate_feed(
        feed_df, reasons=["too_long", "bad_integer", "bad_number"]
    )

    def route_batch(batch_df: DataFrame, txn: Transaction) -> None:
        stage, quarantine = txn.write_split(batch_df, is_accepted)
        txn.append("stage", stage.select("delivery", *ORDERS.names))
        txn.append("quarantine", quarantine.select("delivery", "outcome", "as_sent"))

        revenue = F.when(is_accepted, F.col("totalrevenue")).alias("revenue")
        totals_df = store.scan(stage + quarantine).select(
            "delivery", "outcome", F.lit(1).alias("row_count"), revenue
        )
        if "totals" in txn.commit.tables:
            totals_df = totals_df.union(store.read("totals"))
        sums = [F.sum(name).alias(name) for name in ("row_count", "revenue")]
        txn.replace(
            "totals", txn.write(totals_df.groupBy("delivery", "outcome").agg(*sums))
        )

    classified_df = validated_df.select(
        "delivery", *ORDERS.names, outcome.alias("outcome"), "as_sent"
    )
    return start_transactions(classified_df, store, route_batch, interval)
