"""Data quality checks on delivered and staged rows."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.numbers import SALES_NUMBERS
from loadledger.jobs.screening import enforce_constraints
from loadledger.operators.deliveries import compare_deliveries, find_duplicate_keys
from loadledger.operators.estimates import profile_text_columns
from loadledger.operators.mapping import coerce_to_target
from loadledger.operators.sales import find_rule_violations, compute_rounding_loss
from loadledger.operators.validation import find_invalid_values
from loadledger.operators.versions import with_digest
from loadledger.orders import FEED
from loadledger.plans.datasets import RECORDS, scratch_store
from loadledger.sources.tables import read_table


def feed_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order feed value that violates the target's data types or length limits.

    A load reports only the first error in a row. This lists every invalid field, so that the sender can fix the row in
    a single pass.
    """
    feed = read_table(spark, data_dir, "order_feed", spread=True)
    return find_invalid_values(feed, FEED, SALES_NUMBERS, keep=["delivery", "order_id"])


def feed_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column per delivery, to help choose keys and length limits and to detect drift.

    Raw values are profiled. All statistics are exact except the distinct count, which is estimated with a sketch.
    """
    return profile_text_columns(
        read_table(spark, data_dir, "order_feed"), "delivery", FEED.names
    )


def target_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the test records to the warehouse types and flag numbers that cannot be represented.

    Doubles are rounded half-up to four decimal places. NaN, infinities and magnitudes of 1e26 or more become null.
    """
    return coerce_to_target(read_table(spark, data_dir, "test_records"), RECORDS)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the test records by the target's NOT NULL and length constraints and return the invalid rows.

    Spark enforces neither constraint when writing files. ``violations`` lists every constraint that a row violates.
    """
    store = scratch_store(spark, "constraints")
    enforce_constraints(read_table(spark, data_dir, "test_records"), RECORDS, store)
    return store.read("bad")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each delivery of test records, distinguishing exact duplicates from conflicts.

    Exact duplicates only inflate the history. Conflicts leave a key with multiple open versions.
    """
    return find_duplicate_keys(
        read_table(spark, data_dir, "test_records"), RECORDS.keys
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key with its earlier deliveries to detect changes and stale records that would revert them.

    A key is ``new``, ``unchanged``, ``changed``, or ``reverted`` to its content from before the previous delivery.
    """
    return compare_deliveries(read_table(spark, data_dir, "test_records"), RECORDS.keys)


def row_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders with the digest that the merge uses for change detection.

    Two rows share a digest if and only if all their fields are equal. Digests are stable across machines and runs.
    """
    return with_digest(read_table(spark, data_dir, "order_stage"))


def sales_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with inconsistent totals or with unparseable or out-of-order dates.

    Revenue must equal units times unit price, cost must equal units times unit cost, and profit must equal their
    difference. The result has one flag per rule and excludes valid orders.
    """
    return find_rule_violations(read_table(spark, data_dir, "order_stage"))


def whole_number_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounding loss from loading the staged orders into a target with whole-number money columns.

    For each country and item type, counts the affected rows and sums revenue and profit before and after rounding.
    """
    return compute_rounding_loss(read_table(spark, data_dir, "order_stage"))
