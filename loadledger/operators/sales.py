"""Validation rules and reports for sales orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import any_of, column, holds, named, evaluate_once
from loadledger.functions.numbers import SALES_NUMBERS
from loadledger.functions.times import parse_order_date
from loadledger.operators.mapping import coalesce_name_variants
from loadledger.operators.validation import REJECTION_REASONS, validate
from loadledger.operators.versions import is_open, is_valid_as_of
from loadledger.orders import MONEY_COLUMNS, ORDERS
from loadledger.schemas import TableDefinition
from loadledger.sources.records import RECORD_COLUMNS


def validate_feed(
    feed: DataFrame,
    target: TableDefinition = ORDERS,
    reasons: Sequence[str] = REJECTION_REASONS,
) -> DataFrame:
    """Cast and validate orders that still use their source column names. Blank numeric values are treated as null.

    Returns the columns of ``validate`` plus the original row in ``as_sent``, whose JSON is a rejected row's raw text.
    """
    metadata_columns = [name for name in RECORD_COLUMNS if name in feed.columns]
    source_row = F.struct(
        [column(name) for name in feed.columns if name not in metadata_columns]
    )
    values = {name: coalesce_name_variants(feed, name) for name in target.names}
    numeric_columns = [field.name for field in target.fields if field.kind != "string"]
    values |= {
        name: F.when(F.trim(values[name]) != "", values[name])
        for name in numeric_columns
    }
    records = feed.select(
        *metadata_columns,
        *named(values | {"as_sent": source_row, "raw": F.to_json(source_row)}),
    )
    return validate(records, target, SALES_NUMBERS, reasons, keep=["as_sent"])


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Return orders with inconsistent totals or with unparseable or out-of-order dates, with one flag per rule.

    A rule is not violated if a value it depends on is null.
    """
    date_columns = ("orderdate", "shipdate")
    rules = {
        "revenue_wrong": _is_product_mismatch("totalrevenue", "unitprice"),
        "cost_wrong": _is_product_mismatch("totalcost", "unitcost"),
        "profit_wrong": F.col("totalprofit")
        != F.col("totalrevenue") - F.col("totalcost"),
        "date_unreadable": any_of(
            F.isnotnull(name) & F.isnull(f"parsed.{name}") for name in date_columns
        ),
        "shipped_early": F.col("parsed.shipdate") < F.col("parsed.orderdate"),
    }
    return (
        orders.withColumn(
            "parsed",
            evaluate_once(
                F.struct(
                    [parse_order_date(F.col(name)).alias(name) for name in date_columns]
                )
            ),
        )
        .select(
            "orderid",
            *date_columns,
            *(holds(rule).alias(flag) for flag, rule in rules.items()),
        )
        .where(any_of(F.col(flag) for flag in rules))
    )


def compute_rounding_loss(orders: DataFrame) -> DataFrame:
    """Compare exact totals with totals of amounts rounded to integers, per country and item type."""
    has_rounding_loss = any_of(F.round(name) != F.col(name) for name in MONEY_COLUMNS)
    return orders.groupBy("country", "itemtype").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_rounding_loss).alias("rows_altered"),
        F.sum("totalrevenue").alias("revenue_exact"),
        F.sum(F.round("totalrevenue")).cast("decimal(38,4)").alias("revenue_rounded"),
        F.sum("totalprofit").alias("profit_exact"),
        F.sum(F.round("totalprofit")).cast("decimal(38,4)").alias("profit_rounded"),
    )


def compute_revenue_restatement(history: DataFrame, batch_id: int) -> DataFrame:
    """Compare totals as of ``batch_id`` with current totals, per country and order month."""
    was_valid = is_valid_as_of(batch_id)
    is_current = is_open()
    order_month = (
        parse_order_date(F.col("orderdate")).cast("string").substr(1, len("yyyy-MM"))
    )

    def sum_if(amount_column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(amount_column))))

    return (
        history.where(was_valid | is_current)
        .groupBy("country", order_month.alias("order_month"))
        .agg(
            F.count_if(was_valid).alias("rows_then"),
            F.count_if(is_current).alias("rows_now"),
            sum_if("totalrevenue", was_valid).alias("revenue_then"),
            sum_if("totalrevenue", is_current).alias("revenue_now"),
            (
                sum_if("totalrevenue", is_current) - sum_if("totalrevenue", was_valid)
            ).alias("revenue_change"),
            (
                sum_if("totalprofit", is_current) - sum_if("totalprofit", was_valid)
            ).alias("profit_change"),
        )
    )


def _is_product_mismatch(total_column: str, unit_amount_column: str) -> Column:
    """Check whether the total differs from units sold times the unit amount.

    A product that overflows the decimal type becomes null and counts as a mismatch, as it cannot equal a total that fits.
    """
    has_inputs = (
        F.isnotnull(total_column)
        & F.isnotnull("unitssold")
        & F.isnotnull(unit_amount_column)
    )
    return has_inputs & ~F.col(total_column).eqNullSafe(
        F.try_multiply("unitssold", unit_amount_column)
    )
