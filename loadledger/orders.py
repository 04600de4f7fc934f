"""Sales order schemas and keys for the order feed and the target table."""

from dataclasses import replace

from loadledger.functions.names import fold_name
from loadledger.schemas import Field, TableDefinition

# Order schema with the feed's column names and the target table's string length limits.
FEED = TableDefinition(
    (
        Field("region", "string", max_length=128),
        Field("country", "string", max_length=128),
        Field("item_type", "string", max_length=64),
        Field("sales_channel", "string", max_length=128),
        Field("order_priority", "string", max_length=128),
        Field("order_date", "string", max_length=128),
        Field("order_id", "long"),
        Field("ship_date", "string", max_length=128),
        Field("units_sold", "long"),
        Field("unit_price", "double"),
        Field("unit_cost", "double"),
        Field("total_revenue", "double"),
        Field("total_cost", "double"),
        Field("total_profit", "double"),
    ),
    keys=("order_id",),
)

ORDERS = TableDefinition(
    tuple(replace(field, name=fold_name(field.name)) for field in FEED.fields),
    keys=("orderid",),
)
MONEY_COLUMNS = tuple(field.name for field in ORDERS.fields if field.kind == "double")

# Name of the order history table in the batch log.
ORDER_HISTORY = "ORDER_HISTORY"
