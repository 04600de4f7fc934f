"""DuckDB SQL for the data quality checks on delivered and staged rows."""

from loadledger.plans import shared_sql as shared

_CONTENTS = """(SELECT delivery, id, col1, (col2, col3, col4, col5, col6) AS content
    FROM test_records WHERE id IS NOT NULL AND col1 IS NOT NULL)"""

FEED_CAST_REJECTS = f"""
SELECT delivery, own_id AS order_id, field_name, raw_value, CASE
    WHEN field_name IN ('order_id', 'units_sold') THEN
        CASE WHEN NOT regexp_full_match(raw_value, ' *({shared.SALES_INTEGER})? *') THEN 'bad_integer' END
    WHEN field_name IN ('unit_price', 'unit_cost', 'total_revenue', 'total_cost', 'total_profit') THEN
        CASE WHEN NOT regexp_full_match(raw_value, ' *({shared.SALES_MONEY})? *') THEN 'bad_number' END
    WHEN length(raw_value) > CASE field_name WHEN 'item_type' THEN 64 ELSE 128 END THEN 'too_long' END AS reason
FROM (SELECT *, order_id AS own_id FROM order_feed)
UNPIVOT (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (delivery, own_id))))
WHERE reason IS NOT NULL"""

TARGET_TYPE_COERCION = f"""
SELECT id::DECIMAL(38,0) AS id, col1::DECIMAL(38,0) AS col1, col2, col3, {shared.decimal("r.col4::VARCHAR")} AS col4,
    {shared.decimal("r.col5::VARCHAR")} AS col5, col6, delivery,
    coalesce(abs(r.col4) >= 1e26 OR abs(r.col5) >= 1e26, false) AS number_lost
FROM test_records r"""

CONSTRAINT_VIOLATIONS = """
SELECT *, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id_null' END, CASE WHEN col1 IS NULL THEN 'col1_null' END,
    CASE WHEN length(col2) > 64 THEN 'col2_too_long' END, CASE WHEN length(col3) > 64 THEN 'col3_too_long' END
) AS violations
FROM test_records WHERE violations <> ''"""

DUPLICATE_KEYS = f"""
SELECT delivery, id, col1, count(*) AS row_count, count(DISTINCT content) AS variants, variants > 1 AS conflicting
FROM {_CONTENTS} GROUP BY delivery, id, col1 HAVING count(*) > 1"""

DELIVERY_DIFF = f"""
WITH images AS (
    SELECT delivery, id, col1, list(content ORDER BY content) AS image
    FROM (SELECT DISTINCT * FROM {_CONTENTS}) GROUP BY ALL
)
SELECT now.delivery, now.id, now.col1, max(old.delivery) AS previous_delivery, CASE
    WHEN previous_delivery IS NULL THEN 'new'
    WHEN arg_max(old.image IS NOT DISTINCT FROM now.image, old.delivery) THEN 'unchanged'
    WHEN bool_or(old.image IS NOT DISTINCT FROM now.image) THEN 'reverted'
    ELSE 'changed' END AS status
FROM images now LEFT JOIN images old ON old.id = now.id AND old.col1 = now.col1 AND old.delivery < now.delivery
GROUP BY now.delivery, now.id, now.col1"""

# Compare amounts as integers scaled by 10,000, since multiplying decimals may overflow.
_SCALED_MONEY_FIELDS = ", ".join(
    f"replace({name}::VARCHAR, '.', '')::HUGEINT AS {name}"
    for name in shared.MONEY_FIELDS
)


def _product_mismatch_sql(total_col: str, unit_col: str) -> str:
    all_not_null = (
        f"{total_col} IS NOT NULL AND unitssold IS NOT NULL AND {unit_col} IS NOT NULL"
    )
    return (
        f"{all_not_null} AND {total_col} IS DISTINCT FROM try(unitssold * {unit_col})"
    )


SALES_RULE_CHECK = f"""
SELECT orderid, orderdate, shipdate,
    {_product_mismatch_sql("totalrevenue", "unitprice")} AS revenue_wrong,
    {_product_mismatch_sql("totalcost", "unitcost")} AS cost_wrong,
    coalesce(totalprofit <> totalrevenue - totalcost, false) AS profit_wrong,
    (orderdate IS NOT NULL AND ordered IS NULL) OR (shipdate IS NOT NULL AND shipped IS NULL) AS date_unreadable,
    coalesce(shipped < ordered, false) AS shipped_early
FROM (
    SELECT * REPLACE ({_SCALED_MONEY_FIELDS}),
        {shared.order_date("orderdate")} AS ordered, {shared.order_date("shipdate")} AS shipped
    FROM order_stage
) WHERE revenue_wrong OR cost_wrong OR profit_wrong OR date_unreadable OR shipped_early"""

WHOLE_NUMBER_ROUNDING_LOSS = f"""
SELECT country, itemtype, count(*) AS row_count,
    count(*) FILTER ({" OR ".join(f"{name} % 1 <> 0" for name in shared.MONEY_FIELDS)}) AS rows_altered,
    sum(totalrevenue) AS revenue_exact, sum(round(totalrevenue))::DECIMAL(38,4) AS revenue_rounded,
    sum(totalprofit) AS profit_exact, sum(round(totalprofit))::DECIMAL(38,4) AS profit_rounded
FROM order_stage GROUP BY ALL"""
