"""DuckDB reference queries for order history reads, audits and repairs."""

from loadledger.plans.shared_sql import ORDER_FIELDS, order_date

_FIELD_NAMES = [name.strip() for name in ORDER_FIELDS.split(",")]

HISTORY_CURRENT = f"SELECT batchid_in, {ORDER_FIELDS} FROM order_history WHERE batchid_out = 999999999"

HISTORY_AS_OF_BATCH = "SELECT * EXCLUDE (message_digest) FROM order_history WHERE 12 BETWEEN batchid_in AND batchid_out"

HISTORY_AS_OF_TIME = f"""
SELECT as_of_batch, batchid_in, {ORDER_FIELDS} FROM order_history JOIN (
    SELECT max(batch_id) AS as_of_batch FROM batch_log
    WHERE tablename = 'ORDER_HISTORY' AND batch_status = 'DONE' AND end_ts <= TIMESTAMP '2024-03-17 02:02:00'
) ON as_of_batch BETWEEN batchid_in AND batchid_out"""

HISTORY_CHANGE_FEED = f"""
SELECT batchid_in AS batch_id, CASE WHEN EXISTS (
    SELECT 1 FROM order_history o WHERE o.orderid = v.orderid AND o.batchid_out = v.batchid_in - 1
) THEN 'update_new' ELSE 'insert' END AS change_type, {ORDER_FIELDS} FROM order_history v
UNION ALL
SELECT batchid_out + 1, CASE WHEN EXISTS (
    SELECT 1 FROM order_history o WHERE o.orderid = v.orderid AND o.batchid_in = v.batchid_out + 1
) THEN 'update_old' ELSE 'delete' END, {ORDER_FIELDS} FROM order_history v WHERE batchid_out <> 999999999"""

HISTORY_FIELD_CHANGES = f"""
WITH versions AS (
    SELECT DISTINCT orderid, batchid_in, batchid_out,
        [{", ".join(f"{name}::VARCHAR" for name in _FIELD_NAMES)}] AS texts
    FROM order_history WHERE orderid IS NOT NULL
), old AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY orderid, batchid_out) = 1
), new AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY orderid, batchid_in) = 1)
SELECT * FROM (
    SELECT new.orderid, new.batchid_in AS batch_id, unnest({_FIELD_NAMES}) AS field_name,
        unnest(old.texts) AS old_value, unnest(new.texts) AS new_value
    FROM old JOIN new ON old.orderid = new.orderid AND old.batchid_out = new.batchid_in - 1
) WHERE old_value IS DISTINCT FROM new_value"""

HISTORY_BATCH_TOTALS = """
SELECT batch_id,
    (SELECT count(*) FROM order_history WHERE batchid_in = batch_id) AS opened,
    (SELECT count(*) FROM order_history WHERE batchid_out = batch_id - 1 AND batchid_out <> 999999999) AS closed,
    count(batchid_in) AS valid_versions, count(DISTINCT orderid) AS valid_orders,
    coalesce(sum(totalrevenue), 0) AS valid_revenue
FROM (
    SELECT batchid_in AS batch_id FROM order_history
    UNION SELECT batchid_out + 1 FROM order_history WHERE batchid_out <> 999999999
) LEFT JOIN order_history ON batch_id BETWEEN batchid_in AND batchid_out
GROUP BY batch_id"""

HISTORY_INTEGRITY_AUDIT = """
WITH ranges AS (SELECT * FROM order_history WHERE batchid_in <= batchid_out
), versions AS (
    SELECT *, batchid_in <= batchid_out AND 1 < (
        SELECT count(*) FROM ranges o
        WHERE o.orderid = v.orderid AND o.batchid_in <= v.batchid_out AND o.batchid_out >= v.batchid_in
    ) AS overlapping FROM order_history v WHERE orderid IS NOT NULL
), gaps AS (
    SELECT v.orderid, greatest(v.batchid_in - max(o.batchid_out) - 1, 0) AS gap
    FROM ranges v JOIN ranges o ON o.orderid = v.orderid AND o.batchid_in < v.batchid_in
    GROUP BY v.orderid, v.batchid_in
)
SELECT * FROM (
    SELECT orderid, count(*) AS versions, count(*) FILTER (batchid_out = 999999999) AS open_versions,
        count(*) FILTER (batchid_out < batchid_in) AS inverted_versions,
        count(*) FILTER (overlapping) AS overlapping_versions,
        (SELECT coalesce(sum(gap), 0)::BIGINT FROM gaps g WHERE g.orderid = v.orderid) AS uncovered_batches
    FROM versions v GROUP BY orderid
) WHERE open_versions <> 1 OR inverted_versions + overlapping_versions + uncovered_batches > 0"""

REVENUE_RESTATEMENT = f"""
SELECT country, strftime({order_date("orderdate")}, '%Y-%m') AS order_month,
    count(*) FILTER (past) AS rows_then, count(*) FILTER (present) AS rows_now,
    coalesce(sum(totalrevenue) FILTER (past), 0) AS revenue_then,
    coalesce(sum(totalrevenue) FILTER (present), 0) AS revenue_now,
    revenue_now - revenue_then AS revenue_change,
    coalesce(sum(totalprofit) FILTER (present), 0) - coalesce(sum(totalprofit) FILTER (past), 0) AS profit_change
FROM (SELECT *, 12 BETWEEN batchid_in AND batchid_out AS past, batchid_out = 999999999 AS present FROM order_history)
WHERE past OR present GROUP BY 1, 2"""

HISTORY_ROLLBACK = """
SELECT * REPLACE (CASE WHEN batchid_out >= 20 THEN 999999999 ELSE batchid_out END AS batchid_out)
FROM order_history WHERE batchid_in <= 20"""

HISTORY_COMPACT = f"""
WITH versions AS (
    SELECT batchid_in, batchid_out, struct_pack({ORDER_FIELDS}) AS content
    FROM order_history WHERE batchid_in <= batchid_out
), starts AS (
    SELECT * FROM versions v WHERE NOT EXISTS (
        SELECT 1 FROM versions o WHERE o.content IS NOT DISTINCT FROM v.content
            AND o.batchid_in < v.batchid_in AND o.batchid_out + 1 >= v.batchid_in
    )
), joined AS (
    SELECT content, max(batchid_out) AS last_batch, count(*) AS versions_joined, first_batch
    FROM (
        SELECT *, (
            SELECT max(batchid_in) FROM starts s
            WHERE s.content IS NOT DISTINCT FROM v.content AND s.batchid_in <= v.batchid_in
        ) AS first_batch FROM versions v
    ) GROUP BY content, first_batch
)
SELECT first_batch AS batchid_in, last_batch AS batchid_out, content.*, versions_joined FROM joined"""
