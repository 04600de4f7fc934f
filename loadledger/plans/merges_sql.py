"""DuckDB SQL queries for the merge plans. Updates and inserts use correlated subqueries on full rows, not digests."""

from loadledger.plans.shared_sql import ORDER_FIELDS

_CONTENT = f"struct_pack({ORDER_FIELDS}) AS content"
_HISTORY = f"""(SELECT batchid_in, batchid_out, orderid, {_CONTENT}, message_digest IS NOT NULL AS digested
    FROM order_history)"""
_STAGE = f"(SELECT orderid, {_CONTENT} FROM order_stage)"
_MAX_LOGGED_BATCH = (
    "SELECT coalesce(max(batch_id), 0) FROM batch_log WHERE tablename = 'ORDER_HISTORY'"
)
_NEXT_BATCH = f"(({_MAX_LOGGED_BATCH}) + 1)"
_LAST_DONE_BATCH = f"({_MAX_LOGGED_BATCH} AND batch_status = 'DONE')"
_LIVE = "v.batchid_out = 999999999 AND v.digested"
_SAME_ORDER = "s.orderid = v.orderid"
_SAME_CONTENT = "s.content IS NOT DISTINCT FROM v.content"


def _merge_sql(history: str, stage: str, batch_id: str) -> str:
    """Build a subquery of the versions after a merge, with an ``effect`` column marking closed and inserted rows."""
    return f"""(
        WITH kept AS (
            SELECT batchid_in, CASE WHEN closes THEN {batch_id} - 1 ELSE batchid_out END AS batchid_out,
                orderid, content, digested, CASE WHEN closes THEN 'closed' END AS effect
            FROM (
                SELECT *, {_LIVE} AND EXISTS (SELECT 1 FROM {stage} s WHERE {_SAME_ORDER} AND NOT {_SAME_CONTENT}) AS closes
                FROM {history} v
            )
        )
        SELECT * FROM kept
        UNION ALL
        SELECT {batch_id}, 999999999, orderid, content, true, 'inserted' FROM {stage} s
        WHERE NOT EXISTS (SELECT 1 FROM kept v WHERE {_LIVE} AND {_SAME_ORDER} AND {_SAME_CONTENT})
    )"""


_RECOVERED_HISTORY = f"""(
    SELECT * REPLACE (CASE WHEN batchid_out >= {_LAST_DONE_BATCH} THEN 999999999 ELSE batchid_out END AS batchid_out)
    FROM {_HISTORY} WHERE batchid_in <= {_LAST_DONE_BATCH})"""
_UNIQUE_KEY_STAGE = f"(SELECT * FROM {_STAGE} WHERE orderid IS NOT NULL QUALIFY count(*) OVER (PARTITION BY orderid) = 1)"
_SELECT_VERSIONS = "SELECT batchid_in, batchid_out, content.* FROM"

STAGE_MERGE = f"{_SELECT_VERSIONS} {_merge_sql(_HISTORY, _STAGE, _NEXT_BATCH)}"
STAGE_MERGE_RESTART = f"{_SELECT_VERSIONS} {_merge_sql(_RECOVERED_HISTORY, _STAGE, f'({_LAST_DONE_BATCH} + 1)')}"
MERGE_QUARANTINE_DUPLICATES = (
    f"{_SELECT_VERSIONS} {_merge_sql(_HISTORY, _UNIQUE_KEY_STAGE, _NEXT_BATCH)}"
)
MERGE_EXPIRED_VERSIONS = f"{STAGE_MERGE} WHERE effect = 'closed'"

STAGE_SNAPSHOT_MERGE = f"""
SELECT batchid_in, CASE WHEN deleted THEN {_NEXT_BATCH} - 1 ELSE batchid_out END AS batchid_out, content.* FROM (
    SELECT *, {_LIVE} AND orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_STAGE} s WHERE {_SAME_ORDER}) AS deleted
    FROM {_merge_sql(_HISTORY, _STAGE, _NEXT_BATCH)} v
)"""

MERGE_PREVIEW = f"""
SELECT content.*, CASE
    WHEN orderid IS NULL THEN 'insert_null_key'
    WHEN NOT EXISTS (SELECT 1 FROM {_HISTORY} v WHERE {_LIVE} AND {_SAME_ORDER}) THEN 'insert_new'
    WHEN NOT EXISTS (SELECT 1 FROM {_HISTORY} v WHERE {_LIVE} AND {_SAME_ORDER} AND {_SAME_CONTENT}) THEN 'insert_changed'
    WHEN EXISTS (SELECT 1 FROM {_STAGE} v WHERE {_SAME_ORDER} AND NOT {_SAME_CONTENT}) THEN 'reinsert'
    ELSE 'skip' END AS action
FROM {_STAGE} s"""

MERGE_RERUN_CHURN = f"""
SELECT orderid, count(*) FILTER (effect = 'closed') AS rows_closed,
    count(*) FILTER (effect = 'inserted') AS rows_inserted
FROM {_merge_sql(_merge_sql(_HISTORY, _STAGE, "1"), _STAGE, "2")}
WHERE effect IS NOT NULL GROUP BY orderid"""

ORDERS_MISSING_FROM_STAGE = """
SELECT orderid, count(*) AS open_versions, max(batchid_in) AS last_batch, sum(totalrevenue) AS open_revenue
FROM order_history ANTI JOIN order_stage USING (orderid)
WHERE batchid_out = 999999999 AND orderid IS NOT NULL GROUP BY orderid"""
