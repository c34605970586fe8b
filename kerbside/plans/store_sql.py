"""DuckDB SQL reference queries for :mod:`kerbside.plans.store`."""

from kerbside.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    SNAPSHOT_AT,
    TRUNCATED_MESSAGES,
    FIELDS,
    UNIQUE_KEY,
    VALIDATION_ERRORS,
    HAS_NULL_KEY,
    admitted_between_sweeps,
    deduplicate_keep_first,
    local,
)

_STORED_ROWS = (
    f"SELECT 'stored' AS origin, row_id AS source_id, {FIELDS} FROM stored_arrivals"
)
_IS_EXPIRED = f"coalesce({local('timetolive')} < {local(SNAPSHOT_AT)}, false)"

STORE_STREAM = f"""
{_STORED_ROWS}
UNION ALL
SELECT 'message', msg_offset, {FIELDS}
FROM {deduplicate_keep_first(ACCEPTED_MESSAGES, "msg_offset")} ANTI JOIN stored_arrivals USING ({UNIQUE_KEY})"""

_MESSAGES_SINCE_SNAPSHOT = (
    f"(SELECT * FROM {ACCEPTED_MESSAGES} WHERE arrived_at >= {SNAPSHOT_AT})"
)

STORE_FROM_LATEST = f"""
{_STORED_ROWS}
UNION ALL
SELECT 'message', msg_offset, {FIELDS}
FROM {deduplicate_keep_first(_MESSAGES_SINCE_SNAPSHOT, "msg_offset")} ANTI JOIN stored_arrivals USING ({UNIQUE_KEY})"""

STORE_REJECTS = VALIDATION_ERRORS

REPLAY_REJECTS = f"""
WITH
quarantined AS (SELECT msg_offset, bool_and(reason = 'too_long') AS repairable FROM ({STORE_REJECTS}) GROUP BY ALL),
repaired AS (SELECT msg_offset, {FIELDS} FROM {TRUNCATED_MESSAGES} JOIN quarantined USING (msg_offset) WHERE repairable),
inserted AS (SELECT msg_offset FROM {deduplicate_keep_first("repaired", "msg_offset")} ANTI JOIN ({STORE_STREAM}) USING ({UNIQUE_KEY}))
SELECT msg_offset, CASE WHEN NOT repairable THEN 'unrepairable'
    WHEN msg_offset IN (SELECT * FROM inserted) THEN 'inserted' ELSE 'duplicate' END AS outcome, {FIELDS}
FROM quarantined LEFT JOIN repaired USING (msg_offset)"""

_STORED_AND_INCOMING = f"({_STORED_ROWS} UNION ALL SELECT 'message', msg_offset, {FIELDS} FROM {ACCEPTED_MESSAGES})"

UPSERT_FRESHEST = f"""
SELECT * FROM {deduplicate_keep_first(_STORED_AND_INCOMING, "timestamp_fetch DESC NULLS LAST, origin DESC, source_id")}"""

EXPIRY_SWEEP = f"SELECT row_id, {FIELDS} FROM stored_arrivals WHERE NOT {_IS_EXPIRED}"

ARCHIVE_EXPIRED = f"SELECT row_id, timetolive::DATE AS expiry_date, {FIELDS} FROM stored_arrivals WHERE {_IS_EXPIRED}"

ADMIT_FIRST = f"SELECT * FROM {deduplicate_keep_first('prediction_log', 'log_id')}"

RECONCILE_STORE = f"""
WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY {UNIQUE_KEY}) AS messages
    FROM {ACCEPTED_MESSAGES} WHERE arrived_at <= {SNAPSHOT_AT} AND NOT {HAS_NULL_KEY}
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY {UNIQUE_KEY}))
SELECT msg_offset, {UNIQUE_KEY},
    CASE WHEN is_stored THEN 'stored' WHEN timetolive < {SNAPSHOT_AT} THEN 'expired' ELSE 'missing' END AS status,
    messages
FROM judged LEFT JOIN (SELECT DISTINCT {UNIQUE_KEY}, true AS is_stored FROM stored_arrivals) USING ({UNIQUE_KEY})"""

IGNORED_UPDATES = f"""
WITH compared AS (
    SELECT log_id, timetostation, struct_pack({FIELDS}) AS own,
        first_value(log_id) OVER same_key AS kept_id, first_value(struct_pack({FIELDS})) OVER same_key AS kept
    FROM prediction_log WHERE NOT {HAS_NULL_KEY}
    WINDOW same_key AS (PARTITION BY {UNIQUE_KEY} ORDER BY log_id))
SELECT kept.linename AS linename,
    count(*) FILTER (log_id = kept_id) AS kept_rows,
    count(*) FILTER (log_id != kept_id) AS ignored_rows,
    count(*) FILTER (log_id != kept_id AND own IS NOT DISTINCT FROM kept) AS exact_repeats,
    count(*) FILTER (timetostation IS DISTINCT FROM kept.timetostation) AS changed_minutes,
    count(DISTINCT kept_id) FILTER (timetostation < 5 AND coalesce(kept.timetostation, 5) >= 5) AS hidden_keys
FROM compared GROUP BY 1"""

TABLE_SIZE_PER_SWEEP = f"""
WITH admitted AS {admitted_between_sweeps("prediction_log", "arrived_at, log_id")},
events AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) + INTERVAL 5 MINUTE AS sweep_at, 1 AS change FROM admitted
    UNION ALL
    SELECT swept_at, -1 FROM admitted WHERE swept_at IS NOT NULL)
SELECT sweep_at, count(*) FILTER (change = 1) AS inserted_rows, count(*) FILTER (change = -1) AS deleted_rows,
    (sum(sum(change)) OVER (ORDER BY sweep_at))::BIGINT AS remaining_rows
FROM events GROUP BY sweep_at"""
