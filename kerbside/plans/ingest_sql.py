"""DuckDB SQL equivalents of the queries in :mod:`kerbside.plans.ingest`."""

from kerbside.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    TRUNCATE_TO_MAX_LENGTHS,
    FIELDS,
    NOON,
    POLLS,
    EXCEEDS_MAX_LENGTH,
    IS_TRACKED_LINE,
    clean_raw_log,
    documents,
    explode_raw_log,
    deduplicate_keep_first,
)

PUBLISH_POLLS = f"""
SELECT poll_id, linename, requested_at, failed, element_count,
    CASE WHEN failed THEN 'null' ELSE response_body END AS payload
FROM {POLLS}"""

CLEAN_STREAM = (
    f"SELECT msg_offset, element_index, {FIELDS} FROM {clean_raw_log('raw_messages')}"
)

CLEAN_FROM_LATEST = f"{CLEAN_STREAM} WHERE arrived_at >= {NOON}"

STREAM_ROUTE_BY_LINE = f"""
SELECT msg_offset,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(document, '$.lineName') = 'VARCHAR' AND {IS_TRACKED_LINE} THEN 'line_' || linename
        ELSE 'other' END AS topic,
    decode(payload) AS payload_text
FROM (SELECT *, document ->> 'lineName' AS linename FROM {documents("clean_messages")})"""

RECORD_HISTORY = f"""
SELECT row_number() OVER (ORDER BY msg_offset) - 1 AS log_id, arrived_at, {FIELDS} FROM {ACCEPTED_MESSAGES}"""

PEEK_PAYLOAD = f"""
SELECT msg_offset, arrived_at, decode(payload) AS payload_text
FROM raw_messages WHERE arrived_at >= {NOON} ORDER BY msg_offset LIMIT 1"""

PAYLOAD_QUARANTINE = rf"""
SELECT msg_offset, arrived_at,
    CASE WHEN payload IS NULL OR regexp_full_match(decode(payload), '[ \t\r\n]*') THEN 'missing'
        WHEN json_type(document) = 'NULL' THEN 'failed_fetch'
        WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'empty'
        ELSE 'malformed' END AS reason,
    octet_length(payload)::INT AS payload_bytes
FROM {documents("raw_messages")}
WHERE msg_offset NOT IN (SELECT msg_offset FROM {explode_raw_log("raw_messages")})"""

_RESPONSE_MESSAGES = f"""(
    SELECT poll_id AS msg_offset, requested_at AS arrived_at, encode(response_body) AS payload
    FROM {POLLS} WHERE NOT failed)"""
_VALID_PREDICTIONS = f"(SELECT * {TRUNCATE_TO_MAX_LENGTHS} FROM {clean_raw_log(_RESPONSE_MESSAGES)} WHERE NOT {EXCEEDS_MAX_LENGTH})"

BACKFILL_FROM_RESPONSES = f"""
SELECT msg_offset AS poll_id, element_index, arrived_at::DATE AS poll_date, {FIELDS}
FROM {deduplicate_keep_first(_VALID_PREDICTIONS, "arrived_at, msg_offset, element_index")}"""

POLLS_TO_STORE = f"SELECT * EXCLUDE (poll_date) FROM ({BACKFILL_FROM_RESPONSES})"
