"""DuckDB SQL equivalents of the queries in :mod:`kerbside.plans.health`."""

from kerbside.plans.shared_sql import (
    FIELDS,
    HAS_NULL_KEY,
    POLLS,
    EXCEEDS_MAX_LENGTH,
    nearest_rank_percentile,
    documents,
    elapsed_seconds,
    local,
)

_POLL_WINDOW = "(PARTITION BY linename ORDER BY requested_at, poll_id)"

POLL_HEALTH = f"""
SELECT linename, date_trunc('hour', requested_at) AS hour_start, count(*) AS polls,
    count(*) FILTER (http_status IS NULL) AS no_answers,
    count(*) FILTER (http_status BETWEEN 400 AND 599) AS http_errors,
    count(*) FILTER (answered AND NOT valid) AS bad_bodies, count(*) FILTER (element_count = 0) AS empty_answers,
    coalesce(sum(element_count), 0)::BIGINT AS elements, {nearest_rank_percentile("elapsed_ms", 95)} AS p95_elapsed_ms
FROM {POLLS} GROUP BY linename, hour_start"""

FEED_OUTAGES = f"""
SELECT first(poll_id ORDER BY requested_at, poll_id) AS first_poll_id, linename, min(requested_at) AS started_at,
    max(requested_at) AS last_failed_at, count(*) AS failed_polls,
    last(next_at ORDER BY requested_at, poll_id) AS recovered_at
FROM (
    SELECT *, sum((NOT failed)::INT) OVER {_POLL_WINDOW} AS successes, lead(requested_at) OVER {_POLL_WINDOW} AS next_at
    FROM {POLLS})
WHERE failed GROUP BY linename, successes HAVING count(*) >= 2"""

FROZEN_FEEDS = f"""
WITH marked AS (
    SELECT *, response_body IS DISTINCT FROM lag(response_body) OVER {_POLL_WINDOW} AS is_new FROM {POLLS} WHERE answered)
SELECT first(poll_id ORDER BY requested_at, poll_id) AS first_poll_id, linename, min(requested_at) AS started_at,
    max(requested_at) AS ended_at, count(*) AS polls, element_count
FROM (SELECT *, sum(is_new::INT) OVER {_POLL_WINDOW} AS run FROM marked)
WHERE element_count > 0 GROUP BY linename, run, element_count HAVING count(*) >= 2"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, row_number() OVER () AS object_no
    FROM (
        SELECT arrived_at, unnest(CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
            ELSE [document] END) AS element
        FROM {documents("raw_messages")})
    WHERE json_type(element) = 'OBJECT'),
members AS (
    SELECT arrived_at, member.key AS field_name, last(member.type ORDER BY member.id) AS kind
    FROM objects, json_each(element) AS member GROUP BY object_no, arrived_at, member.key)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS objects, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    field_name IN ('vehicleId', 'lineName', 'stationName', 'destinationName', 'timeToStation', 'expectedArrival',
        'timestamp', 'towards', 'timeToLive') AS declared
FROM members GROUP BY ALL"""

FIELD_QUALITY = f"""
SELECT linename, arrived_at::DATE AS arrival_date, count(*) AS total_rows,
    count(*) FILTER ({FIELDS.replace(",", " IS NULL OR")} IS NULL) AS any_null,
    count(*) FILTER ({HAS_NULL_KEY}) AS null_key, count(*) FILTER (timetolive IS NULL) AS never_expires,
    count(*) FILTER ({EXCEEDS_MAX_LENGTH}) AS too_long, count(*) FILTER (timetolive <= arrived_at) AS expired_on_arrival,
    count(*) FILTER (timestamp_fetch > arrived_at) AS fetched_in_future
FROM prediction_log GROUP BY ALL"""

LATENESS_BUDGET = f"""
WITH rated AS (
    SELECT arrived_at::DATE AS arrival_date,
        {elapsed_seconds("timestamp_fetch", "max(timestamp_fetch) OVER (ORDER BY log_id)")} AS lateness
    FROM prediction_log WHERE timestamp_fetch IS NOT NULL)
SELECT arrival_date, allowed_seconds, count(*) AS total_rows, count(*) FILTER (lateness > allowed_seconds) AS late_rows
FROM (SELECT *, unnest([15, 30, 60, 300, 1800, 3600]) AS allowed_seconds FROM rated) GROUP BY ALL"""

STATION_SPELLINGS = r"""
WITH spellings AS (
    SELECT stationname, count(*) AS row_count,
        trim(regexp_replace(lower(nfc_normalize(stationname)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS normal_name
    FROM prediction_log WHERE stationname IS NOT NULL GROUP BY stationname)
SELECT stationname, normal_name, row_count,
    first_value(stationname) OVER (PARTITION BY normal_name ORDER BY row_count DESC, stationname) AS preferred_name
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_name) > 1"""

VEHICLE_LINE_CONFLICTS = """
SELECT vehicleid, date_trunc('minute', timestamp_fetch) AS minute_start,
    list_sort(list(DISTINCT linename)) AS linenames, count(*) AS row_count
FROM prediction_log WHERE linename IS NOT NULL AND timestamp_fetch IS NOT NULL AND vehicleid != ''
GROUP BY vehicleid, minute_start HAVING count(DISTINCT linename) > 1"""

COVERAGE_ROLLUP = f"""
SELECT CASE grouping(local_date, linename, local_hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'line' WHEN 3 THEN 'day'
        ELSE 'all' END AS grain,
    local_date, linename, local_hour, count(*) AS predictions, count(DISTINCT vehicleid) AS vehicles,
    count(DISTINCT stationname) AS stations
FROM (
    SELECT *, {local("arrived_at")}::DATE AS local_date, hour({local("arrived_at")})::INT AS local_hour
    FROM prediction_log)
GROUP BY ROLLUP (local_date, linename, local_hour) HAVING count(*) > 0"""
