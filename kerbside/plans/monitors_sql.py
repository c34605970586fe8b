"""DuckDB SQL that reproduces the final output of the queries in :mod:`kerbside.plans.monitors`."""

from kerbside.plans.shared_sql import (
    APPROACH_KEY,
    FIELDS,
    HAS_APPROACH_KEY,
    IS_COMPLETE,
    UNIQUE_KEY,
    admitted_between_sweeps,
    elapsed_seconds,
)

STORE_WITH_SWEEPS = f"""
SELECT log_id, {UNIQUE_KEY}, arrived_at, swept_at FROM {admitted_between_sweeps("prediction_log", "arrived_at, log_id")}"""

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT {FIELDS} FROM prediction_log"

STREAM_LATEST_PREDICTION = f"""
SELECT log_id, {FIELDS} FROM prediction_log WHERE {HAS_APPROACH_KEY} AND timestamp_fetch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY timestamp_fetch DESC, log_id DESC) = 1"""

STREAM_LINE_ACTIVITY = """
SELECT linename, window_start, count(*) AS predictions, count(*) FILTER (timetostation < 5) AS due_soon,
    count(*) FILTER (arrived_at > timestamp_fetch + INTERVAL 300 SECOND) AS late_rows
FROM (
    SELECT *, date_trunc('minute', timestamp_fetch) - to_minutes(unnest(range(5))) AS window_start
    FROM prediction_log WHERE linename IS NOT NULL AND timestamp_fetch IS NOT NULL)
GROUP BY ALL"""

STREAM_VEHICLE_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(timestamp_fetch > INTERVAL 1200 SECOND + lag(timestamp_fetch)
        OVER (PARTITION BY vehicleid ORDER BY timestamp_fetch), true) AS opens
    FROM prediction_log WHERE vehicleid != '' AND timestamp_fetch IS NOT NULL)
SELECT vehicleid, min(timestamp_fetch) AS session_start, max(timestamp_fetch) AS session_end,
    count(*) AS predictions, count(DISTINCT stationname) AS stations
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vehicleid ORDER BY timestamp_fetch) AS session_no FROM marked)
GROUP BY vehicleid, session_no"""

STREAM_DUE_ALERTS = f"""
WITH RECURSIVE due AS MATERIALIZED (
    SELECT * FROM prediction_log WHERE {HAS_APPROACH_KEY} AND timetostation < 5 AND timetolive > arrived_at),
alerts AS (
    SELECT {APPROACH_KEY}, min(arrived_at) AS arrived_at FROM due GROUP BY ALL
    UNION ALL
    SELECT {APPROACH_KEY}, min(due.arrived_at) FROM alerts JOIN due USING ({APPROACH_KEY})
    WHERE due.arrived_at > alerts.arrived_at + INTERVAL 600 SECOND GROUP BY ALL)
SELECT log_id, arrived_at, {APPROACH_KEY}, timetostation, expectedarrival
FROM due JOIN alerts USING ({APPROACH_KEY}, arrived_at)
QUALIFY log_id = min(log_id) OVER (PARTITION BY {APPROACH_KEY}, arrived_at)"""

STREAM_DELAY_ALERTS = f"""
WITH counted AS (
    SELECT * FROM prediction_log WHERE {IS_COMPLETE}
    QUALIFY coalesce(timestamp_fetch > max(timestamp_fetch) OVER (
        PARTITION BY {APPROACH_KEY} ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT log_id, {APPROACH_KEY}, timestamp_fetch, lag(expectedarrival) OVER in_turn AS old_expected,
    expectedarrival AS new_expected
FROM counted WINDOW in_turn AS (PARTITION BY {APPROACH_KEY} ORDER BY log_id)
QUALIFY timestamp_fetch <= lag(timestamp_fetch) OVER in_turn + INTERVAL 300 SECOND
    AND new_expected >= old_expected + INTERVAL 120 SECOND"""

STREAM_SILENT_LINES = """
SELECT linename, arrived_at AS silent_from,
    lead(arrived_at) OVER (PARTITION BY linename ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT linename, arrived_at FROM prediction_log WHERE linename IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM prediction_log)) > silent_from + INTERVAL 90 SECOND"""

STREAM_COUNTDOWN_CHECK = f"""
SELECT *, {elapsed_seconds("announced_at", "due_at")} AS waited_seconds
FROM (
    SELECT log_id, {APPROACH_KEY}, timestamp_fetch AS announced_at, (
        SELECT min(due.timestamp_fetch) FROM prediction_log AS due
        WHERE due.linename = own.linename AND due.vehicleid = own.vehicleid AND due.stationname = own.stationname
            AND due.timetostation <= 0 AND due.timestamp_fetch > own.timestamp_fetch
            AND due.timestamp_fetch <= own.timestamp_fetch + INTERVAL 900 SECOND) AS due_at
    FROM prediction_log AS own WHERE {HAS_APPROACH_KEY} AND timestamp_fetch IS NOT NULL AND timetostation = 4)"""
