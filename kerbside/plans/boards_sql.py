"""DuckDB SQL equivalents of the queries in :mod:`kerbside.plans.boards`."""

from collections.abc import Callable

from kerbside.plans.shared_sql import (
    APPROACH_KEY,
    ARRIVALS,
    SNAPSHOT_AT,
    TRUNCATE_TO_MAX_LENGTHS,
    FIELDS,
    IS_COMPLETE,
    NOON,
    SIGHTINGS,
    EXCEEDS_MAX_LENGTH,
    IS_TRACKED_LINE,
    admitted_between_sweeps,
    clean_raw_log,
    elapsed_seconds,
    deduplicate_keep_first,
    local,
)

_ANY_LINE = "linename IS NOT NULL"
_BOARD_COLUMNS = f"""{APPROACH_KEY}, timetostation, CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards,
    destinationname, {local("expectedarrival")} AS expectedarrival"""


def _board_rows_sql(
    relation: str,
    as_of: str,
    tiebreaker: str,
    line_filter: str,
    clock: Callable[[str], str] = local,
) -> str:
    return f"""(
    SELECT * FROM {relation} WHERE {line_filter} AND {clock("timetolive")} > {clock(as_of)} AND timetostation < 5
    QUALIFY row_number() OVER (
        PARTITION BY {APPROACH_KEY} ORDER BY {clock("timestamp_fetch")} DESC NULLS FIRST, {tiebreaker} DESC) = 1)"""


def _board_replay_sql(as_of: str) -> str:
    log_snapshot = f"(SELECT * FROM prediction_log WHERE arrived_at <= {as_of})"
    return _board_rows_sql(
        deduplicate_keep_first(log_snapshot, "log_id"), as_of, "log_id", _ANY_LINE
    )


LIVE_BOARD = f"SELECT {_BOARD_COLUMNS} FROM {_board_rows_sql('stored_arrivals', SNAPSHOT_AT, 'row_id', IS_TRACKED_LINE)}"

FEED_TO_BOARD = f"""
WITH fitting AS MATERIALIZED (
    SELECT * {TRUNCATE_TO_MAX_LENGTHS} FROM {clean_raw_log("raw_messages")} WHERE arrived_at <= {SNAPSHOT_AT} AND NOT {EXCEEDS_MAX_LENGTH}),
remaining AS (
    SELECT * FROM {admitted_between_sweeps("fitting", "arrived_at, msg_offset, element_index")}
    WHERE swept_at IS NULL OR swept_at > {SNAPSHOT_AT})
SELECT {_BOARD_COLUMNS} FROM {_board_rows_sql("remaining", SNAPSHOT_AT, "position", IS_TRACKED_LINE)}"""

NETWORK_BOARD_BY_INSTANT = f"""
SELECT {_BOARD_COLUMNS} FROM {_board_rows_sql("stored_arrivals", SNAPSHOT_AT, "row_id", _ANY_LINE, clock=str)}"""

BOARD_EXPORT = f"""
SELECT linename AS bus_line, vehicleid AS bus_id, stationname AS next_stop, timetostation AS arriving_in,
    expectedarrival AS expected_arrival_time, towards AS direction, destinationname AS destination
FROM ({LIVE_BOARD})"""

BOARD_REPLAY = f"SELECT {_BOARD_COLUMNS}, log_id FROM {_board_replay_sql(NOON)}"

BOARD_CHANGES = f"""
WITH a AS ({BOARD_REPLAY}),
b AS (SELECT {_BOARD_COLUMNS}, log_id FROM {_board_replay_sql(f"{NOON} + INTERVAL 30 SECOND")})
SELECT coalesce(a.linename, b.linename) AS linename, coalesce(a.vehicleid, b.vehicleid) AS vehicleid,
    coalesce(a.stationname, b.stationname) AS stationname,
    CASE WHEN a.log_id IS NULL THEN 'added' WHEN b.log_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.timetostation AS old_minutes, b.timetostation AS new_minutes,
    a.expectedarrival AS old_expected, b.expectedarrival AS new_expected
FROM a FULL JOIN b ON a.linename = b.linename AND a.vehicleid IS NOT DISTINCT FROM b.vehicleid
    AND a.stationname IS NOT DISTINCT FROM b.stationname
WHERE a.timetostation IS DISTINCT FROM b.timetostation OR a.expectedarrival IS DISTINCT FROM b.expectedarrival
    OR a.towards IS DISTINCT FROM b.towards OR a.destinationname IS DISTINCT FROM b.destinationname"""

STALE_BOARD_ROWS = f"""
WITH newest AS (
    SELECT * FROM prediction_log
    WHERE arrived_at <= {NOON} AND timestamp_fetch IS NOT NULL AND timetostation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY timestamp_fetch DESC, log_id DESC) = 1)
SELECT shown.log_id AS shown_log_id, {APPROACH_KEY}, shown.timetostation AS shown_minutes,
    newest.log_id AS newest_log_id, newest.timetostation AS newest_minutes,
    {elapsed_seconds("shown.timestamp_fetch", "newest.timestamp_fetch")} AS behind_seconds
FROM {_board_replay_sql(NOON)} AS shown JOIN newest USING ({APPROACH_KEY})
WHERE newest.timestamp_fetch > shown.timestamp_fetch AND newest.timetostation != shown.timetostation"""

# The board can only change at a refresh where a row becomes eligible or ineligible.
BOARD_REFRESH_HISTORY = f"""
WITH eligible AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {APPROACH_KEY}) AS approach,
        time_bucket(INTERVAL 15 SECOND, arrived_at + INTERVAL 14999999 MICROSECOND) AS since,
        time_bucket(INTERVAL 15 SECOND, timetolive + INTERVAL 14999999 MICROSECOND) AS until
    FROM {deduplicate_keep_first("prediction_log", "log_id")}
    WHERE {_ANY_LINE} AND timetostation < 5 AND timetolive IS NOT NULL),
spans AS (
    SELECT *, lead(refresh) OVER along - INTERVAL 15 SECOND AS through, row_number() OVER along AS span_no
    FROM (SELECT approach, since AS refresh FROM eligible UNION SELECT approach, until FROM eligible)
    WINDOW along AS (PARTITION BY approach ORDER BY refresh)),
shown AS (
    SELECT * FROM spans JOIN eligible USING (approach) WHERE arrived_at <= refresh AND timetolive > refresh
    QUALIFY row_number() OVER (
        PARTITION BY approach, refresh ORDER BY timestamp_fetch DESC NULLS FIRST, log_id DESC) = 1)
SELECT log_id, min(refresh) AS first_refresh, max(through) AS last_refresh, {APPROACH_KEY}, timetostation
FROM (SELECT *, span_no - row_number() OVER (PARTITION BY log_id ORDER BY refresh) AS run FROM shown)
GROUP BY log_id, run, {APPROACH_KEY}, timetostation"""

BOARD_NOTICE = f"""
WITH runs AS (
    SELECT visit_id, first_refresh, last_refresh, timetostation
    FROM ({BOARD_REFRESH_HISTORY}) JOIN (SELECT log_id, visit_id FROM {SIGHTINGS}) USING (log_id)),
counted AS (
    SELECT *, {elapsed_seconds("first_refresh", "last_refresh")} / 15 + 1 AS refreshes,
        CASE WHEN first_refresh <= arrival
            THEN floor({elapsed_seconds("first_refresh", "least(last_refresh, arrival)")} / 15) + 1 ELSE 0 END AS in_time
    FROM {ARRIVALS} LEFT JOIN runs USING (visit_id))
SELECT visit_id, {APPROACH_KEY}, arrival, sum(in_time)::BIGINT AS refreshes_before,
    coalesce(sum(refreshes - in_time), 0)::BIGINT AS refreshes_after,
    {elapsed_seconds("min(first_refresh) FILTER (in_time > 0)", "arrival")} AS notice_seconds,
    arg_min(timetostation, first_refresh) FILTER (in_time > 0) AS first_minutes
FROM counted GROUP BY visit_id, {APPROACH_KEY}, arrival"""

_UPCOMING_ARRIVALS = f"""(
    SELECT * FROM stored_arrivals WHERE {IS_COMPLETE} AND timetolive > {SNAPSHOT_AT}
    QUALIFY row_number() OVER (PARTITION BY {APPROACH_KEY} ORDER BY timestamp_fetch DESC, row_id DESC) = 1
        AND expectedarrival >= {SNAPSHOT_AT})"""

STATION_NEXT_ARRIVALS = f"""
SELECT stationname, (row_number() OVER (PARTITION BY stationname ORDER BY expectedarrival, row_id))::INT AS slot,
    linename, vehicleid, destinationname, expectedarrival,
    floor({elapsed_seconds(SNAPSHOT_AT, "expectedarrival")} / 60)::BIGINT AS wait_minutes
FROM {_UPCOMING_ARRIVALS} QUALIFY slot <= 3"""

VEHICLE_UPCOMING_STOPS = f"""
SELECT linename, vehicleid, first(stationname ORDER BY expectedarrival, row_id) AS next_station,
    min(expectedarrival) AS next_arrival, first(destinationname ORDER BY expectedarrival, row_id) AS destinationname,
    list(stationname ORDER BY expectedarrival, row_id) AS stations_ahead
FROM {_UPCOMING_ARRIVALS} GROUP BY linename, vehicleid"""

RECENT_FIRST = f"""
SELECT row_id, row_number() OVER (ORDER BY timestamp_fetch DESC NULLS FIRST, row_id DESC) AS sort_position, {FIELDS}
FROM (
    SELECT * REPLACE ({local("expectedarrival")} AS expectedarrival, {local("timestamp_fetch")} AS timestamp_fetch,
        {local("timetolive")} AS timetolive)
    FROM stored_arrivals)"""

CLOCK_CHANGE_AUDIT = f"""
SELECT row_id, linename, timetolive, {local("timetolive")} AS timetolive_local,
    CASE WHEN timetolive_local > {local(SNAPSHOT_AT)} THEN 'live'
        WHEN timetolive_local < {local(SNAPSHOT_AT)} THEN 'expired' ELSE 'edge' END AS wall_state,
    CASE WHEN timetolive > {SNAPSHOT_AT} THEN 'live'
        WHEN timetolive < {SNAPSHOT_AT} THEN 'expired' ELSE 'edge' END AS instant_state
FROM stored_arrivals WHERE wall_state != instant_state"""
