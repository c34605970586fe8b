"""DuckDB SQL reference queries for :mod:`kerbside.plans.stages`."""

from kerbside.plans.boards_sql import LIVE_BOARD
from kerbside.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    APPROACH_KEY,
    SNAPSHOT_AT,
    FIELDS,
    EXCEEDS_MAX_LENGTH,
    IS_TRACKED_LINE,
    admitted_between_sweeps,
    clean_raw_log,
    explode_raw_log,
    local,
)

_ISO_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S.%gZ'"

PAYLOAD_PARSE = f"""
SELECT msg_offset, count(element_index)::INT AS predictions
FROM raw_messages LEFT JOIN {explode_raw_log("raw_messages")} USING (msg_offset) GROUP BY msg_offset"""

PAYLOAD_EXPLODE = (
    f"SELECT msg_offset, element_index, {FIELDS} FROM {explode_raw_log('raw_messages')}"
)

CLEAN_TIMES = f"""
SELECT msg_offset, element_index, expectedarrival, timestamp_fetch, timetolive FROM {clean_raw_log("raw_messages")}"""

MINUTES_TO_STATION = f"""
SELECT msg_offset, element_index, timetostation AS seconds_to_station, trunc(timetostation / 60)::INT AS timetostation
FROM {explode_raw_log("raw_messages")}"""

CLEAN_ENCODE = f"""
SELECT msg_offset, element_index, json_object(
    'vehicleId', vehicleid, 'lineName', linename, 'stationName', stationname, 'destinationName', destinationname,
    'timeToStation', timetostation, 'expectedArrival', strftime(expectedarrival, {_ISO_TIMESTAMP_FORMAT}),
    'timestamp', strftime(timestamp_fetch, {_ISO_TIMESTAMP_FORMAT}), 'towards', towards,
    'timeToLive', strftime(timetolive, {_ISO_TIMESTAMP_FORMAT}))::VARCHAR AS payload_text
FROM {clean_raw_log("raw_messages")}"""

CLEAN_DECODE = f"SELECT msg_offset, {FIELDS} FROM {ACCEPTED_MESSAGES}"

LENGTH_QUARANTINE = f"SELECT * FROM prediction_log WHERE {EXCEEDS_MAX_LENGTH}"

ADMIT_WITH_READMISSION = f"""
SELECT log_id, arrived_at, {FIELDS}, swept_at FROM {admitted_between_sweeps("prediction_log", "arrived_at, log_id")}"""

LOCAL_TIMES = f"""
SELECT row_id, {local("expectedarrival")} AS expectedarrival, {local("timestamp_fetch")} AS timestamp_fetch,
    {local("timetolive")} AS timetolive
FROM stored_arrivals"""

DIRECTION_LABEL = "SELECT row_id, CASE WHEN towards = 'null' THEN '-' ELSE towards END AS towards FROM stored_arrivals"

LINE_FILTER = f"SELECT * FROM stored_arrivals WHERE {IS_TRACKED_LINE}"

ARRIVING_SOON = "SELECT * FROM stored_arrivals WHERE timetostation < 5"

NOT_EXPIRED = (
    f"SELECT * FROM stored_arrivals WHERE {local('timetolive')} > {local(SNAPSHOT_AT)}"
)

EXPIRED_ROWS = (
    f"SELECT * FROM stored_arrivals WHERE {local('timetolive')} < {local(SNAPSHOT_AT)}"
)

LATEST_PER_STOP = f"""
SELECT * FROM stored_arrivals
QUALIFY row_number() OVER (
    PARTITION BY {APPROACH_KEY} ORDER BY {local("timestamp_fetch")} DESC NULLS FIRST, row_id DESC) = 1"""

LIVE_BOARD_DISPLAY = f"""
SELECT linename AS "Bus Line", vehicleid AS "Bus ID", stationname AS "Next Stop", timetostation AS "Arriving in",
    expectedarrival AS "Expected Arrival Time", towards AS "Direction", destinationname AS "Destination"
FROM ({LIVE_BOARD})"""
