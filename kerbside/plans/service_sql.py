"""DuckDB SQL reference queries for :mod:`kerbside.plans.service`."""

from kerbside.plans.shared_sql import (
    APPROACH_KEY,
    ARRIVALS,
    RUNS,
    SIGHTINGS,
    VISITS,
    nearest_rank_percentile,
    elapsed_seconds,
    local,
)

_VISIT_WINDOW = "(PARTITION BY visit_id ORDER BY timestamp_fetch, log_id)"

STOP_VISITS = f"SELECT * FROM {VISITS}"

PREDICTION_ERRORS = f"""
SELECT log_id, visit_id, seen.linename, timetostation, {elapsed_seconds("expectedarrival", "arrival")} AS error_seconds
FROM {SIGHTINGS} AS seen JOIN {ARRIVALS} USING (visit_id) WHERE timetostation IS NOT NULL"""

PREDICTION_ACCURACY = f"""
SELECT linename, timetostation, count(*) AS predictions, avg(error_seconds) AS mean_error,
    avg(abs(error_seconds)) AS mean_abs_error, {nearest_rank_percentile("abs(error_seconds)", 90)} AS p90_abs_error
FROM ({PREDICTION_ERRORS}) GROUP BY linename, timetostation"""

VANISHED_PREDICTIONS = f"""
WITH seen AS {SIGHTINGS}, reports AS (SELECT DISTINCT linename, timestamp_fetch FROM seen)
SELECT visit_id, {APPROACH_KEY}, last_fetch, last_expected,
    visit_id IN (SELECT visit_id FROM seen WHERE timetostation < 5) AS was_due
FROM {VISITS} AS visit
WHERE NOT reached AND EXISTS (
    SELECT * FROM reports WHERE reports.linename = visit.linename
        AND timestamp_fetch BETWEEN last_fetch + INTERVAL 60 SECOND AND last_fetch + INTERVAL 300 SECOND)"""

PREDICTION_VERSIONS = f"""
WITH marked AS (
    SELECT *, expectedarrival IS DISTINCT FROM lag(expectedarrival) OVER {_VISIT_WINDOW} AS is_new FROM {SIGHTINGS}),
numbered AS (SELECT *, (sum(is_new::INT) OVER {_VISIT_WINDOW})::INT AS version_no FROM marked)
SELECT visit_id, version_no, {APPROACH_KEY}, expectedarrival, min(timestamp_fetch) AS valid_from,
    lead(min(timestamp_fetch)) OVER versions AS valid_to, count(*) AS predictions,
    {elapsed_seconds("lag(expectedarrival) OVER versions", "expectedarrival")} AS shift_seconds
FROM numbered GROUP BY visit_id, version_no, {APPROACH_KEY}, expectedarrival
WINDOW versions AS (PARTITION BY visit_id ORDER BY version_no)"""

DESTINATION_CHANGES = f"""
SELECT linename, vehicleid, timestamp_fetch AS changed_at, old_destination, destinationname AS new_destination,
    count(DISTINCT stationname) AS stations
FROM (SELECT *, lag(destinationname) OVER {_VISIT_WINDOW} AS old_destination FROM {SIGHTINGS} WHERE destinationname != '')
WHERE destinationname != old_destination GROUP BY ALL"""

VEHICLE_TRIPS = f"""
WITH marked AS (
    SELECT *, coalesce(destinationname != lag(destinationname) OVER drive
        OR arrival > lag(arrival) OVER drive + INTERVAL 600 SECOND, true) AS opens
    FROM {ARRIVALS} WHERE destinationname IS NOT NULL
    WINDOW drive AS (PARTITION BY linename, vehicleid ORDER BY arrival, visit_id))
SELECT first(visit_id ORDER BY arrival, visit_id) AS trip_id, linename, vehicleid, destinationname,
    min(arrival) AS started_at, max(arrival) AS ended_at, list(stationname ORDER BY arrival, visit_id) AS stations
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY linename, vehicleid ORDER BY arrival, visit_id) AS trip FROM marked)
GROUP BY linename, vehicleid, destinationname, trip"""

HEADWAYS = f"""
SELECT visit_id, linename, stationname, destinationname, vehicleid, lag(vehicleid) OVER stop AS previous_vehicleid,
    arrival, {elapsed_seconds("lag(arrival) OVER stop", "arrival")} AS headway_seconds
FROM {ARRIVALS} WHERE destinationname IS NOT NULL
WINDOW stop AS (PARTITION BY linename, stationname, destinationname ORDER BY arrival, visit_id)
QUALIFY headway_seconds <= 1800"""

LINE_WAITING_TIMES = f"""
SELECT linename, hour({local("arrival")})::INT AS local_hour, count(*) AS gaps, avg(headway_seconds) AS mean_headway,
    max(headway_seconds) AS max_headway, sum(headway_seconds ** 2) / nullif(2 * sum(headway_seconds), 0) AS mean_wait
FROM ({HEADWAYS}) GROUP BY ALL"""

BUNCHED_VEHICLES = f"""
SELECT linename, {local("arrival")}::DATE AS service_date, least(vehicleid, previous_vehicleid) AS vehicle_a,
    greatest(vehicleid, previous_vehicleid) AS vehicle_b, count(DISTINCT stationname) AS stations,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival, min(headway_seconds) AS min_headway
FROM ({HEADWAYS}) WHERE headway_seconds <= 120 AND vehicleid != previous_vehicleid
GROUP BY ALL HAVING stations >= 3"""

LINK_TRAVEL_TIMES = f"""
SELECT from_station, to_station, count(*) AS runs, count(DISTINCT linename) AS line_count,
    {nearest_rank_percentile("run_seconds", 50)} AS median_seconds, {nearest_rank_percentile("run_seconds", 90)} AS p90_seconds
FROM {RUNS} GROUP BY from_station, to_station"""

SLOW_RUNS = f"""
WITH runs AS {RUNS}, links AS ({LINK_TRAVEL_TIMES})
SELECT visit_id, linename, vehicleid, from_station, to_station, arrival, run_seconds, median_seconds
FROM runs JOIN links USING (from_station, to_station) WHERE run_seconds > 2 * median_seconds"""

TRANSFER_WAITS = f"""
WITH arrivals AS {ARRIVALS}
SELECT own.visit_id, own.stationname, own.linename, own.arrival, other.visit_id AS next_visit_id,
    other.linename AS next_linename, {elapsed_seconds("own.arrival", "other.arrival")} AS wait_seconds
FROM arrivals AS own LEFT JOIN arrivals AS other
    ON other.stationname = own.stationname AND other.linename != own.linename
    AND other.arrival BETWEEN own.arrival + INTERVAL 60 SECOND AND own.arrival + INTERVAL 1800 SECOND
QUALIFY row_number() OVER (PARTITION BY own.visit_id ORDER BY other.arrival, other.visit_id) = 1"""

DAILY_LINE_REPORT = f"""
SELECT linename, {local("last_fetch")}::DATE AS service_date, count(*) AS visits,
    count(DISTINCT vehicleid) AS vehicles, count(*) FILTER (reached) AS reached,
    count(*) FILTER (visit_id IN (SELECT visit_id FROM ({VANISHED_PREDICTIONS}))) AS vanished,
    count(*) FILTER (visit_id IN (SELECT trip_id FROM ({VEHICLE_TRIPS}))) AS trips,
    sum(headway_seconds ** 2) / nullif(2 * sum(headway_seconds), 0) AS mean_wait,
    sum(abs_errors) / sum(scored) AS mean_abs_error
FROM {VISITS}
LEFT JOIN (SELECT visit_id, headway_seconds FROM ({HEADWAYS})) USING (visit_id)
LEFT JOIN (
    SELECT visit_id, count(*) AS scored, sum(abs(error_seconds)) AS abs_errors FROM ({PREDICTION_ERRORS}) GROUP BY ALL
) USING (visit_id)
GROUP BY linename, service_date"""
