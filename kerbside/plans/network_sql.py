"""DuckDB SQL equivalents of the queries in :mod:`kerbside.plans.network`."""

from kerbside.plans.shared_sql import (
    IS_COMPLETE,
    NOON,
    RUNS,
    nearest_rank_percentile,
    elapsed_seconds,
)

_ORIGIN = """(
    SELECT stationname AS origin FROM prediction_log WHERE stationname IS NOT NULL
    GROUP BY stationname ORDER BY count(DISTINCT linename) DESC, stationname LIMIT 1)"""

_LINKS = f"""(
    SELECT source, target, {nearest_rank_percentile("seconds", 50)} AS cost
    FROM (
        SELECT lag(stationname) OVER fragment AS source, stationname AS target,
            floor({elapsed_seconds("lag(expectedarrival) OVER fragment", "expectedarrival")})::BIGINT AS seconds
        FROM (
            SELECT DISTINCT linename, vehicleid, timestamp_fetch, expectedarrival, stationname
            FROM prediction_log WHERE {IS_COMPLETE})
        WINDOW fragment AS (PARTITION BY linename, vehicleid, timestamp_fetch ORDER BY expectedarrival, stationname))
    WHERE source != target GROUP BY source, target)"""


def _min_labels_sql(seed_sql: str, candidates_sql: str) -> str:
    """Build the recursive CTE ``best``, which holds the minimum label per station.

    Labels start from ``seed_sql``. Each iteration runs ``candidates_sql`` on the labels updated in the
    previous iteration, until no label decreases.
    """
    return f"""best(stationname, label) USING KEY (stationname) AS (
    {seed_sql}
    UNION ALL
    SELECT offer.stationname, min(offer.label)
    FROM ({candidates_sql}) AS offer(stationname, label) LEFT JOIN recurring.best AS known USING (stationname)
    WHERE known.label IS NULL OR offer.label < known.label GROUP BY offer.stationname)"""


_COMPONENT_LABELS_CTE = _min_labels_sql(
    f"SELECT DISTINCT stationname, stationname FROM prediction_log WHERE {IS_COMPLETE}",
    "SELECT target, label FROM best JOIN both_ways ON source = stationname",
)
NETWORK_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED {_LINKS},
both_ways AS MATERIALIZED (SELECT source, target FROM links UNION SELECT target, source FROM links),
{_COMPONENT_LABELS_CTE}
SELECT stationname, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM best"""

_MIN_SECONDS_CTE = _min_labels_sql(
    "SELECT origin, 0::BIGINT FROM hub",
    "SELECT target, label + cost FROM best JOIN links ON source = stationname",
)
FASTEST_JOURNEYS = f"""
WITH RECURSIVE links AS MATERIALIZED {_LINKS}, hub AS {_ORIGIN}, {_MIN_SECONDS_CTE}
SELECT stationname, (SELECT origin FROM hub) AS origin, label AS journey_seconds FROM best"""

_MIN_RIDES_CTE = _min_labels_sql(
    "SELECT origin, 0 FROM hub",
    """SELECT stationname, label + 1
    FROM (SELECT DISTINCT linename, label FROM best JOIN served USING (stationname)) JOIN served USING (linename)""",
)
FEWEST_RIDES = f"""
WITH RECURSIVE served AS MATERIALIZED (
    SELECT DISTINCT linename, stationname FROM prediction_log WHERE linename IS NOT NULL AND stationname IS NOT NULL),
hub AS {_ORIGIN}, {_MIN_RIDES_CTE}
SELECT stationname, (SELECT origin FROM hub) AS origin, label AS rides
FROM (SELECT DISTINCT stationname FROM served) LEFT JOIN best USING (stationname)"""

_EARLIEST_TIMES_CTE = _min_labels_sql(
    f"SELECT origin, {NOON} FROM hub",
    "SELECT to_station, arrival FROM best JOIN runs ON from_station = stationname AND departure >= label",
)
EARLIEST_ARRIVALS = f"""
WITH RECURSIVE runs AS MATERIALIZED {RUNS}, hub AS {_ORIGIN}, {_EARLIEST_TIMES_CTE}
SELECT stationname, (SELECT origin FROM hub) AS origin, label AS earliest_arrival FROM best"""
