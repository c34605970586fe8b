"""DuckDB SQL fragments shared by the reference queries.

The SQL favours readability over scalability and deliberately duplicates the library's constants,
so that it is an independent implementation of each rule.
"""

NOON = "TIMESTAMP '2024-10-25 12:00:00'"
SNAPSHOT_AT = "TIMESTAMP '2024-10-27 01:05:00'"
IS_TRACKED_LINE = "linename IN ('8', '12', '25', '38', '73')"

FIELDS = (
    "vehicleid, linename, stationname, destinationname, timetostation, "
    "expectedarrival, timestamp_fetch, towards, timetolive"
)
APPROACH_KEY = "linename, vehicleid, stationname"
HAS_APPROACH_KEY = (
    "linename IS NOT NULL AND vehicleid IS NOT NULL AND stationname IS NOT NULL"
)
IS_COMPLETE = f"{HAS_APPROACH_KEY} AND timestamp_fetch IS NOT NULL AND expectedarrival IS NOT NULL"
UNIQUE_KEY = "vehicleid, stationname, expectedarrival"
HAS_NULL_KEY = "(vehicleid IS NULL OR stationname IS NULL OR expectedarrival IS NULL)"

MAX_LENGTHS = {
    "vehicleid": 50,
    "linename": 50,
    "stationname": 100,
    "destinationname": 100,
    "towards": 150,
}
EXCEEDS_MAX_LENGTH = "coalesce({}, false)".format(
    " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in MAX_LENGTHS.items())
)
TRUNCATE_TO_MAX_LENGTHS = "REPLACE ({})".format(
    ", ".join(f"left({c}, {n}) AS {c}" for c, n in MAX_LENGTHS.items())
)

POLLS = """(
    SELECT *, NOT (answered AND valid) AS failed,
        CASE WHEN answered AND valid THEN
            CASE WHEN json_type(response_body) = 'ARRAY' THEN json_array_length(response_body)::INT END
        END AS element_count
    FROM (
        SELECT DISTINCT *, coalesce(http_status NOT BETWEEN 400 AND 599, false) AS answered,
            coalesce(json_valid(response_body), false) AS valid
        FROM poll_responses))"""


def local(time: str) -> str:
    """Return SQL that converts a UTC timestamp to local time."""
    return f"(({time}) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/London')"


def elapsed_seconds(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, including fractions."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def nearest_rank_percentile(expr: str, percent: int) -> str:
    """Return a SQL aggregate for the value at rank ceil(percent * n / 100) among n non-null values."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percent} + 99) // 100]"


def documents(log_table: str) -> str:
    """Return a subquery that parses each payload into a JSON ``document`` column, null if invalid."""
    return f"(SELECT *, CASE WHEN json_valid(decode(payload)) THEN decode(payload)::JSON END AS document FROM {log_table})"


def members(document: str) -> str:
    """Return a select list of the nine prediction fields in a JSON object, leaving timestamps as strings."""
    return f"""
        {document} ->> 'vehicleId' AS vehicleid, {document} ->> 'lineName' AS linename,
        {document} ->> 'stationName' AS stationname, {document} ->> 'destinationName' AS destinationname,
        CASE WHEN json_type({document}, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
            THEN try_cast({document} ->> 'timeToStation' AS INT) END AS timetostation,
        {document} ->> 'expectedArrival' AS expectedarrival, {document} ->> 'timestamp' AS timestamp_fetch,
        {document} ->> 'towards' AS towards, {document} ->> 'timeToLive' AS timetolive"""


def explode_raw_log(log_table: str) -> str:
    """Return a subquery that explodes a raw log into one uncleaned row per prediction."""
    return f"""(
    SELECT msg_offset, arrived_at, element_index::INT AS element_index, {members("element")}
    FROM (
        SELECT msg_offset, arrived_at, unnest(elements) AS element, unnest(range(len(elements))) AS element_index
        FROM (
            SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                WHEN 'OBJECT' THEN [document] END AS elements
            FROM {documents(log_table)})
        WHERE len([e FOR e IN elements IF json_type(e) NOT IN ('OBJECT', 'NULL')]) = 0))"""


def _parse_utc_timestamp(column: str) -> str:
    without_z = f"replace({column}, 'Z', '')"
    with_offset = f"CASE WHEN regexp_matches({without_z}, 'T.*[+-]') THEN {without_z} ELSE {without_z} || '+00:00' END"
    return f"date_trunc('millisecond', try_cast({with_offset} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS {column}"


def clean_raw_log(log_table: str) -> str:
    """Return a subquery that parses a raw log into one typed row per prediction."""
    return f"""(
    SELECT * REPLACE (trunc(timetostation / 60)::INT AS timetostation,
        {_parse_utc_timestamp("expectedarrival")}, {_parse_utc_timestamp("timestamp_fetch")}, {_parse_utc_timestamp("timetolive")})
    FROM {explode_raw_log(log_table)})"""


def _parse_naive_timestamp(column: str) -> str:
    return f"try_cast(regexp_replace({column}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP)"


_TIME_COLUMNS = ("expectedarrival", "timestamp_fetch", "timetolive")
_CLEAN_OBJECTS = f"(SELECT msg_offset, arrived_at, document, {members('document')} FROM {documents('clean_messages')})"
_CHECKS = [
    ("payload", "not_object", "NULL", "json_type(document) IS DISTINCT FROM 'OBJECT'"),
    (
        "timetostation",
        "bad_integer",
        "NULL",
        "timetostation IS NULL AND (document ->> 'timeToStation') IS NOT NULL",
    ),
    *(
        (
            c,
            "bad_time",
            "NULL",
            f"{c} IS NOT NULL AND {_parse_naive_timestamp(c)} IS NULL",
        )
        for c in _TIME_COLUMNS
    ),
    *(
        (c, "too_long", f"length(rtrim({c}, ' '))", f"length(rtrim({c}, ' ')) > {n}")
        for c, n in MAX_LENGTHS.items()
    ),
]
VALIDATION_ERRORS = f"WITH objects AS {_CLEAN_OBJECTS}\n" + "\nUNION ALL ".join(
    f"SELECT msg_offset, '{name}' AS field_name, '{reason}' AS reason, {length}::INT AS text_length "
    f"FROM objects WHERE {error_condition}"
    for name, reason, length, error_condition in _CHECKS
)
TRUNCATED_MESSAGES = f"""(
    SELECT * REPLACE ({", ".join(f"{_parse_naive_timestamp(c)} AS {c}" for c in _TIME_COLUMNS)})
    FROM (SELECT * {TRUNCATE_TO_MAX_LENGTHS} FROM {_CLEAN_OBJECTS}))"""
ACCEPTED_MESSAGES = f"(SELECT * FROM {TRUNCATED_MESSAGES} ANTI JOIN ({VALIDATION_ERRORS}) USING (msg_offset))"


def deduplicate_keep_first(relation: str, order_by: str) -> str:
    """Return a subquery that keeps the first row per unique key, plus all rows with a null key column."""
    return f"(SELECT * FROM {relation} QUALIFY {HAS_NULL_KEY} OR row_number() OVER (PARTITION BY {UNIQUE_KEY} ORDER BY {order_by}) = 1)"


def admitted_between_sweeps(relation: str, order_by: str) -> str:
    """Return a subquery of the rows inserted into a table with an expiry sweep every 300 seconds.

    Adds ``swept_at`` and ``position``. Each row's ``swept_at`` is searched for in a three-hour window
    starting at its arrival or one hour before its time to live, whichever is later.
    """
    return f"""(
    WITH RECURSIVE
    lives AS (SELECT DISTINCT arrived_at, timetolive FROM {relation} WHERE timetolive IS NOT NULL),
    tries AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, greatest(arrived_at, timetolive - INTERVAL 1 HOUR))
            + to_minutes(5 * unnest(range(1, 37))) AS sweep
        FROM lives),
    sweeps AS (
        SELECT arrived_at, timetolive, min(sweep) AS swept_at
        FROM tries WHERE {local("sweep")} > {local("timetolive")} GROUP BY ALL),
    offered AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS position
        FROM {relation} LEFT JOIN sweeps USING (arrived_at, timetolive)),
    holders AS (
        SELECT {UNIQUE_KEY}, min(position) AS position FROM offered WHERE NOT {HAS_NULL_KEY} GROUP BY ALL
        UNION ALL
        SELECT {UNIQUE_KEY}, min(later.position)
        FROM (SELECT offered.* FROM holders JOIN offered USING (position)) AS holder
        JOIN offered AS later USING ({UNIQUE_KEY})
        WHERE later.arrived_at >= holder.swept_at GROUP BY ALL)
    SELECT * FROM offered WHERE {HAS_NULL_KEY} OR position IN (SELECT position FROM holders))"""


def with_visit_id(relation: str) -> str:
    """Return a subquery that drops incomplete rows and sessionises the rest, adding ``visit_id``."""
    return f"""(
    SELECT * EXCLUDE (opens), last_value(CASE WHEN opens THEN log_id END IGNORE NULLS)
        OVER (PARTITION BY {APPROACH_KEY} ORDER BY timestamp_fetch, log_id) AS visit_id
    FROM (
        SELECT *, coalesce(timestamp_fetch > INTERVAL 300 SECOND + lag(timestamp_fetch)
            OVER (PARTITION BY {APPROACH_KEY} ORDER BY timestamp_fetch, log_id), true) AS opens
        FROM {relation} WHERE {IS_COMPLETE}))"""


SIGHTINGS = with_visit_id("prediction_log")

VISITS = f"""(
    SELECT visit_id, {APPROACH_KEY}, last(destinationname ORDER BY timestamp_fetch, log_id) AS destinationname,
        min(timestamp_fetch) AS first_fetch, max(timestamp_fetch) AS last_fetch,
        first(expectedarrival ORDER BY timestamp_fetch, log_id) AS first_expected,
        last(expectedarrival ORDER BY timestamp_fetch, log_id) AS last_expected,
        count(*) AS predictions, last_expected <= last_fetch + INTERVAL 60 SECOND AS reached
    FROM {SIGHTINGS} GROUP BY visit_id, {APPROACH_KEY})"""

ARRIVALS = f"(SELECT visit_id, {APPROACH_KEY}, destinationname, last_expected AS arrival FROM {VISITS} WHERE reached)"

RUNS = f"""(
    SELECT visit_id, linename, vehicleid, lag(stationname) OVER drive AS from_station, stationname AS to_station,
        lag(arrival) OVER drive AS departure, arrival, {elapsed_seconds("departure", "arrival")} AS run_seconds
    FROM {ARRIVALS}
    WINDOW drive AS (PARTITION BY linename, vehicleid ORDER BY arrival, visit_id)
    QUALIFY from_station != to_station AND run_seconds > 0 AND run_seconds <= 600)"""
