"""The prediction schema and the configuration constants shared by all jobs."""

from dataclasses import dataclass

# The network's time zone, the lines shown on the board and the board's lookahead horizon.
LOCAL_ZONE = "Europe/London"
TRACKED_LINES = ("8", "12", "25", "38", "73")
HORIZON_MINUTES = 5

# Intervals for polling lines, deleting expired rows and refreshing the board.
POLL_INTERVAL_SECONDS = 30
SWEEP_INTERVAL_SECONDS = 300
REFRESH_INTERVAL_SECONDS = 15

TEXT = "string"
INTEGER = "int"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A field in the prediction schema. ``max_length`` is measured in code points."""

    column: str
    json_name: str
    type: str
    max_length: int | None = None


# The nine prediction fields. All are nullable, and timestamps are in UTC.
FIELDS = (
    Field("vehicleid", "vehicleId", TEXT, 50),
    Field("linename", "lineName", TEXT, 50),
    Field("stationname", "stationName", TEXT, 100),
    Field("destinationname", "destinationName", TEXT, 100),
    Field("timetostation", "timeToStation", INTEGER),
    Field("expectedarrival", "expectedArrival", TIME),
    Field("timestamp_fetch", "timestamp", TIME),
    Field("towards", "towards", TEXT, 150),
    Field("timetolive", "timeToLive", TIME),
)
TEXT_FIELDS = tuple(field for field in FIELDS if field.type == TEXT)
TIME_COLUMNS = tuple(field.column for field in FIELDS if field.type == TIME)
PREDICTION_COLUMNS = tuple(field.column for field in FIELDS)
PREDICTION_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in FIELDS)

# Unique key of the arrivals table. Uniqueness is not enforced when any key column is null.
UNIQUE_KEY = ("vehicleid", "stationname", "expectedarrival")

# A message's position in its log. element_index numbers the elements of a split message, and is null otherwise.
POSITION_COLUMNS = ("log_partition", "msg_offset", "element_index")
POSITION_SCHEMA = "log_partition int, msg_offset bigint, element_index int"

# Identifies a vehicle on a line approaching a station. The board shows one row per key.
APPROACH_KEY = ("linename", "vehicleid", "stationname")
APPROACH_SCHEMA = ", ".join(f"{column} {TEXT}" for column in APPROACH_KEY)
