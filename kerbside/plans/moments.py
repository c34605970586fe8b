"""Default as-of timestamps (UTC) for the built-in queries."""

from datetime import datetime

# Noon on a typical weekday during daylight saving time (DST).
NOON = datetime(2024, 10, 25, 12, 0)

# Snapshot time of the arrivals table: five minutes into the second occurrence of the hour repeated when DST ends.
SNAPSHOT_AT = datetime(2024, 10, 27, 1, 5)

# Train/test cutoff: models train on outcomes finalised before this time and score the rest.
TRAINED_AT = datetime(2024, 10, 28)

# Morning rush hour on the first weekday after DST ends.
MORNING_PEAK = datetime(2024, 10, 28, 9, 0)
