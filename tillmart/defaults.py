"""Default dates and timestamps for the built-in queries.

Jobs take their run time as an argument instead of reading the system clock, so reruns are deterministic.
"""

from datetime import UTC, date, datetime

RUN_TIME = datetime(2026, 1, 1, 4, tzinfo=UTC)

# Load-time cutoff for the initial build of an incremental table. Later rows are then merged in.
PREVIOUS_RUN_TIME = datetime(2025, 12, 15, tzinfo=UTC)

# Models are trained on data before this date and evaluated on data from this date onwards.
HOLDOUT_START = date(2025, 12, 1)
