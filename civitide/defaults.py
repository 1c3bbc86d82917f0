"""Default values for job parameters."""

from datetime import datetime, timezone

# Time zone of the transit timetables and of every "local" column.
TIMEZONE = "America/Toronto"

# Reports use a fixed as-of time instead of the system clock so that runs are reproducible.
AS_OF = datetime(2024, 1, 16, 17, 0, tzinfo=timezone.utc)

# Default owner for catalogue entities that do not specify one.
OWNER = "data-steward"

# The number of batches in which a stored feed is applied or replayed.
NUM_BATCHES = 3
