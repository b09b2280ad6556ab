"""As-of timestamps for jobs.

Jobs take the as-of timestamp as an argument instead of reading the wall clock, so reruns and
backfills are deterministic.
"""

from datetime import UTC, datetime

# Default as-of timestamp for the predefined queries.
DEFAULT_AS_OF = datetime(2018, 11, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
