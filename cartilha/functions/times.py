"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR

# Required event time format: date, time, up to six fractional digits, then Z or a UTC offset.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def run_day(day: str | date | None = None) -> str:
    """Format `day` as YYYY-MM-DD, defaulting to today in UTC. Raise ValueError if not a date."""
    if day is None:
        return datetime.now(timezone.utc).date().isoformat()
    return date.fromisoformat(str(day)).isoformat()


def period_start(instant: Column | str, seconds: int) -> Column:
    """Floor `instant` to the start of its epoch-aligned tumbling window of length `seconds`."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of `instant` as YYYY-MM-DD."""
    epoch_days = F.floor(F.unix_seconds(instant) / DAY).cast("int")
    return F.date_from_unix_date(epoch_days).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_event_time(column: str = "event_timestamp") -> Column:
    """Parse an ISO-8601 string with a UTC offset into a timestamp, or null if invalid.

    A plain cast would also accept date-only strings, missing offsets and surrounding whitespace,
    and would reject offsets beyond 18 hours.
    """
    raw = F.col(column)
    normalized = F.replace(raw, F.lit("Z"), F.lit("+00:00"))
    local_time = F.concat(
        F.left(normalized, F.length(normalized) - 6), F.lit("Z")
    ).try_cast("timestamp")
    hours, minutes = (
        F.substring(normalized, start, 2).try_cast("long") for start in (-5, -2)
    )
    sign = F.when(F.substring(normalized, -6, 1) == "-", -1).otherwise(1)
    offset = sign * (hours * HOUR + minutes * 60) * MICROS_PER_SECOND
    return F.when(
        raw.rlike(_EVENT_TIME_PATTERN),
        F.timestamp_micros(F.unix_micros(local_time) - offset),
    )
