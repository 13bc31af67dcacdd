"""Parse timestamps and dates from strings and numbers.

Strings without an offset are treated as UTC. Results never depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import floor_div
from landfall.functions.scalars import if_matches, matches, to_decimal

DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
DATE_TIME = rf"{DATE}[T ]{TIME}(?:\.[0-9]+)?"
OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

# Regex and replacement pairs that convert other source date formats to ISO 8601:
# MM/dd/yyyy, dd-MM-yyyy, yyyy/MM/dd with an optional time, and yyyyMMdd.
_FORMAT_REWRITES = (
    (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"),
    (r"([0-9]{2})-([0-9]{2})-([0-9]{4})", "$3-$2-$1"),
    (r"([0-9]{4})/([0-9]{2})/([0-9]{2})" + f"( {TIME})?", "$1-$2-$3$4"),
    (r"([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
)

# Epoch values at or above this are milliseconds; as seconds they would be after the year 5000.
EPOCH_MILLIS_THRESHOLD = 100_000_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string to a UTC datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime to a timestamp, or null if it is malformed or out of range."""
    with_offset = F.coalesce(
        if_matches(text, DATE_TIME + OFFSET),
        F.concat(if_matches(text, DATE_TIME), F.lit("Z")),
        F.concat(if_matches(text, DATE), F.lit("T00:00:00Z")),
    )
    return with_offset.try_cast("timestamp")


def iso_date(text: Column) -> Column:
    """Extract the date from a valid ISO 8601 string without applying its UTC offset."""
    return F.when(F.isnotnull(iso_timestamp(text)), F.substring(text, 1, 10)).try_cast(
        "date"
    )


def normalize_to_iso(text: Column) -> Column:
    """Convert supported date formats to ISO 8601, leaving other strings unchanged."""
    for pattern, replacement in _FORMAT_REWRITES:
        text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return text


def compact_date(text: Column) -> Column:
    """Parse a date in yyyyMMdd format."""
    digits = if_matches(text, "(?!0000)[0-9]{8}")
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def wall_clock(text: Column, offset: Column | None = None) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as local time at `offset` (such as `+02:00`), defaulting to UTC."""
    zone = F.lit("Z") if offset is None else if_matches(offset, "[+-][0-9]{2}:[0-9]{2}")
    return F.when(matches(text, f"{DATE} {TIME}"), F.concat(text, zone)).try_cast(
        "timestamp"
    )


def from_epoch(epoch_value: Column, unit: timedelta = timedelta(seconds=1)) -> Column:
    """Convert an epoch value in the given `unit` to a timestamp, or null outside years 1 to 9999."""
    micros = F.try_multiply(epoch_value, F.lit(to_micros(unit))).try_cast("bigint")
    min_micros, max_micros = (
        to_micros(limit.replace(tzinfo=UTC)) for limit in (datetime.min, datetime.max)
    )
    return F.when(micros.between(min_micros, max_micros), F.timestamp_micros(micros))


def from_epoch_text(text: Column) -> Column:
    """Parse an epoch string to a timestamp, inferring seconds or milliseconds from its value."""
    epoch_value = to_decimal(text, 24, 6)
    return F.when(
        epoch_value < EPOCH_MILLIS_THRESHOLD, from_epoch(epoch_value)
    ).otherwise(from_epoch(epoch_value, timedelta(milliseconds=1)))


def time_bucket(
    time: Column | str, width: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the half-open `width` bucket containing `time`. Bucket 0 starts at `origin`."""
    return floor_div(F.unix_micros(time) - to_micros(origin), to_micros(width))


def bucket_start(bucket: Column, width: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.timestamp_micros(
        bucket.cast("bigint") * to_micros(width) + to_micros(origin)
    )


def floor_time(time: Column | str, width: timedelta) -> Column:
    """Round `time` down to a multiple of `width`."""
    return bucket_start(time_bucket(time, width), width)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, timedelta(days=1)).cast("int"))
