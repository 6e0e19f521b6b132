"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, cached_expression

MIN_TIMESTAMP = datetime(1970, 1, 1)
EARLIEST = datetime.min
MAX_TIMESTAMP = datetime.max.replace(microsecond=0)

_CALENDAR_SECONDS = int((MAX_TIMESTAMP - EARLIEST).total_seconds())

# ISO 8601 basic or extended format, with a capture group for each component from year to offset.
_ISO_TIME = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*+)?)?)?"
    r"(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)
# Fast path: nearly all timestamps use this format, which Spark can cast directly.
_COMMON_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


@cached_expression
def time_literal(value: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC, whereas ``F.lit`` uses the system zone."""
    utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return F.expr(f"TIMESTAMP_NTZ '{utc.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Create an interval literal from a timedelta."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, or null if invalid. A missing offset means UTC.

    A plain Spark cast accepts ``2025``, ``12:30`` and zone names, but rejects ``20251201T09Z``.
    Uncommon formats are therefore normalized first, padding missing components with ``00``.
    Unrecognized input ends up with no date component, so it casts to null.
    """
    text = as_column(text)
    expanded = F.regexp_replace(
        text, f"{_ISO_TIME}|(?s).+", "$1-$2-$3T$4:$5:$6.$7UTC$8"
    )
    padded = F.regexp_replace(expanded, r"(?<=[T:.])(?=[:.U])", "00")
    normalized = F.when(text.rlike(_COMMON_ISO_TIME), text).otherwise(padded)
    return to_utc_ntz(normalized.try_cast("timestamp"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(MIN_TIMESTAMP)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the number of seconds since the Unix epoch, rounded down."""
    return F.floor(seconds_between(time_literal(MIN_TIMESTAMP), timestamp)).cast(
        "bigint"
    )


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_add(
        "SECOND", epoch_seconds(timestamp), time_literal(MIN_TIMESTAMP)
    )


def time_bucket(
    timestamp: ColumnOrName, duration: timedelta = timedelta(minutes=1)
) -> Column:
    """Return the index of the fixed-duration bucket containing the timestamp, counted from the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - time_literal(MIN_TIMESTAMP), interval(duration)
    )


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add an untrusted number of seconds to a timestamp, clamping the result to the ``datetime`` range."""
    clamped_seconds = _clamp(
        seconds, F.lit(-_CALENDAR_SECONDS), F.lit(_CALENDAR_SECONDS)
    )
    shifted = F.timestamp_add("SECOND", clamped_seconds, timestamp)
    inputs_not_null = F.isnotnull(seconds) & F.isnotnull(timestamp)
    return F.when(
        inputs_not_null,
        _clamp(shifted, time_literal(EARLIEST), time_literal(MAX_TIMESTAMP)),
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.floor(epoch_seconds(timestamp) / 3600), time_literal(MIN_TIMESTAMP)
    )


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def format_search_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the order search API, e.g. ``2025-12-01T09:30:00.000-00:00``."""
    return F.concat(
        F.translate(_format_timestamp_ntz(timestamp), " ", "T"), F.lit(".000-00:00")
    )


def format_file_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for file names, e.g. ``20251201T093000Z``."""
    return F.concat(
        F.translate(_format_timestamp_ntz(timestamp), " -:", "T"), F.lit("Z")
    )


def _clamp(value: ColumnOrName, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _format_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Format via a string cast, since ``date_format`` uses the session time zone and can hit a DST gap."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
