"""Raw message dates, which are nanoseconds since 2001-01-01 00:00:00 UTC.

Everything here is integer or zone-less arithmetic: every 64-bit value converts exactly and the session's
time zone plays no part.
"""

from datetime import date
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import ColumnOrName, as_column, div

EPOCH_DAY = "2001-01-01"
EPOCH_UNIX_US = 978_307_200_000_000
SECOND_NS = 1_000_000_000
HOUR_NS = 3600 * SECOND_NS
UNKNOWN_DATE = "Unknown"

# Older devices stored dates in seconds. Raw values from 1 to this threshold are interpreted as seconds.
MAX_DATE_IN_SECONDS = 4_000_000_000

# A whole-day offset beyond the 64-bit nanosecond range. Adding it turns truncating division into floor division.
_SHIFT_US = 200_000 * 86_400_000_000


def day_to_raw_date(day: date) -> int:
    """Return the raw date for the start of a UTC day."""
    return (day - date.fromisoformat(EPOCH_DAY)).days * 24 * HOUR_NS


def _round_to_micros(raw_date: ColumnOrName) -> Column:
    """Convert a raw date to microseconds since the epoch, rounding half away from zero."""
    return div(raw_date, 1000) + div(as_column(raw_date) % 1000, 500)


def _floor_to_units(raw_date: ColumnOrName, unit_us: int) -> Column:
    return div(_round_to_micros(raw_date) + _SHIFT_US, unit_us) - _SHIFT_US // unit_us


def unix_micros(raw_date: ColumnOrName) -> Column:
    """Convert a raw date to Unix microseconds. Returns null only for null input."""
    return _round_to_micros(raw_date) + EPOCH_UNIX_US


def is_known(raw_date: ColumnOrName) -> Column:
    """Check whether a raw date is present. Null, 0 and Unix time 0 all indicate a missing date."""
    return (as_column(raw_date) != 0) & (unix_micros(raw_date) != 0)


def to_local_timestamp(raw_date: ColumnOrName, zone: Column | str = "UTC") -> Column:
    """Convert a raw date to a ``timestamp_ntz`` in ``zone`` (a zone name or Column), floored to the second."""
    utc_ts = F.timestamp_add(
        "SECOND",
        _floor_to_units(raw_date, 1_000_000),
        F.lit(EPOCH_DAY).cast("timestamp_ntz"),
    )
    is_utc = isinstance(zone, str) and zone == "UTC"
    return utc_ts if is_utc else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def readable_date(
    raw_date: ColumnOrName = "date", zone: Column | str = "UTC"
) -> Column:
    """A raw date written like ``2024-01-01 00:00:00``, or ``Unknown``."""
    return F.when(
        is_known(raw_date), to_local_timestamp(raw_date, zone).cast("string")
    ).otherwise(UNKNOWN_DATE)


def utc_day(raw_date: ColumnOrName = "date") -> Column:
    """Convert a raw date to a UTC calendar date."""
    return F.date_add(
        F.lit(EPOCH_DAY).cast("date"),
        _floor_to_units(raw_date, 86_400_000_000).cast("int"),
    )


def month_label(day: ColumnOrName) -> Column:
    """Format a date as its year and month, such as ``2024-03``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def has_valid_date() -> Column:
    """Check whether the message has a valid (positive) raw date."""
    return F.col("date") > 0


def is_in_seconds(raw_date: ColumnOrName) -> Column:
    """Check whether a raw date was stored in seconds instead of nanoseconds. Never returns null."""
    return F.coalesce(as_column(raw_date).between(1, MAX_DATE_IN_SECONDS), F.lit(False))


def to_nanoseconds(raw_date: ColumnOrName) -> Column:
    """Convert raw dates stored in seconds to nanoseconds, leaving other values unchanged."""
    return F.when(is_in_seconds(raw_date), as_column(raw_date) * SECOND_NS).otherwise(
        as_column(raw_date)
    )


def timestamp_to_unix_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to Unix microseconds."""
    elapsed = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")


def zone_or_utc(zone_name: ColumnOrName) -> Column:
    """Return the zone name if it exactly matches an IANA time zone supported by the JVM, otherwise ``UTC``.

    Spark alone would also accept offsets and ambiguous abbreviations such as ``PST``.
    """
    zone_name = as_column(zone_name)
    iana_names = F.split(F.lit(" ".join(sorted(available_timezones()))), " ")
    is_supported = F.try_make_timestamp_ltz(
        *map(F.lit, (2001, 1, 1, 0, 0, 0)), zone_name
    ).isNotNull()
    return F.when(
        F.array_contains(iana_names, zone_name) & is_supported, zone_name
    ).otherwise("UTC")
