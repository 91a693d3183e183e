"""Column expressions for the timestamps and periods in gateway logs.

The service uses a single local time with no time zone, so all timestamps are ``timestamp_ntz``
and no result depends on the session's time zone or its daylight saving rules.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.numbers import integer_divide

# Length of the yyyyMMddHHmmssSSS prefix for each time grain.
PERIOD_WIDTHS = {"month": 6, "day": 8, "hour": 10, "minute": 12}

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TIMESTAMP_WIDTH = 17


def extract_period(column: str, grain: str) -> Column:
    """Extract the month, day, hour or minute prefix of an ID or finer period, unvalidated."""
    return F.substring(column, 1, PERIOD_WIDTHS[grain]).alias(grain)


def begins_with_period(text: Column, grain: str) -> Column:
    """Check whether the text starts with enough ASCII digits for ``grain``; false for null."""
    return F.coalesce(text.rlike(f"^[0-9]{{{PERIOD_WIDTHS[grain]}}}"), F.lit(False))


def is_valid_minute(minute: Column) -> Column:
    """Check whether a yyyyMMddHHmm period has an hour of 00-23 and a minute of 00-59."""
    return minute.substr(9, 2).between("00", "23") & minute.substr(11, 2).between(
        "00", "59"
    )


def extract_timestamp_prefix(text: Column) -> Column:
    """Extract the 17 leading ASCII digits as a bigint, or null if there are fewer."""
    has_digits = text.rlike(f"^[0-9]{{{_TIMESTAMP_WIDTH}}}")
    return F.when(has_digits, text.substr(1, _TIMESTAMP_WIDTH).cast("bigint"))


def parse_timestamp(value: Column) -> Column:
    """Parse a yyyyMMddHHmmssSSS integer as a timestamp, returning null if it is invalid.

    Spark's datetime patterns cannot parse fractional seconds that directly follow other digits.
    Extracting the fields arithmetically needs no pattern and is several times faster.
    """
    year, *month_to_minute = (
        integer_divide(value, 10**exponent) for exponent in (13, 11, 9, 7, 5)
    )
    minute = F.try_make_timestamp_ntz(
        year, *(part % 100 for part in month_to_minute), F.lit(0)
    )
    milliseconds = value % 100_000
    return F.when(
        (year > 0) & (milliseconds < 60_000), minute + F.lit(MILLISECOND) * milliseconds
    )


def period_start(label: Column) -> Column:
    """Return the start timestamp of a day, hour or minute label, or null if it is invalid."""
    return parse_timestamp(F.rpad(label, _TIMESTAMP_WIDTH, "0").try_cast("bigint"))


def period_label(timestamp: Column, grain: str) -> Column:
    """Format a timestamp as a period label at the given grain.

    ``date_format`` would shift timestamps that fall in a DST gap in the session's time zone.
    """
    digits = F.translate(timestamp.cast("string"), "- :", "")
    return digits.substr(1, PERIOD_WIDTHS[grain]).alias(grain)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would shift a datetime by the local zone."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def steps_between(start: Column, end: Column, step: timedelta) -> Column:
    """Count the whole ``step`` intervals from start to end; negative if end precedes start."""
    return integer_divide(end - start, step)


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the midnight-aligned tumbling window that contains ``timestamp``.

    ``duration`` must divide a day evenly.
    """
    return steps_between(timestamp_ntz_literal(datetime.min), timestamp, duration)


def slot_start(index: Column, duration: timedelta) -> Column:
    """Return the window start timestamp for an index from :func:`slot_number`."""
    return timestamp_ntz_literal(datetime.min) + F.lit(duration) * index
