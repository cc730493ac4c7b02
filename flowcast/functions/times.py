"""Column expressions for wall-clock timestamps.

All timestamps are TIMESTAMP_NTZ and are never converted through the session time zone. This rules
out `date_trunc` and `to_timestamp`, which shift 02:30 to 03:30 when daylight saving time starts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    hour,
    lit,
    month,
    raise_error,
    regexp_replace,
    timestamp_add,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_date,
    weekday,
    weekofyear,
    when,
)

# d/M/yyyy, optionally followed by H:mm or H:mm:ss. The groups capture day, month, year, hour and
# minutes/seconds. The second branch matches any other text, so one pass validates and reorders.
_DAY_FIRST = (
    r"(?s)\A(?:(\d\d?)/(\d\d?)/((?!0000)\d{4})(?:( \d\d?)((?::[0-5]\d){1,2}))?|.*)\z"
)

_SATURDAY = 5


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a literal that is independent of the time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso(text: Column) -> Column:
    """Parse a year-first timestamp such as `2015-08-01 10:00`, returning null if invalid."""
    return text.try_cast("timestamp_ntz")


def parse_dayfirst(
    text: Column, formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse a day-first timestamp such as `1/8/2015 10:00`. The time defaults to midnight.

    `formats` lists fallback Spark datetime patterns. Unrecognized text and invalid dates or times
    return null, or fail the job if `strict` is set. Null input always returns null.
    """
    attempts = [parse_iso(regexp_replace(text, _DAY_FIRST, "$3-$2-$1$4$5"))]
    for pattern in map(lit, formats):
        is_parseable = try_to_timestamp(text, pattern).isNotNull()
        attempts.append(when(is_parseable, to_timestamp_ntz(text, pattern)))
    if strict:
        error_message = format_string("Unreadable day-first time: '%s'", text)
        attempts.append(when(text.isNotNull(), raise_error(error_message)))
    return coalesce(*attempts)


def parse_dayfirst_hour(text: Column) -> Column:
    """Parse a day-first timestamp, truncated to the hour.

    Minutes are validated and discarded, which is cheaper than parsing and calling `hour_bucket`.
    """
    return parse_iso(regexp_replace(text, _DAY_FIRST, "$3-$2-$1$4"))


def day_key(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def hour_bucket(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), day_key(timestamp).cast("timestamp_ntz")
    )


def hours_since_epoch(timestamp: Column) -> Column:
    """Return whole hours since 1970-01-01 00:00, treating every day as 24 hours."""
    return unix_date(day_key(timestamp)).cast("long") * 24 + hour(timestamp)


def day_type_flags(timestamp: Column) -> dict[str, Column]:
    """Return `is_weekend` (Saturday or Sunday) and `is_workingday` flags, ignoring holidays."""
    is_weekend = weekday(timestamp) >= _SATURDAY
    return {"is_weekend": is_weekend, "is_workingday": ~is_weekend}


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract `hour`, `dow` (Monday is 0), `month` and `woy` (ISO week) from a timestamp."""
    return {
        "hour": hour(timestamp),
        "dow": weekday(timestamp),
        "month": month(timestamp),
        "woy": weekofyear(timestamp),
    }
