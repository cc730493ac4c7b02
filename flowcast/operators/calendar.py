"""Timestamp parsing and derived calendar fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowcast.functions import times


def as_timestamp(df: DataFrame, col: str, strict: bool = False) -> Column:
    """Convert a column to `timestamp_ntz`, parsing strings as day-first and casting other types."""
    if isinstance(df.schema[col].dataType, StringType):
        return times.parse_dayfirst(F.col(col), strict=strict)
    return F.col(col).cast("timestamp_ntz")


def truncate_to_hour(df: DataFrame, col: str) -> Column:
    """Convert a column as in `as_timestamp` and truncate it to the hour."""
    if isinstance(df.schema[col].dataType, StringType):
        return times.parse_dayfirst_hour(F.col(col))
    return times.hour_bucket(as_timestamp(df, col))


def as_date(df: DataFrame, col: str) -> Column:
    """Convert a column to a date via `as_timestamp`."""
    return times.day_key(as_timestamp(df, col))


def parse_times(df: DataFrame, *cols: str, strict: bool = False) -> DataFrame:
    """Convert each of `cols` to `timestamp_ntz`."""
    return df.withColumns({col: as_timestamp(df, col, strict) for col in cols})


def add_day_type(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Add `is_weekend` and `is_workingday`."""
    return df.withColumns(times.day_type_flags(F.col(time_col)))


def add_calendar_parts(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Add `hour`, `dow`, `month` and `woy`."""
    return df.withColumns(times.calendar_parts(F.col(time_col)))


def trip_calendar(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Return each trip's parsed timestamps and the calendar fields of its start time.

    Unparseable strings become null, or fail the job if `strict` is set.
    """
    start = F.col("start_date")
    parsed = parse_times(trips, "start_date", "end_date", strict=strict).select(
        "trip_id",
        start.alias("start_time"),
        F.col("end_date").alias("end_time"),
        times.day_key(start).alias("start_day"),
        times.hour_bucket(start).alias("start_hour"),
    )
    return add_day_type(add_calendar_parts(parsed, "start_time"), "start_time")
