from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from flowcast.functions.times import parse_dayfirst, parse_dayfirst_hour, parse_iso
from flowcast.operators.calendar import parse_times, trip_calendar
from flowcast.operators.frames import create_small_table
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows


def create_text_df(spark, *values):
    return create_small_table(spark, [(value,) for value in values], "text string")


def trips(spark, *start_dates):
    rows = [
        (trip_id, start_date, None) for trip_id, start_date in enumerate(start_dates)
    ]
    return create_small_table(
        spark, rows, "trip_id bigint, start_date string, end_date string"
    )


def test_parse_dayfirst_matches_reference_parser(spark):
    days = [
        "1/8/2015",
        "01/08/2015",
        "29/2/2015",
        "29/2/2016",
        "31/4/2015",
        "0/1/2015",
        "1/1/0000",
    ]
    days += ["6/25/2015", "1/8/15", "001/8/2015", "1/8/02015", "2015-08-01", "١/8/2015"]
    days += ["5/10/1582"]
    times = ["", " 0:00", " 23:59:59", " 24:00", " 8:5", " 8:60", " 8:05:60", " 8:05:1"]
    times += [" 8:", " 8"]
    times += ["  8:05", " 8:05 ", "\n", "T08:05", " 8:05:01.5", " 8:05Z", " 008:05"]
    cases = [day + time for day, time in product(days, times)] + [
        None,
        "",
        " 1/8/2015",
        "now",
    ]
    parsed_df = create_text_df(spark, *cases).select(
        "text", parse_dayfirst(col("text")), parse_dayfirst_hour(col("text"))
    )
    expected = [(text, brute_force.parse_day_first(text)) for text in cases]
    assert_same_rows(
        parsed_df,
        [(text, ts, ts and ts.replace(minute=0, second=0)) for text, ts in expected],
    )


def test_parse_dayfirst_falls_back_to_additional_formats(spark):
    parsed_df = create_text_df(spark, "1/8/2015", "02.08.2015 10.30", "neither").select(
        parse_dayfirst(col("text"), formats=["dd.MM.yyyy HH.mm"])
    )
    assert collect_rows(parsed_df) == [
        (datetime(2015, 8, 1),),
        (datetime(2015, 8, 2, 10, 30),),
        (None,),
    ]


def test_parse_iso_requires_year_first_format(spark):
    parsed_df = create_text_df(spark, "2015-08-01 10:00:00", "1/8/2015").select(
        parse_iso(col("text"))
    )
    assert collect_rows(parsed_df) == [(datetime(2015, 8, 1, 10),), (None,)]


def test_parse_times_accepts_date_columns(spark):
    dates_df = create_small_table(spark, [(date(2015, 8, 1),)], "day date")
    assert collect_rows(parse_times(dates_df, "day")) == [(datetime(2015, 8, 1),)]


def test_strict_mode_raises_on_unparseable_text_but_allows_null(spark):
    assert (
        len(collect_rows(trip_calendar(trips(spark, "31/12/2014", None), strict=True)))
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="12/31/2014"):
        trip_calendar(trips(spark, "12/31/2014"), strict=True).collect()


def test_calendar_fields(spark):
    calendar_df = trip_calendar(
        trips(spark, "01/08/2015 10:00", "29/12/2014", "1/1/2016 0:05")
    )
    assert collect_rows(
        calendar_df.select("hour", "dow", "month", "woy", "is_weekend", "is_workingday")
    ) == [
        (10, 5, 8, 31, True, False),
        (0, 0, 12, 1, False, True),
        (0, 4, 1, 53, False, True),
    ]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_session_time_zone_does_not_shift_timestamps(spark, settings, zone):
    with settings({"spark.sql.session.timeZone": zone}):
        dst_gap_df = trip_calendar(trips(spark, "8/3/2015 2:30"))
        assert collect_rows(
            dst_gap_df.select("start_time", "start_day", "start_hour", "hour")
        ) == [
            (datetime(2015, 3, 8, 2, 30), date(2015, 3, 8), datetime(2015, 3, 8, 2), 2)
        ]
