"""Compare point-in-time forecasts with an hour-by-hour replay in plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from flowcast.ml.bundle import load_model
from flowcast.ml.scoring import score_table
from flowcast.operators.calendar import add_calendar_parts, add_day_type
from flowcast.operators.frames import create_small_table
from flowcast.operators.replay import _filter_to_lag_lookback
from flowcast.operators.splits import DEFAULT_HOLDOUT
from flowcast.queries.models import point_in_time_forecast
from flowcast.schema import (
    EVENT_FEATURES,
    EVENTS,
    FEED_MEASURES,
    LAG_FEATURES,
    LAGS,
    NO_EVENT,
)
from tests import made_up
from tests.brute_force import parse_day_first
from tests.compare import assert_same_rows, collect_rows

ZIP_BY_STATION = {station[0]: station[4] for station in made_up.STATIONS}


def hourly_flow(trips):
    signed_counts = defaultdict(dict)
    for trip_id, start, _, origin, destination, *_ in trips:
        if (
            (start_time := parse_day_first(start))
            and origin in ZIP_BY_STATION
            and destination in ZIP_BY_STATION
        ):
            for station, sign in ((origin, 1), (destination, -1)):
                counts = signed_counts[station, start_time.replace(minute=0, second=0)]
                counts[sign] = counts.get(sign, 0) + sign * (trip_id is not None)
    return {
        key: sum(by_sign.values())
        for key, by_sign in signed_counts.items()
        if len(by_sign) == 2 and ZIP_BY_STATION[key[0]]
    }


def get_point_in_time_weather(zip_code, hour):
    """Return `row_no`, measures and event flags from the latest report before the day of `hour`."""
    reports = [
        row
        for row in made_up.weather()
        if row[2] == zip_code and parse_day_first(row[1])
    ]
    prior_reports = [
        row for row in reports if parse_day_first(row[1]).date() < hour.date()
    ]
    if not prior_reports:
        return [None] * (1 + len(FEED_MEASURES) + len(EVENTS))
    row_no, _, _, *measures, event = max(
        prior_reports, key=lambda r: (parse_day_first(r[1]).date(), r[0])
    )
    return [
        row_no,
        *measures,
        *[name == (NO_EVENT if event is None else event) for name in EVENTS],
    ]


def test_forecast_uses_only_data_available_at_each_hour(spark, awkward_model, tmp_path):
    rng = random.Random(3)
    delays = [timedelta(0)] * 6 + [
        timedelta(microseconds=1),
        timedelta(hours=5),
        timedelta(days=3),
    ]
    trips = [(*trip[:-1], trip[-1] + rng.choice(delays)) for trip in made_up.trips()]
    for name, rows in (made_up.make_edge_case_tables() | {"trips": trips}).items():
        made_up.add_parquet_file(tmp_path, name, rows)

    final_flows = {
        key: flow for key, flow in hourly_flow(trips).items() if key[1].month == 8
    }
    rows = []
    for hour in {hour for _, hour in final_flows}:
        as_of_flows = sorted(
            hourly_flow(trip for trip in trips if trip[-1] <= hour).items()
        )
        for station in (
            station for station, flow_hour in final_flows if flow_hour == hour
        ):
            prior_flows = [
                float(flow)
                for key, flow in as_of_flows
                if key[0] == station and key[1] < hour
            ]
            lags = [
                prior_flows[-lag] if lag <= len(prior_flows) else None for lag in LAGS
            ]
            weather = get_point_in_time_weather(ZIP_BY_STATION[station], hour)
            rows.append(
                (
                    station,
                    hour,
                    ZIP_BY_STATION[station],
                    final_flows[station, hour],
                    *lags,
                    *weather,
                )
            )
    schema = ["station long, date timestamp_ntz, zip long, flow long"]
    schema += [*(f"{name} double" for name in LAG_FEATURES), "weather_row_no long"]
    schema += [f"{name} double" for name in FEED_MEASURES]
    schema += [f"`{name}` boolean" for name in EVENT_FEATURES]
    features = add_calendar_parts(
        add_day_type(create_small_table(spark, rows, ", ".join(schema)))
    )

    actual = point_in_time_forecast(spark, str(tmp_path), awkward_model)
    expected = score_table(features, load_model(spark, awkward_model)).select(
        *actual.columns
    )
    assert_same_rows(actual, collect_rows(expected))


def test_lag_lookback_filter_drops_hours_too_old_to_be_lags(spark):
    start = datetime(2015, 8, 1)
    late = datetime(2015, 8, 9)
    days = {day: datetime(2015, 7, day) for day in range(1, 10)}
    outside_lookback = [(1, days[1], start, 1, 1), (1, days[2], late, 1, 1)]
    expected = [(1, days[day], start, 1, 1) for day in range(3, 8)]
    expected += [(1, days[8], start, 1, None), (1, days[9], late, 1, 1)]
    expected += [(2, days[1], late, 1, 1), (2, days[2], start, 1, 1)]
    schema = "station long, date timestamp_ntz, known timestamp_ntz, departures int, arrivals int"
    input_df = create_small_table(spark, outside_lookback + expected, schema)
    assert_same_rows(_filter_to_lag_lookback(input_df, DEFAULT_HOLDOUT), expected)
