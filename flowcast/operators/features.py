"""Build the feature table from hourly flow plus weather, event, lag and calendar features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from flowcast.functions.columns import quoted
from flowcast.functions.times import day_key, timestamp_ntz_literal
from flowcast.operators.calendar import add_calendar_parts, add_day_type
from flowcast.operators.encoding import (
    find_categories,
    build_indicator_names,
    one_hot_encode,
)
from flowcast.operators.flows import COUNT_KEYS, hourly_net_flow
from flowcast.operators.frames import get_last_rows_per_key, project_columns
from flowcast.operators.lags import add_lags, add_next_lags, get_recent_flows
from flowcast.operators.splits import TIME_PARTITIONS, filter_before
from flowcast.operators.weather import (
    REPORT_KEYS,
    clean_weather,
    join_latest_weather,
    join_weather,
    get_measure_columns,
)
from flowcast.schema import (
    CALENDAR_PARTS,
    DAY_TYPES,
    EVENT_FEATURES,
    EVENTS,
    FEATURES,
    LAG_FEATURES,
    LAGS,
    MEASURES,
)
from flowcast.workspace import materialize

# Feature table columns that must not be used as model inputs.
NON_FEATURE_COLUMNS = ("date", "flow", "row_no", *TIME_PARTITIONS)

STANDARD_COLUMNS = tuple(dict.fromkeys((*COUNT_KEYS, "flow", *FEATURES)))


def join_weather_and_add_lags(flow: DataFrame, weather: DataFrame) -> DataFrame:
    """Join station-hours to daily weather and add lags computed over the joined rows.

    Lags are row offsets ordered by date and `row_no`, so duplicate weather days shift them.
    A day can have any number of duplicates, but from the sixth copy onward all lags refer to the
    same hour. The window therefore processes at most six narrow rows per hour, and the weather
    join reuses the sixth row's lags for all later copies.
    """
    max_copies = max(LAGS) + 1
    copy_number = row_number().over(Window.partitionBy("zip", "date").orderBy("row_no"))
    first_reports = (
        weather.select(*REPORT_KEYS, copy_number.alias("_copy"))
        .filter(col("_copy") <= max_copies)
        .withColumnRenamed("row_no", "_row_no")
    )
    lagged = add_lags(join_weather(flow, first_reports), order_by=("date", "_copy"))
    match_condition = f"row_no = _row_no OR (_copy = {max_copies} AND row_no > _row_no)"
    return (
        join_weather(lagged, weather).filter(match_condition).drop("_copy", "_row_no")
    )


def build_features_from_flow(
    flow: DataFrame, weather: DataFrame, categories: Sequence[str] | None = EVENTS
) -> DataFrame:
    """Build features from a flow series and cleaned weather using `join_weather_and_add_lags`.

    The result has a column for each `weather` measure and each event in `categories`. With
    `categories=None`, the joined rows are materialized and the categories are inferred from them.
    The last column, the weather's `row_no`, distinguishes duplicate station-hours.
    """
    df = join_weather_and_add_lags(flow, weather)
    if categories is None:
        df = materialize(df)
        categories = find_categories(df, "events")
    df = add_day_features(df, categories)
    indicators = build_indicator_names("events", categories).values()
    feature_cols = [
        *get_measure_columns(weather),
        *DAY_TYPES,
        *indicators,
        *LAG_FEATURES,
        *CALENDAR_PARTS,
    ]
    return project_columns(df, [*flow.columns, *feature_cols, "row_no"])


def add_day_features(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add day type and calendar parts, and one-hot encode `events`."""
    return add_calendar_parts(one_hot_encode(add_day_type(df), "events", categories))


def build_upcoming_features(
    stations: DataFrame, flow: DataFrame, weather: DataFrame, hour: datetime
) -> DataFrame:
    """Build one feature row per station, including inactive ones, for an unobserved `hour`.

    Lags come from the station's feature rows before that hour, falling back to its raw flows if
    none has matching weather; they end at `last_date`. Weather comes from the zip's latest cleaned
    report, dated `weather_day`. Unavailable values are null.
    """
    history = filter_before(flow, hour).select(*COUNT_KEYS, "flow")
    # Reduce both tables to their latest rows first, so later joins do not process the full history.
    recent_with_weather = get_recent_flows(
        join_weather(history, weather.select("zip", "date"))
    )
    recent = recent_with_weather.unionByName(
        get_recent_flows(history).join(recent_with_weather, "station", "left_anti")
    )
    lags = add_next_lags(recent).drop("zip", "recent")
    available_weather = weather.filter(
        col("date") <= day_key(timestamp_ntz_literal(hour))
    )
    latest_weather = get_last_rows_per_key(
        available_weather.withColumn("_place", struct("date", "row_no")),
        ["zip"],
        "_place",
        1,
    )
    station_hours = stations.select(
        col("id").alias("station"), "zip", timestamp_ntz_literal(hour).alias("date")
    )
    joined = join_latest_weather(station_hours, latest_weather.drop("_place")).join(
        lags, "station", "left"
    )
    return add_missing_standard_features(add_day_features(joined, EVENTS))


def add_missing_standard_features(features: DataFrame) -> DataFrame:
    """Add missing standard features, defaulting measures to null and event indicators to false."""
    defaults = dict.fromkeys(MEASURES, "double(NULL)") | dict.fromkeys(
        EVENT_FEATURES, "false"
    )
    existing_cols = set(features.columns)
    missing_exprs = [
        f"{sql} AS {quoted(name)}"
        for name, sql in defaults.items()
        if name not in existing_cols
    ]
    return features.selectExpr("*", *missing_exprs) if missing_exprs else features


def select_standard_columns(features: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Select date, flow and the standard features, followed by the columns in `also`."""
    return project_columns(
        add_missing_standard_features(features), [*STANDARD_COLUMNS, *also]
    )


def build_features(
    trips: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build the feature table from the raw tables, with the standard schema plus `row_no`."""
    features = build_features_from_flow(
        hourly_net_flow(trips, stations), clean_weather(weather)
    )
    return select_standard_columns(features, also=["row_no"])


def get_feature_names(features: DataFrame) -> tuple[str, ...]:
    """Return the names of all columns usable as model inputs, in schema order."""
    return tuple(name for name in features.columns if name not in NON_FEATURE_COLUMNS)


def get_training_feature_names(flow: DataFrame, weather: DataFrame) -> list[str]:
    """Return the names of all training features derived from `flow` and cleaned `weather`.

    Events keep their exact spelling, even where `build_indicator_names` must disambiguate them.
    """
    joined = join_weather(flow, weather.select("zip", "date", "events"))
    event_cols = [f"events_{event}" for event in find_categories(joined, "events")]
    feature_cols = [
        *get_measure_columns(weather),
        *DAY_TYPES,
        *event_cols,
        *LAG_FEATURES,
        *CALENDAR_PARTS,
    ]
    return ["station", "zip", *feature_cols]
