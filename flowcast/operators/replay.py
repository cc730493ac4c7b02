"""Point-in-time feature generation without look-ahead bias.

The feature table includes trips that arrived weeks late and the full day's weather. At serving
time, only the trips loaded so far and the weather reports of earlier days are available.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    sequence,
    sort_array,
    struct,
    when,
)

from flowcast.functions.columns import column
from flowcast.functions.times import day_key, hour_bucket, timestamp_ntz_literal
from flowcast.operators.features import add_day_features
from flowcast.operators.flows import (
    COUNT_KEYS,
    add_flow,
    build_flow_series,
    explode_station_visits,
    sum_counts,
)
from flowcast.operators.frames import repartition_by_key, get_last_rows_per_key
from flowcast.operators.lags import add_next_lags
from flowcast.operators.splits import Period, filter_before, filter_to_period
from flowcast.operators.weather import (
    fill_events,
    join_latest_weather,
    parse_weather_reports,
)
from flowcast.schema import EVENT_FEATURES, EVENTS, LAGS, STATION_HOUR
from flowcast.workspace import materialize

# Number of following hours to scan for the five that evict an hour from the lag window. A smaller
# value only keeps an hour as a lag candidate for longer.
_HOURS_AHEAD = 20


def build_point_in_time_features(
    trips: DataFrame, stations: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Build a feature row for each hourly flow in `period`, as of the start of that hour.

    `flow` holds the final value. Lags use only trips with `loaded_at` up to `date`. Weather comes
    from the zip's latest report of an earlier day (`weather_row_no`), without gap filling.
    """
    load_counts = materialize(_count_by_load_time(trips, stations, period))
    flow = materialize(
        build_flow_series(sum_counts(filter_to_period(load_counts, period)))
    )
    reports = fill_events(parse_weather_reports(weather)).withColumn(
        "date", date_add("date", 1)
    )
    features = join_latest_weather(flow, reports).withColumnRenamed(
        "row_no", "weather_row_no"
    )
    versions = _build_flow_versions(
        _filter_to_lag_lookback(load_counts, period), period
    )
    features = features.join(
        _compute_point_in_time_lags(flow, versions), list(STATION_HOUR), "left"
    )
    has_weather = isnotnull("weather_row_no")
    indicators = {name: when(has_weather, column(name)) for name in EVENT_FEATURES}
    return (
        add_day_features(features, EVENTS)
        .withColumns(indicators)
        .drop("weather_day", "age_days")
    )


def _count_by_load_time(
    trips: DataFrame, stations: DataFrame, period: Period
) -> DataFrame:
    """Group hourly counts by `known`, the first later hour in `period` when they are available."""
    visits = explode_station_visits(trips, stations, "start_date", "loaded_at").dropna(
        subset=COUNT_KEYS
    )
    load_hour = hour_bucket(expr("loaded_at - INTERVAL 1 MICROSECOND"))
    known_at = greatest("date", load_hour) + expr("INTERVAL 1 HOUR")
    known_at = least(
        greatest(known_at, timestamp_ntz_literal(period.start)),
        timestamp_ntz_literal(period.end),
    )
    totals = [
        F.sum(direction).alias(direction) for direction in ("departures", "arrivals")
    ]
    relevant_visits = repartition_by_key(filter_before(visits, period.end), COUNT_KEYS)
    return relevant_visits.groupBy(*COUNT_KEYS, known_at.alias("known")).agg(*totals)


def _filter_to_lag_lookback(load_counts: DataFrame, period: Period) -> DataFrame:
    """Drop hours that five later hours had already evicted from the lag window before `period`."""
    initial_flow = add_flow(
        load_counts.filter(col("known") == timestamp_ntz_literal(period.start))
    )
    cutoffs = (
        get_last_rows_per_key(
            initial_flow.select(*STATION_HOUR), ["station"], "date", max(LAGS)
        )
        .groupBy("station")
        .agg(when(count("*") == max(LAGS), F.min("date")).alias("oldest"))
    )
    with_cutoff = load_counts.join(materialize(cutoffs), "station", "left")
    return with_cutoff.filter("oldest IS NULL OR date >= oldest").drop("oldest")


def _build_flow_versions(load_counts: DataFrame, period: Period) -> DataFrame:
    """Return each version of an hourly flow, valid as a lag candidate in [`known`, `until`)."""
    end = timestamp_ntz_literal(period.end)
    load_window = Window.partitionBy(*STATION_HOUR).orderBy("known")
    running_totals = {
        direction: F.sum(direction).over(load_window)
        for direction in ("departures", "arrivals")
    }
    versions = add_flow(
        load_counts.withColumns(
            {**running_totals, "until": lead("known").over(load_window)}
        )
    )

    # An hour that has both departures and arrivals always keeps them, so an hour leaves the lag
    # window permanently once five later hours are available.
    hours = versions.groupBy(*STATION_HOUR).agg(F.min("known").alias("known"))
    lookahead_window = (
        Window.partitionBy("station").orderBy("date").rowsBetween(1, _HOURS_AHEAD)
    )
    evicted_at = get(
        sort_array(collect_list("known").over(lookahead_window)), max(LAGS) - 1
    )
    evictions = hours.select(*STATION_HOUR, evicted_at.alias("pushed_out"))
    with_eviction = versions.join(evictions, list(STATION_HOUR))
    return with_eviction.withColumn("until", least("until", "pushed_out", end)).filter(
        "known < until"
    )


def _compute_point_in_time_lags(flow: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the lags for each hour in `flow`, using a range join to `versions` binned by day."""
    days = sequence(day_key(col("known")), day_key(col("until")))
    lag_entry = struct("date", "flow").alias("earlier")
    daily_versions = versions.select(
        "station", explode(days).alias("day"), "known", "until", lag_entry
    )
    target_hours = flow.select(*STATION_HOUR, day_key(col("date")).alias("day"))
    valid_versions = target_hours.join(daily_versions, ["station", "day"]).filter(
        "known <= date AND date < until"
    )
    recent = sort_array(collect_list("earlier"), asc=False).alias("recent")
    return add_next_lags(valid_versions.groupBy(*STATION_HOUR).agg(recent)).drop(
        "recent", "last_date"
    )
