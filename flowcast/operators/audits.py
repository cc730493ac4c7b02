"""Data quality audits for rows that are silently dropped or duplicated during preparation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from flowcast.functions.times import day_key
from flowcast.operators.calendar import as_date, truncate_to_hour
from flowcast.operators.flows import join_stations
from flowcast.operators.frames import (
    normalize_columns,
    add_missing_key_rows,
    create_small_table,
)
from flowcast.operators.quality import (
    CompletenessProfile,
    IncompleteTableError,
    assert_complete,
)

COUNTED = "counted"

# Reasons a trip is not counted as both a departure and an arrival. The first match is reported.
_DROP_CONDITIONS = {
    "unknown_start_station": "start_id IS NULL",
    "unknown_end_station": "end_id IS NULL",
    "unreadable_start": "_start IS NULL",
    "null_trip_id": "trip_id IS NULL",
    "null_zip": "start_zip IS NULL OR end_zip IS NULL",
}

_COMPLETENESS_REPORT_SCHEMA = (
    "stage string, row_count bigint, missing_cells bigint, failing_columns array<string>, "
    "passed boolean"
)


def add_trip_outcome(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add an `outcome` to each trip: `counted`, or the reason it is dropped from flow counts."""
    trips = normalize_columns(trips)
    parsed = trips.withColumn("_start", truncate_to_hour(trips, "start_date"))
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _DROP_CONDITIONS.items()
    )
    outcome = expr(f"CASE {cases} ELSE '{COUNTED}' END").alias("outcome")
    return join_stations(parsed, stations, "left", ["zip"]).select(
        *trips.columns, outcome
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count rows and distinct trip ids per outcome, with zeros for outcomes that do not occur."""
    summary = outcomes.groupBy("outcome").agg(
        count("*").alias("trip_rows"),
        count_distinct("trip_id").alias("distinct_trip_ids"),
    )
    return add_missing_key_rows(
        summary, "outcome", [*_DROP_CONDITIONS, COUNTED]
    ).fillna(0)


def repeated_trips(trips: DataFrame) -> DataFrame:
    """Return one row per duplicated trip id. Flow counts treat each duplicate as a separate trip.

    `kind` is `conflicting` if the rows hold different `versions` of the trip, `reloaded` if only
    their load times differ, and `copied` otherwise.
    """
    trip_cols = [name for name in trips.columns if name != "loaded_at"]
    versions = trips.groupBy(*trip_cols).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    trip_stats = versions.groupBy("trip_id").agg(
        F.sum("copies").alias("trip_rows"),
        count("*").alias("versions"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    kind = expr(
        "CASE WHEN versions > 1 THEN 'conflicting' "
        "WHEN first_loaded < last_loaded THEN 'reloaded' ELSE 'copied' END"
    )
    return trip_stats.filter("trip_id IS NOT NULL AND trip_rows > 1").withColumn(
        "kind", kind
    )


def build_completeness_report(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Run `assert_complete` on each stage, reporting failures instead of raising."""
    rows = []
    for stage, df in stages.items():
        try:
            profile = CompletenessProfile(assert_complete(df).count(), {})
        except IncompleteTableError as exc:
            profile = exc.found
        missing = profile.missing
        rows.append(
            (
                stage,
                profile.row_count,
                sum(missing.values()),
                list(missing),
                not missing,
            )
        )
    return create_small_table(
        next(iter(stages.values())).sparkSession, rows, _COMPLETENESS_REPORT_SCHEMA
    )


def zip_coverage(stations: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Report station count, weather date range and missing days for each zip in either table."""
    weather = normalize_columns(raw_weather)
    parsed = weather.withColumn("day", as_date(weather, "date"))
    daily_counts = parsed.groupBy("zip", "day").agg(count("day").alias("n"))
    weather_stats = daily_counts.groupBy("zip").agg(
        F.sum("n").alias("weather_rows"),
        count("day").alias("weather_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    station_counts = stations.groupBy("zip").agg(count("*").alias("station_count"))
    return (
        station_counts.join(weather_stats, "zip", "full")
        .filter("zip IS NOT NULL")
        .fillna(0, ["station_count", "weather_rows", "weather_days"])
        .withColumn(
            "absent_days", expr("datediff(last_day, first_day) + 1 - weather_days")
        )
    )


def find_weather_mismatches(flow: DataFrame, weather: DataFrame) -> DataFrame:
    """Find the zips and days whose station-hours the weather join would drop or duplicate."""
    flow_counts = flow.groupBy("zip", day_key(col("date")).alias("day")).agg(
        count_distinct("station").alias("stations"), count("*").alias("flow_rows")
    )
    weather_counts = weather.groupBy("zip", col("date").alias("day")).agg(
        count("*").alias("weather_rows")
    )
    joined = flow_counts.join(weather_counts, ["zip", "day"], "left").fillna(
        0, ["weather_rows"]
    )
    return joined.filter("weather_rows != 1").selectExpr(
        "zip",
        "day",
        "if(weather_rows = 0, 'no_weather', 'repeated_weather') AS problem",
        "stations",
        "flow_rows",
        "weather_rows",
        "flow_rows * weather_rows AS feature_rows",
    )
