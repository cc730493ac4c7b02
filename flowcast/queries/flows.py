"""Queries for trips and the hourly station flows aggregated from them."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators import calendar, flows, lags, profiles
from flowcast.plans.exports import export_sorted
from flowcast.schema import STATION_HOUR
from flowcast.sources.tables import read_trips_and_stations, read_table
from flowcast.workspace import resolve_output_folder

__all__ = [
    "trips_with_stations",
    "trip_calendar",
    "hourly_departures",
    "hourly_arrivals",
    "daily_station_departures",
    "hourly_net_flow",
    "join_counts",
    "net_flow_with_one_sided_hours",
    "net_flow_by_arrival_time",
    "flow_lags",
    "flow_lag_ages",
    "flow_clock_lags",
    "station_rebalancing_need",
    "sorted_flow_export",
    "approx_flow_quantiles",
    "approx_monthly_distinct_counts",
]


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to their start and end stations and parse the timestamps."""
    joined_df = flows.join_stations(*read_trips_and_stations(spark, data_dir))
    return calendar.parse_times(joined_df, "start_date", "end_date")


def trip_calendar(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return trip times and calendar fields; `strict` fails on invalid day-first timestamps."""
    return calendar.trip_calendar(read_table(spark, data_dir, "trips"), strict)


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by station and hour."""
    joined_df = flows.join_stations(
        *read_trips_and_stations(spark, data_dir), details=["zip"]
    )
    return flows.hourly_departures(joined_df)


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by destination station and trip start hour."""
    joined_df = flows.join_stations(
        *read_trips_and_stations(spark, data_dir), details=["zip"]
    )
    return flows.hourly_arrivals(joined_df)


def daily_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by station and day."""
    joined_df = flows.join_stations(
        *read_trips_and_stations(spark, data_dir), details=[]
    )
    return flows.count_daily_departures(joined_df)


def hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures minus arrivals for each station-hour that has both."""
    return flows.hourly_net_flow(*read_trips_and_stations(spark, data_dir))


def join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately aggregated departure and arrival counts and compute net flow."""
    return flows.join_counts(
        hourly_departures(spark, data_dir), hourly_arrivals(spark, data_dir)
    )


def net_flow_with_one_sided_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow, including hours with only departures or only arrivals."""
    return flows.add_flow(
        flows.compute_hourly_counts(*read_trips_and_stations(spark, data_dir)),
        how="full",
    )


def net_flow_by_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow with arrivals counted by trip end hour."""
    counts = flows.compute_hourly_counts(
        *read_trips_and_stations(spark, data_dir), arrival_time="end_date"
    )
    return flows.add_flow(counts)


def flow_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-hour with the station's flow lagged by 1, 2, 4 and 5 rows."""
    return lags.add_lags(hourly_net_flow(spark, data_dir))


def flow_lag_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each row-based lag's age in hours, which varies because idle hours have no row."""
    return lags.summarize_lag_ages(hourly_net_flow(spark, data_dir))


def flow_clock_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active station-hour with its flow lagged by 1, 2, 4 and 5 clock hours."""
    flow = flows.hourly_net_flow(*read_trips_and_stations(spark, data_dir), how="full")
    return lags.add_clock_lags(flow.drop("zip"))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs to meet daily demand."""
    trips, stations = read_trips_and_stations(spark, data_dir)
    return flows.compute_rebalancing_need(
        flows.hourly_net_flow(trips, stations, how="full"), stations
    )


def sorted_flow_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export flows to CSV sorted by station and time, and return them with row positions."""
    path = f"{resolve_output_folder(spark, out_dir)}/sorted_flow"
    return export_sorted(hourly_net_flow(spark, data_dir), STATION_HOUR, path)


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly flow for each station."""
    return profiles.compute_flow_quantiles(hourly_net_flow(spark, data_dir))


def approx_monthly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trip IDs, stations and station-hours per month."""
    return profiles.estimate_monthly_distinct_counts(
        read_table(spark, data_dir, "trips")
    )
