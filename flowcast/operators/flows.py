"""Aggregate trips into departures, arrivals and net flow per station and hour.

A trip is counted only if both its stations are known. A trip with a null `trip_id` contributes 0
to the count but still produces a row for its group. Stations with a null zip are excluded.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, greatest, inline, lit, struct

from flowcast.functions.metrics import net_flow
from flowcast.functions.times import day_key
from flowcast.operators.calendar import as_date, truncate_to_hour
from flowcast.operators.frames import (
    add_columns_without_inlining,
    repartition_by_key,
    normalize_columns,
    project_columns,
)
from flowcast.operators.lookups import join_lookup_tables

COUNT_KEYS = ("station", "date", "zip")

# Trip columns required by `compute_hourly_counts`.
COUNT_INPUT_COLUMNS = ("trip_id", "start_date", "start_station", "end_station")

# Maps station columns to their names in a joined trip, without the `start_` or `end_` prefix.
STATION_DETAILS = {
    "id": "id",
    "name": "name",
    "lat": "lat",
    "long": "lon",
    "zip": "zip",
    "dock_count": "dock_count",
}


def join_stations(
    trips: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    details: Collection[str] = tuple(STATION_DETAILS),
) -> DataFrame:
    """Enrich each trip with the id and requested `details` of its start and end stations.

    The station table grows with the network, so there is no broadcast hint. Spark broadcasts it
    if the selected columns are small enough. Otherwise trips are shuffled, with the partition
    count scaled to the input size and skewed station keys salted.
    """
    trips, stations = normalize_columns(trips), normalize_columns(stations)
    station_cols = [
        source for source in STATION_DETAILS if source == "id" or source in details
    ]
    lookup_tables = {}
    for side in ("start", "end"):
        aliases = {
            source: f"{side}_{STATION_DETAILS[source]}" for source in station_cols
        }
        lookup_tables[f"{side}_station"] = project_columns(
            stations, station_cols, aliases
        )
    trip_hash = F.hash(*[name for name in COUNT_INPUT_COLUMNS if name in trips.columns])
    return join_lookup_tables(trips, lookup_tables, trip_hash, how)


def _count_side(
    joined: DataFrame, side: str, time_col: str, output_col: str
) -> DataFrame:
    # Group by a separate key column so the aggregation does not reuse the join's partitioning.
    # Otherwise Spark would keep all trips of a skewed station in one task to avoid a shuffle.
    keyed = add_columns_without_inlining(
        joined,
        _station=F.col(f"{side}_station"),
        _hour=truncate_to_hour(joined, time_col),
    )
    visits = keyed.selectExpr(
        "_station AS station", "_hour AS date", f"{side}_zip AS zip", "trip_id"
    )
    return (
        visits.dropna(subset=COUNT_KEYS)
        .groupBy(*COUNT_KEYS)
        .agg(count("trip_id").alias(output_col))
    )


def hourly_departures(joined: DataFrame) -> DataFrame:
    """Count departures per station and hour from the output of `join_stations`."""
    return _count_side(joined, "start", "start_date", "departures")


def hourly_arrivals(joined: DataFrame, time_col: str = "start_date") -> DataFrame:
    """Count arrivals per station and hour, using the trip's start hour by default."""
    return _count_side(joined, "end", time_col, "arrivals")


def join_counts(
    departures: DataFrame, arrivals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join separate counts and add net flow. For raw trips, `compute_hourly_counts` is cheaper."""
    return add_flow(departures.join(arrivals, list(COUNT_KEYS), how), how)


def compute_hourly_counts(
    trips: DataFrame, stations: DataFrame, arrival_time: str = "start_date"
) -> DataFrame:
    """Count `departures` and `arrivals` per station and hour in one scan and one aggregation.

    A direction with no trips is null rather than 0, so counts can be summed across batches while
    preserving which hours have only departures or only arrivals.
    """
    return sum_counts(
        explode_station_visits(trips, stations, arrival_time).dropna(subset=COUNT_KEYS)
    )


def compute_counts_with_trip_totals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute hourly counts, keeping null hours and zips, plus a count of departing `trips`.

    `trips` sums to the row count of `join_stations`, which avoids a separate scan to count it.
    """
    return sum_counts(
        explode_station_visits(trips, stations), count("departures").alias("trips")
    )


def explode_station_visits(
    trips: DataFrame,
    stations: DataFrame,
    arrival_time: str = "start_date",
    *passthrough_cols: str,
) -> DataFrame:
    """Explode each joined trip into a departure and an arrival row, keeping `passthrough_cols`."""
    trips = normalize_columns(trips)
    # Reduce trips to hours and a flag first, in case the station joins require a shuffle.
    hour_cols = {
        col: truncate_to_hour(trips, col) for col in ("start_date", arrival_time)
    }
    prepared_trips = trips.withColumns(
        {**hour_cols, "counted": expr("int(trip_id IS NOT NULL)")}
    )
    count_flag = F.col("counted")
    null_int = lit(None).cast("int")

    def build_visit_struct(
        side: str, time_col: str, departures: Column, arrivals: Column
    ) -> Column:
        return struct(
            F.col(f"{side}_station").alias("station"),
            F.col(time_col).alias("date"),
            F.col(f"{side}_zip").alias("zip"),
            departures.alias("departures"),
            arrivals.alias("arrivals"),
        )

    visits = array(
        build_visit_struct("start", "start_date", count_flag, null_int),
        build_visit_struct("end", arrival_time, null_int, count_flag),
    )
    return join_stations(prepared_trips, stations, details=["zip"]).select(
        inline(visits), *passthrough_cols
    )


def sum_counts(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum partial counts per station and hour, and compute any `extra_aggs`.

    The partition count scales with input size. Including the hour in the key limits station skew.
    """
    totals = [F.sum(side).alias(side) for side in ("departures", "arrivals")]
    return (
        repartition_by_key(counts, COUNT_KEYS)
        .groupBy(*COUNT_KEYS)
        .agg(*totals, *extra_aggs)
    )


def add_flow(counts: DataFrame, how: str = "inner") -> DataFrame:
    """Add `flow` to hourly counts.

    With `how="inner"`, hours that have only departures or only arrivals are dropped; models are
    trained on that series. With `how="full"`, they are kept and the missing count is set to 0.
    """
    count_cols = ["departures", "arrivals"]
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    complete_counts = (
        counts.dropna(subset=count_cols)
        if how == "inner"
        else counts.fillna(0, count_cols)
    )
    return complete_counts.withColumn(
        "flow", net_flow(F.col("departures"), F.col("arrivals"))
    )


def build_flow_series(counts: DataFrame, how: str = "inner") -> DataFrame:
    """Return `station`, `date`, `zip` and `flow` from hourly counts."""
    return add_flow(counts, how).select(*COUNT_KEYS, "flow")


def hourly_net_flow(
    trips: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    arrival_time: str = "start_date",
) -> DataFrame:
    """Compute departures minus arrivals per station and hour.

    Arrivals are assigned to the trip's start hour unless `arrival_time` is `"end_date"`.
    """
    return build_flow_series(compute_hourly_counts(trips, stations, arrival_time), how)


def count_daily_departures(joined: DataFrame) -> DataFrame:
    """Count departures per station and calendar day, including stations with a null zip."""
    dated_trips = add_columns_without_inlining(
        joined, day=as_date(joined, "start_date")
    )
    return (
        dated_trips.filter(F.col("day").isNotNull())
        .groupBy(F.col("start_station").alias("station"), "day")
        .agg(count("trip_id").alias("departures"))
    )


def compute_rebalancing_need(flow: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet each day's demand.

    These come from the maximum and minimum of the day's cumulative flow. If their sum exceeds the
    dock count, no starting inventory is sufficient and the station needs rebalancing.
    """
    daily_window = Window.partitionBy("station", "day").orderBy("date")
    daily_needs = (
        flow.withColumn("day", day_key(F.col("date")))
        .withColumn("taken", F.sum("flow").over(daily_window))
        .groupBy("station", "day")
        .agg(
            F.sum("flow").alias("net_flow"),
            greatest(F.max("taken"), lit(0)).alias("bikes_needed"),
            greatest(-F.min("taken"), lit(0)).alias("docks_needed"),
        )
    )
    docks = stations.select(F.col("id").alias("station"), "dock_count")
    exceeds_capacity = F.col("bikes_needed") + F.col("docks_needed") > F.col(
        "dock_count"
    )
    return daily_needs.join(docks, "station").withColumn(
        "needs_rebalancing", exceeds_capacity
    )
