"""Lag features for per-station flow series.

A station has at most one flow row per hour regardless of trip volume, so the size of its window
partition is bounded by the time range (8,760 rows a year).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    count,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from flowcast.functions.times import hours_since_epoch
from flowcast.operators.frames import repartition_by_key, get_last_rows_per_key
from flowcast.schema import LAGS


def add_lags(
    df: DataFrame,
    col: str = "flow",
    partition_by: Sequence[str] = ("station",),
    order_by: Sequence[str] = ("date",),
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add `last_<k>_<col>`: the value k rows (not hours) earlier, or null for the first k rows.

    Each task sorts all of its series together, so the partition count scales with input size.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return repartition_by_key(df, partition_by).withColumns(
        {
            f"last_{lag}_{col}": F.lag(col, lag).over(window).cast("double")
            for lag in lags
        }
    )


def summarize_lag_ages(flow: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Compute the mean and maximum age in hours and the on-time fraction for each `lag`.

    A lag of k rows is on time if its source row is exactly k hours earlier.
    """
    lagged_hours = add_lags(
        flow.withColumn("hour", hours_since_epoch(F.col("date"))), "hour", lags=lags
    )
    ages_sql = ", ".join(f"{lag}, hour - bigint(last_{lag}_hour)" for lag in lags)
    return (
        lagged_hours.selectExpr(f"stack({len(lags)}, {ages_sql}) AS (lag, age)")
        .filter("age IS NOT NULL")
        .groupBy("lag")
        .agg(
            count("*").alias("lagged_rows"),
            expr("avg(int(age = lag))").alias("on_time_share"),
            avg("age").alias("mean_age_hours"),
            F.max("age").alias("max_age_hours"),
        )
    )


def add_clock_lags(flow: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `flow_<k>h_ago`: the flow exactly k clock hours earlier, or 0 if that hour is missing.

    Each task sorts all of its stations together, so the partition count scales with input size.
    """
    hourly_window = Window.partitionBy("station").orderBy("_hour")

    def get_lagged_flow(lag: int) -> Column:
        return coalesce(
            F.sum("flow").over(hourly_window.rangeBetween(-lag, -lag)), lit(0)
        )

    indexed_flow = repartition_by_key(flow, ["station"]).withColumn(
        "_hour", hours_since_epoch(F.col("date"))
    )
    return indexed_flow.withColumns(
        {f"flow_{lag}h_ago": get_lagged_flow(lag) for lag in lags}
    ).drop("_hour")


def get_recent_flows(flow: DataFrame, max_rows: int = max(LAGS)) -> DataFrame:
    """Collect each station's last `max_rows` dates and flows into a `recent` array, newest first.

    Each task emits at most `max_rows` rows per station.
    """
    latest_flows = get_last_rows_per_key(flow, ["station"], "date", max_rows)
    recent = sort_array(collect_list(struct("date", "flow")), asc=False)
    return latest_flows.groupBy("station", "zip").agg(recent.alias("recent"))


def add_next_lags(recent_flows: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `last_date` and the lags for each station's next row to `get_recent_flows` output."""
    lag_cols = {
        f"last_{lag}_flow": get("recent", lag - 1)["flow"].cast("double")
        for lag in lags
    }
    return recent_flows.withColumns(
        {"last_date": F.col("recent")[0]["date"], **lag_cols}
    )
