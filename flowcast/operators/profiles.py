"""Profile flows and features for pre-training analysis and post-deployment monitoring.

All statistics support partial aggregation, so only per-task summaries are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from flowcast.functions.columns import number_sql
from flowcast.operators.calendar import (
    add_calendar_parts,
    add_day_type,
    truncate_to_hour,
)
from flowcast.operators.frames import (
    add_columns_without_inlining,
    add_missing_key_rows,
    create_small_table,
)
from flowcast.operators.requests import check_requests
from flowcast.operators.weather import fill_events, join_weather
from flowcast.schema import FEATURES

# The relative rank error of approximate quantiles is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def _unpivot_features(
    df: DataFrame,
    features: Sequence[str],
    values_sql: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot feature columns, or an array of their values, into `feature` and `value` rows."""
    values_sql = values_sql or f"array({', '.join(map(number_sql, features))})"
    unpivoted = df.selectExpr(*keep, f"posexplode({values_sql}) AS (feature, value)")
    return unpivoted.withColumn("feature", get(lit(list(features)), "feature"))


def compute_feature_ranges(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's `value_count`, `mean`, `lowest` and `highest`.

    Empty input produces no rows. Four aggregates over one unpivoted column run three times as fast
    as four per column of a wide table, whose generated code is too large for the JVM to compile.
    Feature names are added after aggregation because grouping by an integer index is cheaper.
    """
    values_sql = ", ".join(map(number_sql, features))
    return (
        df.selectExpr(f"posexplode(array({values_sql})) AS (feature, value)")
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("mean"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn("feature", get(lit(list(features)), "feature"))
    )


def compute_flow_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean, stddev and Pearson correlation with flow, ignoring nulls."""
    unpivoted = _unpivot_features(df, features, keep=["flow"]).filter(
        "value IS NOT NULL"
    )
    # Detect constants by comparing min and max, since rounding can give them a nonzero variance.
    moments = unpivoted.groupBy("feature").agg(
        expr("count(*) AS value_count"),
        expr("avg(value) AS mean_value"),
        expr(
            "if(count(*) > 1 AND min(value) = max(value), 0D, stddev(value)) AS std_value"
        ),
        expr("if(min(flow) = max(flow), 0D, stddev(flow)) AS std_flow"),
        expr("covar_samp(value, flow) AS covariance"),
    )
    return add_missing_key_rows(moments, "feature", features).selectExpr(
        "feature",
        "coalesce(value_count, 0) AS value_count",
        "mean_value",
        "std_value",
        "try_divide(covariance, std_value * std_flow) AS correlation",
    )


def compute_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles per feature. Each result is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        _unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    exploded = add_missing_key_rows(summary, "feature", features).select(
        "*", posexplode(lit(list(percentiles))).alias("place", "percent")
    )
    return exploded.selectExpr(
        "feature",
        "percent",
        "coalesce(value_count, 0) AS value_count",
        "quantiles[place] AS value",
    )


def compute_request_drift(
    history: DataFrame,
    requests: DataFrame,
    features: Sequence[str] = FEATURES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare each feature's values in valid requests with the training data.

    Tree models cannot extrapolate, so values outside the training range count as `out_of_range`.
    """
    history_stats = compute_feature_ranges(history, features).selectExpr(
        "feature",
        "mean AS history_mean",
        "lowest AS history_min",
        "highest AS history_max",
    )
    # One row per feature, so this is safe to collect and broadcast regardless of history size.
    ranges = create_small_table(
        history.sparkSession, history_stats.collect(), history_stats.schema
    )
    checked_requests = check_requests(requests, features=features)
    request_values = _unpivot_features(checked_requests, features, "feature_values")
    excess = expr("greatest(history_min - value, value - history_max)")
    request_stats = (
        request_values.join(broadcast(ranges), "feature", "left")
        .groupBy("feature")
        .agg(
            avg("value").alias("request_mean"),
            count("value").alias("request_values"),
            count_if(isnull("value")).alias("request_nulls"),
            count_if(excess > tolerance).alias("out_of_range"),
        )
    )
    drift = add_missing_key_rows(ranges, "feature", features).join(
        request_stats, "feature", "left"
    )
    return drift.fillna(0, ["request_values", "request_nulls", "out_of_range"])


def compute_flow_quantiles(flow: DataFrame) -> DataFrame:
    """Compute each station's exact min and max flow and its approximate p05, p50 and p95."""
    quantiles = percentile_approx("flow", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return flow.groupBy("station").agg(
        count("*").alias("station_hours"),
        F.min("flow").alias("min_flow"),
        *[quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))],
        F.max("flow").alias("max_flow"),
    )


def summarize_flow_by_event(flow: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize hourly flow magnitude by weather event, day type and hour of day.

    Duplicate reports all count, but are pre-aggregated into weights to avoid join fan-out.
    """
    daily_events = (
        fill_events(reports)
        .groupBy("zip", "date", "events")
        .agg(count("*").alias("weight"))
    )
    station_hours = add_calendar_parts(add_day_type(join_weather(flow, daily_events)))
    return station_hours.groupBy(
        col("events").alias("event"), "is_weekend", "hour"
    ).agg(
        F.sum("weight").alias("station_hours"),
        expr("sum(abs(flow) * weight) / sum(weight)").alias("mean_abs_flow"),
        F.min("flow").alias("min_flow"),
        F.max("flow").alias("max_flow"),
    )


def estimate_monthly_distinct_counts(trips: DataFrame) -> DataFrame:
    """Count trip rows and estimate distinct ids, start stations and station-hours per month.

    More rows than ids indicates duplicate loads. The `all` total merges the monthly HLL sketches.
    """
    trips_with_hour = add_columns_without_inlining(
        trips, _start=truncate_to_hour(trips, "start_date")
    )
    station = col("start_station")
    sketch_inputs = {
        "trip_ids": col("trip_id"),
        "start_stations": station,
        "station_hours": when(station.isNotNull(), xxhash64(station, "_start")),
    }
    monthly_sketches = (
        trips_with_hour.filter("_start IS NOT NULL")
        .groupBy(expr("trunc(date(_start), 'month')").alias("month"))
        .agg(
            count("*").alias("trip_rows"),
            *[
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
    )
    periods = monthly_sketches.selectExpr(
        "explode(array(left(string(month), 7), 'all')) AS period", "*"
    )
    default_total = create_small_table(
        trips.sparkSession, [("all", 0)], "period string, trip_rows bigint"
    )
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("trip_rows").alias("trip_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )
