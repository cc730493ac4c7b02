"""Forecast evaluation and baseline forecasts for benchmarking trained models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
)

from flowcast.functions import metrics
from flowcast.functions.times import day_key
from flowcast.workspace import materialize


def select_best(
    leaderboard: DataFrame,
    metric: str = "mae",
    ties: Sequence[str] = ("position",),
    output_col: str = "selected",
) -> DataFrame:
    """Flag the candidate row with the lowest `metric`, using the `ties` columns as tiebreakers."""
    rank_window = Window.orderBy(asc_nulls_last(metric), *ties)
    return leaderboard.withColumn(output_col, row_number().over(rank_window) == 1)


def build_leaderboard(
    df: DataFrame, forecasts: Mapping[str, Column], offset: int
) -> DataFrame:
    """Compare forecasts of `flow` on the same rows in one pass. Ties go to the first listed.

    Returns one row per forecast: `model`, `position`, `scored_rows`, error metrics and `selected`.
    """
    entries = [
        struct(
            lit(model).alias("model"),
            lit(position).alias("position"),
            count("*").alias("scored_rows"),
            *metrics.error_metrics(col("flow"), forecast, offset),
        )
        for position, (model, forecast) in enumerate(forecasts.items(), start=1)
    ]
    return select_best(
        df.agg(array(*entries).alias("entries")).select(inline("entries"))
    )


def add_seasonal_forecast(history: DataFrame, df: DataFrame) -> DataFrame:
    """Add `flow_pred`: the mean historical flow for the same station, hour and day type.

    `support` is the number of history rows in the mean. If there are none, the forecast is 0.
    """
    join_keys = ["station", "hour", "is_weekend"]
    seasonal_means = history.groupBy(*join_keys).agg(
        count("*").alias("support"), avg("flow").alias("flow_pred")
    )
    # Spark's skew join optimization only applies if neither side comes directly from an aggregation.
    return df.join(materialize(seasonal_means), join_keys, "left").fillna(
        0, ["support", "flow_pred"]
    )


def baseline_leaderboard(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Build a leaderboard of the zero, last-flow and seasonal baselines, with the target offset."""
    offset = history.agg(metrics.target_offset(col("flow"))).first()[0] or 0
    forecasts = {
        "zero": lit(0.0),
        "last_flow": coalesce("last_1_flow", lit(0.0)),
        "seasonal": col("flow_pred"),
    }
    return build_leaderboard(
        add_seasonal_forecast(history, holdout), forecasts, offset
    ).selectExpr(
        "model",
        "position",
        f"{offset}L AS target_offset",
        "scored_rows AS holdout_rows",
        "mae",
        "mape",
        "shifted_mape",
        "selected",
    )


def add_residual(scored: DataFrame) -> DataFrame:
    """Add `residual`, which is `flow` minus `flow_pred`."""
    return scored.withColumn(
        "residual", metrics.residual(col("flow"), col("flow_pred"))
    )


def prediction_series(scored: DataFrame) -> DataFrame:
    """Return the actual, predicted and residual flow per station-hour."""
    return add_residual(scored).select(
        "station", "date", "flow", "flow_pred", "residual"
    )


def build_error_aggregates() -> list[Column]:
    """Return the `scored_rows`, `zero_mae` and `mae` aggregate expressions for a scored table."""
    flow = col("flow")
    return [
        count("*").alias("scored_rows"),
        metrics.zero_mae(flow).alias("zero_mae"),
        metrics.mae(flow, col("flow_pred")).alias("mae"),
    ]


def compute_error_breakdown(
    scored: DataFrame, dimensions: Sequence[str] = ("station", "zip", "hour", "dow")
) -> DataFrame:
    """Compute error metrics, bias and maximum absolute error for each value of each dimension."""
    errors = add_residual(scored).unpivot(
        ["flow", "flow_pred", "residual"], list(dimensions), "dimension", "value"
    )
    return errors.groupBy("dimension", "value").agg(
        *build_error_aggregates(),
        avg("residual").alias("bias"),
        F.max(F.abs("residual")).alias("max_error"),
    )


def compute_daily_errors(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Compute daily error metrics and running MAE, flagging days whose MAE exceeds `threshold`."""
    daily_errors = scored.groupBy(day_key(col("date")).alias("day")).agg(
        *build_error_aggregates()
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("day")
    total_error = F.sum(col("mae") * col("scored_rows")).over(running_window)
    threshold_col = lit(threshold).cast("double")
    return daily_errors.withColumns(
        {
            "running_mae": total_error / F.sum("scored_rows").over(running_window),
            "threshold": threshold_col,
            "degraded": coalesce(col("mae") > threshold_col, lit(False)),
        }
    )
