"""Queries for building, splitting and profiling the feature table, plus baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowcast.functions.metrics import shift_target, target_offset
from flowcast.ml.matrix import FeatureSpace, assemble_features
from flowcast.operators import evaluation, features, lags, profiles, splits, weather
from flowcast.operators.calendar import add_calendar_parts, add_day_type
from flowcast.operators.frames import get_first_rows, sanitize_column_names
from flowcast.operators.splits import filter_before, filter_to_period
from flowcast.plans import preparation
from flowcast.queries.flows import hourly_net_flow
from flowcast.schema import FEATURES, STATION_HOUR
from flowcast.sources.tables import read_inputs, read_table
from flowcast.workspace import materialize, resolve_output_folder

__all__ = [
    "build_features",
    "prepare_datasets",
    "history_preview",
    "latest_station_lags",
    "time_split_coverage",
    "train_test_split",
    "feature_vectors",
    "feature_flow_correlation",
    "approx_feature_quantiles",
    "seasonal_baseline_forecast",
    "baseline_leaderboard",
]


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table, with `row_no` and the feature names used in requests."""
    return features.build_features(*read_inputs(spark, data_dir))


def _load_flow_and_report_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the flows and weather keys that determine which feature rows exist, without imputing."""
    reports = weather.parse_weather_reports(read_table(spark, data_dir, "weather"))
    return hourly_net_flow(spark, data_dir), reports.select(*weather.REPORT_KEYS)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow with daily weather, day type, event, lag and calendar features."""
    return sanitize_column_names(feature_rows(spark, data_dir).drop("row_no"))


def prepare_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the preparation job and read back the history and holdout datasets it writes."""
    out_dir = resolve_output_folder(spark, out_dir)
    preparation.prepare_datasets(read_inputs(spark, data_dir), out_dir)
    return sanitize_column_names(preparation.read_datasets(spark, out_dir))


def history_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first history rows, ordered by station and time."""
    history = filter_before(feature_rows(spark, data_dir))
    return sanitize_column_names(
        get_first_rows(history, [*STATION_HOUR, "row_no"], rows).drop("row_no")
    )


def latest_station_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag features a request needs to score each station's next hour."""
    joined_df = weather.join_weather(*_load_flow_and_report_keys(spark, data_dir))
    return lags.add_next_lags(lags.get_recent_flows(joined_df)).drop("recent")


def time_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station before, in and after the holdout; flag stations first seen in it."""
    return splits.compute_split_coverage(
        weather.join_weather(*_load_flow_and_report_keys(spark, data_dir))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 70/30 as in training, adding the target offset and shifted label."""
    joined_df = weather.join_weather(*_load_flow_and_report_keys(spark, data_dir))
    split_df = splits.random_split(
        materialize(filter_before(joined_df).select(*STATION_HOUR, "flow"))
    )
    offset = (
        split_df.filter("split = 'train'").agg(target_offset(col("flow"))).first()[0]
    )
    return split_df.drop("repeat_no").withColumns(
        {
            "target_offset": lit(offset).cast("long"),
            "label": shift_target(col("flow"), offset),
        }
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble numeric feature vectors, imputing nulls with the history means."""
    features_df = materialize(feature_rows(spark, data_dir))
    return assemble_features(
        features_df, FeatureSpace.fit(filter_before(features_df), FEATURES)
    )


def feature_flow_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and correlation with flow over the history."""
    return profiles.compute_flow_correlations(
        filter_before(feature_rows(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each feature over the history."""
    return profiles.compute_feature_quantiles(
        filter_before(feature_rows(spark, data_dir))
    )


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout using the historical mean flow by station, hour and day type."""
    joined_df = weather.join_weather(*_load_flow_and_report_keys(spark, data_dir))
    features_df = add_calendar_parts(
        add_day_type(materialize(joined_df.select(*STATION_HOUR, "flow")))
    )
    scored_df = evaluation.add_seasonal_forecast(
        filter_before(features_df), filter_to_period(features_df)
    )
    return evaluation.add_residual(
        scored_df.select(*STATION_HOUR, "flow", "support", "flow_pred")
    )


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of three baselines that require no training."""
    lagged_df = features.join_weather_and_add_lags(
        *_load_flow_and_report_keys(spark, data_dir)
    )
    materialized_df = materialize(
        lagged_df.select(*STATION_HOUR, "flow", "last_1_flow")
    )
    features_df = add_calendar_parts(add_day_type(materialized_df))
    return evaluation.baseline_leaderboard(
        filter_before(features_df), filter_to_period(features_df)
    )
