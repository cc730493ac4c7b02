"""Queries for training, validating and inspecting models.

Queries that use a saved model accept `model_path`. If it is omitted, they first train and save a
compact forest on the history. Queries that fit the full-size forest accept `depth` and `bins`.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowcast.ml import (
    candidates,
    inspection,
    per_station,
    scoring,
    training,
    validation,
)
from flowcast.ml.bundle import ModelBundle, has_model, load_model, save_model
from flowcast.operators import evaluation
from flowcast.operators.features import (
    build_features_from_flow,
    select_standard_columns,
    build_upcoming_features,
)
from flowcast.operators.replay import build_point_in_time_features
from flowcast.operators.splits import (
    DEFAULT_HOLDOUT,
    Period,
    filter_before,
    filter_to_period,
    filter_from,
    materialize_by_time,
)
from flowcast.operators.weather import clean_weather
from flowcast.plans import forecast, modelling, retraining
from flowcast.plans.layout import RunFolder
from flowcast.plans.preparation import prepare_datasets
from flowcast.queries.features import feature_rows
from flowcast.queries.flows import hourly_net_flow
from flowcast.schema import FEATURES, LAG_FEATURES, STATION_HOUR
from flowcast.sources.csv_files import has_dataset
from flowcast.sources.tables import read_inputs, read_table
from flowcast.workspace import materialize, resolve_output_folder

__all__ = [
    "run_forecast",
    "train_and_select",
    "validate_holdout",
    "fit_random_forest",
    "fit_boosted_trees",
    "deep_forest_series",
    "select_among_custom_candidates",
    "tune_boosted_trees",
    "boosting_round_curve",
    "rolling_backtest",
    "retrain_on_degradation",
    "score_holdout",
    "holdout_error_breakdown",
    "monitor_forecast_error",
    "recursive_forecast",
    "next_hour_forecast",
    "point_in_time_forecast",
    "per_station_models",
    "feature_importance",
]

BACKTEST_MONTHS = tuple(
    Period(date(2015, m, 1), date(2015, m + 1, 1)) for m in (6, 7, 8)
)


def materialize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pre-holdout feature rows to avoid recomputing them on each training pass."""
    return materialize(filter_before(feature_rows(spark, data_dir)))


def materialize_features(flow: DataFrame, weather: DataFrame) -> DataFrame:
    """Build and materialize the feature table from `flow` and already cleaned `weather`."""
    return materialize(
        select_standard_columns(
            build_features_from_flow(flow, weather), also=["row_no"]
        )
    )


def save_compact_model(history: DataFrame, path: str | None = None) -> str:
    """Train the compact forest on the standard features, save it and return its path."""
    spark = history.sparkSession
    path = path or RunFolder.at(resolve_output_folder(spark)).model
    selection = training.train_and_select(
        history, candidates.compact_forest(), FEATURES
    )
    save_model(spark, selection.winner, path)
    return path


def _load_features_and_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> tuple[DataFrame, ModelBundle]:
    features_df = materialize_by_time(feature_rows(spark, data_dir))
    return features_df, load_model(
        spark, model_path or save_compact_model(filter_before(features_df))
    )


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = candidates.FOREST_DEPTH,
    bins: int = candidates.FOREST_BINS,
) -> DataFrame:
    """Run preparation, training and validation, resuming after the last completed stage."""
    inputs = read_inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    ensembles = candidates.standard_candidates(maxDepth=depth, maxBins=bins)
    return forecast.run_forecast(inputs, out_dir, candidates=ensembles)


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = candidates.FOREST_DEPTH,
    bins: int = candidates.FOREST_BINS,
) -> DataFrame:
    """Prepare the datasets, fit both full-size ensembles, and save the best model."""
    out_dir = resolve_output_folder(spark, out_dir)
    prepare_datasets(read_inputs(spark, data_dir), out_dir)
    ensembles = candidates.standard_candidates(maxDepth=depth, maxBins=bins)
    return modelling.train_model(spark, out_dir, ensembles).board


def validate_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute holdout errors for the model in `out_dir`.

    Prepare the datasets first if they are missing, and train a compact forest if no model exists.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    folder = RunFolder.at(out_dir)
    if not has_dataset(spark, folder.holdout):
        prepare_datasets(read_inputs(spark, data_dir), out_dir)
    if not has_model(spark, folder.model):
        modelling.train_model(spark, out_dir, candidates.compact_forest())
    return modelling.validate_holdout(spark, out_dir)


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = candidates.FOREST_DEPTH,
    bins: int = candidates.FOREST_BINS,
) -> DataFrame:
    """Fit the full-size forest, report its test errors, and score every history row."""
    forest = candidates.random_forest(maxDepth=depth, maxBins=bins)
    return _fit_single_candidate(spark, data_dir, out_dir, {"random_forest": forest})


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the full-size boosted trees, report their test errors, and score every history row."""
    return _fit_single_candidate(
        spark, data_dir, out_dir, {"boosted_trees": candidates.boosted_trees()}
    )


def _fit_single_candidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    candidate: candidates.Candidates,
) -> DataFrame:
    selection = training.train_and_select(
        materialize_history(spark, data_dir), candidate, FEATURES
    )
    modelling.write_training_report(selection, resolve_output_folder(spark, out_dir))
    offset = lit(selection.winner.offset).cast("long").alias("target_offset")
    scored_df = scoring.score_table(selection.rows, selection.winner)
    return scored_df.select(*STATION_HOUR, "flow", "split", offset, "flow_pred")


def deep_forest_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = candidates.FULL_DEPTH,
    bins: int = candidates.FOREST_BINS,
) -> DataFrame:
    """Train and save a full-depth forest, and return its predictions in station and time order."""
    out_dir = resolve_output_folder(spark, out_dir)
    features_df = materialize_by_time(feature_rows(spark, data_dir))
    forest = {"random_forest": candidates.random_forest(maxDepth=depth, maxBins=bins)}
    selection = training.train_and_select(filter_before(features_df), forest, FEATURES)
    save_model(spark, selection.winner, RunFolder.at(out_dir).model)
    return modelling.export_fit_series(
        selection, filter_to_period(features_df), out_dir
    )


def select_among_custom_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regressors: candidates.Candidates | None = None,
) -> DataFrame:
    """Compare the given MLlib regressors (three baselines by default) and save the best model."""
    regressors = regressors or candidates.baseline_candidates()
    selection = training.train_and_select(
        materialize_history(spark, data_dir), regressors, FEATURES
    )
    save_model(
        spark,
        selection.winner,
        RunFolder.at(resolve_output_folder(spark, out_dir)).model,
    )
    return selection.board.join(
        training.compute_training_errors(selection), "model"
    ).select(
        "model",
        "position",
        "history_rows",
        "test_rows",
        "train_mse",
        "mae",
        "mape",
        "selected",
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the boosted trees over different depths and learning rates."""
    return validation.tune_boosted_trees(materialize_history(spark, data_dir))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error of the full-size boosted trees after each boosting round."""
    candidate = {"boosted_trees": candidates.boosted_trees()}
    history = materialize_history(spark, data_dir)
    return inspection.compute_boosting_curve(
        training.train_and_select(history, candidate, FEATURES)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest over three consecutive months to check whether accuracy is stable."""
    features_df = materialize_by_time(feature_rows(spark, data_dir))
    # The compact forest is too sensitive to bootstrap sampling on the first month's short history.
    forest = candidates.random_forest(numTrees=20, maxDepth=9, minInstancesPerNode=5)
    results = validation.rolling_backtest(
        features_df, BACKTEST_MONTHS, {"random_forest": forest}
    )
    return results.withColumnRenamed("period_start", "month_start")


def retrain_on_degradation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each week after deployment, retraining after any week with degraded accuracy."""
    features_df = materialize(feature_rows(spark, data_dir))
    return retraining.retrain_on_degradation(
        features_df,
        resolve_output_folder(spark, out_dir),
        DEFAULT_HOLDOUT.start,
        candidates.compact_forest(),
    )


def score_holdout(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the actual flow, predicted flow and residual for each holdout row."""
    features_df, bundle = _load_features_and_model(spark, data_dir, model_path)
    scored_df = evaluation.add_residual(
        scoring.score_table(filter_to_period(features_df), bundle)
    )
    offset = lit(bundle.offset).cast("long").alias("target_offset")
    return scored_df.select(
        *STATION_HOUR, "flow", offset, "raw_prediction", "flow_pred", "residual"
    )


def holdout_error_breakdown(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute holdout error by station, ZIP code, hour and day of week."""
    features_df, bundle = _load_features_and_model(spark, data_dir, model_path)
    errors = evaluation.compute_error_breakdown(
        scoring.score_table(filter_to_period(features_df), bundle)
    )
    return errors.withColumnRenamed("scored_rows", "holdout_rows")


def monitor_forecast_error(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Compare daily error since deployment with `threshold`, which defaults to the test MAE."""
    features_df, bundle = _load_features_and_model(spark, data_dir, model_path)
    scored_df = scoring.score_table(filter_from(features_df), bundle)
    return evaluation.compute_daily_errors(
        scored_df, bundle.test_mae if threshold is None else threshold
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast twelve steps into the holdout for each station, feeding predictions back as lags."""
    features_df, bundle = _load_features_and_model(spark, data_dir, model_path)
    return scoring.forecast_ahead(filter_to_period(features_df), bundle)


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    hour: datetime | None = None,
) -> DataFrame:
    """Predict each station's flow for `hour`, by default the hour after the last observation.

    If `model_path` is omitted, train a model on all feature rows before that hour.
    """
    weather = materialize(clean_weather(read_table(spark, data_dir, "weather")))
    flow = materialize(hourly_net_flow(spark, data_dir))
    features_df = materialize_features(flow, weather)
    if hour is None:
        (last_observed,) = features_df.agg(F.max("date")).first()
        if last_observed is None:
            raise ValueError(
                "No hour has been observed yet, so say which one to forecast"
            )
        hour = last_observed + timedelta(hours=1)
    bundle = load_model(
        spark, model_path or save_compact_model(filter_before(features_df, hour))
    )
    stations = read_table(spark, data_dir, "stations")
    scored_df = scoring.score_table(
        build_upcoming_features(stations, flow, weather, hour), bundle
    )
    return scored_df.select(
        *STATION_HOUR, "last_date", "weather_day", *LAG_FEATURES, "flow_pred"
    )


def point_in_time_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Forecast the holdout using only past weather and trips loaded as of each forecast time."""
    bundle = load_model(
        spark, model_path or save_compact_model(materialize_history(spark, data_dir))
    )
    features_df = build_point_in_time_features(
        *read_inputs(spark, data_dir), DEFAULT_HOLDOUT
    )
    scored_df = scoring.score_table(features_df, bundle)
    return scored_df.select(
        *STATION_HOUR, "flow", *LAG_FEATURES, "weather_row_no", "flow_pred"
    )


def per_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with one model per busy station and a shared fallback for the rest."""
    features_df = materialize_by_time(feature_rows(spark, data_dir))
    history = filter_before(features_df)
    (shared_model,) = training.TrainingSet.of(history, FEATURES).fit(
        candidates.compact_forest()
    )
    station_models = per_station.fit_station_models(history)
    scored_df = per_station.score_by_station(
        filter_to_period(features_df), station_models, shared_model
    )
    return scored_df.select(
        *STATION_HOUR, "flow", "station_history_rows", "scope", "flow_pred"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank the model's features by importance."""
    path = model_path or save_compact_model(materialize_history(spark, data_dir))
    return inspection.feature_importance(spark, load_model(spark, path))
