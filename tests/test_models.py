"""Model tests on the provided tables (must learn the commuting pattern) and on edge-case tables."""

import json
import math
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit, rand

from flowcast.functions import metrics
from flowcast.functions.times import timestamp_ntz_literal
from flowcast.ml import (
    candidates,
    inspection,
    per_station,
    scoring,
    training,
    validation,
)
from flowcast.ml.bundle import load_model, save_model
from flowcast.operators import evaluation
from flowcast.operators.frames import create_small_table
from flowcast.operators.splits import (
    Period,
    filter_before,
    filter_to_period,
    filter_from,
)
from flowcast.queries import models
from flowcast.queries.features import feature_rows, train_test_split
from flowcast.queries.requests import score_records, scoring_path_parity
from flowcast.schema import FEATURES, LAG_FEATURES, LAGS
from flowcast.sources.tables import read_table
from flowcast.workspace import materialize
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark, learning_dir):
    return materialize(feature_rows(spark, learning_dir))


@pytest.fixture(scope="module")
def selection(rows):
    return training.train_and_select(
        filter_before(rows), candidates.compact_candidates()
    )


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_dir):
    return materialize(feature_rows(spark, awkward_dir))


@pytest.fixture(scope="module")
def awkward_bundle(spark, awkward_model):
    return load_model(spark, awkward_model)


def relative_error(scored_df):
    errors = scored_df.agg(*evaluation.build_error_aggregates()).first()
    return errors.mae / errors.zero_mae


def test_error_metrics_and_target_offset_on_known_values(spark):
    df = create_small_table(
        spark, [(-2, -1.0), (0, 1.0), (4, 2.0)], "flow long, guess double"
    )
    flow = col("flow")
    metrics_df = df.agg(*metrics.error_metrics(flow, col("guess"), offset=4))
    assert_same_rows(metrics_df, [(4 / 3, 1.5011998757901652e15, 1 / 3)])
    offsets_df = df.agg(metrics.target_offset(flow), metrics.target_offset(flow + 5))
    assert collect_rows(offsets_df) == [(2, 3)]


def test_leaderboard_selects_first_candidate_on_tie(spark):
    forecasts = {"far": lit(9), "above": lit(2), "below": lit(0)}
    leaderboard = evaluation.build_leaderboard(
        create_small_table(spark, [(1,)], "flow long"), forecasts, 0
    )
    assert collect_rows(leaderboard.where("selected").select("model")) == [("above",)]


def test_standard_candidate_hyperparameters():
    forest, boosted = candidates.standard_candidates().values()
    assert (forest.getNumTrees(), forest.getSeed()) == (100, 42)
    assert (forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (10, 1)
    assert forest.getFeatureSubsetStrategy() == "all"
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize()) == (
        100,
        5,
        0.1,
    )


def test_leaderboard_reports_test_metrics_and_selects_lowest_mae(selection):
    leaderboard = sorted(selection.board.collect(), key=lambda row: row.position)
    assert selection.winner.space.names == FEATURES
    assert selection.winner.name == min(leaderboard, key=lambda row: row.mae).model
    for row, bundle in zip(leaderboard, selection.bundles, strict=True):
        scored = scoring.score_table(selection.rows, bundle).toPandas()
        train = scored[scored.split == "train"]
        test = scored[scored.split == "test"]
        abs_error = (test.flow - test.flow_pred).abs()
        label = (test.flow + row.target_offset).abs().clip(lower=metrics.EPSILON)
        assert row.history_rows == len(scored)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.target_offset == abs(train.flow.min())
        assert (row.mae, row.mape) == pytest.approx(
            (abs_error.mean(), (abs_error / label).mean())
        )
        assert row.mae < 0.95 * test.flow.abs().mean()
        assert row.selected == (bundle is selection.winner)


def test_training_is_independent_of_parallelism_and_input_layout(
    rows, selection, settings, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with settings({"spark.sql.shuffle.partitions": "3"}):
        shuffled_df = materialize(filter_before(rows).orderBy(rand(1)).repartition(5))
        retrained = training.train_and_select(
            shuffled_df, candidates.compact_forest()
        ).winner
    expected, actual = (
        scoring.score_table(rows, model) for model in (selection.bundles[0], retrained)
    )
    assert collect_rows(expected.select("flow_pred")) == collect_rows(
        actual.select("flow_pred")
    )


def test_training_split_matches_train_test_split_query(spark, learning_dir, selection):
    columns = ["station", "date", "flow", "split"]
    expected = train_test_split(spark, learning_dir).select(*columns)
    assert_same_rows(selection.rows.select(*columns), collect_rows(expected))


@pytest.mark.parametrize("position", [0, 1], ids=["forest", "boosted"])
def test_saved_model_round_trips_and_beats_zero_baseline(
    spark, rows, selection, position, tmp_path
):
    fitted = selection.bundles[position]
    save_model(spark, fitted, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert replace(loaded, model=None) == replace(fitted, model=None)
    expected, actual = (
        scoring.score_table(filter_to_period(rows), bundle)
        for bundle in (fitted, loaded)
    )
    assert collect_rows(actual) == collect_rows(expected)
    assert relative_error(actual) < 0.95


def test_interrupted_save_leaves_no_loadable_model(spark, selection, tmp_path):
    save_model(spark, selection.winner, str(tmp_path))
    with pytest.raises(AttributeError):
        save_model(spark, replace(selection.winner, model=None), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_raises_on_empty_training_data_or_missing_scoring_features(rows, selection):
    with pytest.raises(training.NoTrainingRowsError):
        training.train_and_select(rows.limit(0))
    with pytest.raises(ValueError, match="woy"):
        scoring.score_table(rows.drop("woy"), selection.winner)


def test_feature_importance_ranks_hour_in_top_five(spark, selection):
    ranked = (
        inspection.feature_importance(spark, selection.winner)
        .toPandas()
        .set_index("feature")
    )
    assert tuple(ranked.sort_values("position").index) == FEATURES
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert ranked.importance_rank["hour"] <= 5


def test_boosting_curve_decreases_to_final_model_error(selection):
    boosted = selection.bundles[1]
    curve = (
        inspection.compute_boosting_curve(replace(selection, winner=boosted))
        .sort("round")
        .toPandas()
    )
    assert list(curve["round"]) == list(range(1, 11))
    assert curve.train_mse.is_monotonic_decreasing
    train_mse = dict(collect_rows(training.compute_training_errors(selection)))
    assert curve.train_mse.iloc[-1] == pytest.approx(train_mse[boosted.name])
    assert curve.test_mae.iloc[-1] == pytest.approx(boosted.test_mae)
    assert list(curve[curve.best].test_mae) == [curve.test_mae.min()]


def test_custom_regressors_can_be_selected_and_served(spark, awkward_dir, tmp_path):
    leaderboard = models.select_among_custom_candidates(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    leaderboard = leaderboard.set_index("model")
    train = train_test_split(spark, awkward_dir).where("split = 'train'").toPandas()
    assert leaderboard.train_mse["mean"] == pytest.approx(train.flow.var(ddof=0))
    assert leaderboard.train_mse.idxmax() == "mean"
    assert list(leaderboard[leaderboard.selected].index) == [leaderboard.mae.idxmin()]
    scored_df = score_records(spark, awkward_dir, str(tmp_path / "model")).where(
        "status = 'ok'"
    )
    assert all(
        math.isfinite(flow) for (flow,) in collect_rows(scored_df.select("flow_pred"))
    )
    (holdout_metrics,) = models.validate_holdout(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert holdout_metrics.model == leaderboard.mae.idxmin() and math.isfinite(
        holdout_metrics.mae
    )


def test_every_request_returns_prediction_or_error(
    spark, awkward_dir, awkward_model, awkward_bundle
):
    bodies = {request_id: body for request_id, _, body in made_up.score_requests()}
    results = score_records(spark, awkward_dir, awkward_model).collect()
    assert len(results) == len(made_up.score_requests())
    for result in results:
        status, feature, _ = brute_force.check_request(bodies[result.request_id])
        assert (result.status, result.feature) == (status, feature)
        if result.status == "ok":
            assert result.error is None
            assert result.flow_pred == result.raw_prediction - awkward_bundle.offset
            assert json.loads(result.response) == {"prediction": [result.flow_pred]}
        else:
            assert (
                result.error
                and result.flow_pred is None
                and result.raw_prediction is None
            )
            assert json.loads(result.response) == {"error": result.error}
    assert "Missing feature in the input data: 'zip'" in {
        result.error for result in results
    }


def test_response_contains_raw_prediction_when_unshift_is_false(spark, awkward_bundle):
    request_df = create_small_table(
        spark, [(made_up.make_request_body(),)], "body string"
    )
    result = scoring.score_records(request_df, awkward_bundle, unshift=False).first()
    assert json.loads(result.response) == {"prediction": [result.raw_prediction]}


def test_table_and_request_scoring_agree(spark, awkward_dir, awkward_rows):
    parity_counts = (
        scoring_path_parity(spark, awkward_dir).groupBy("model", "agree").count()
    )
    row_count = filter_to_period(awkward_rows).count()
    assert_same_rows(
        parity_counts,
        [("random_forest", True, row_count), ("boosted_trees", True, row_count)],
    )


def test_recursive_forecast_uses_prior_predictions_as_lags(
    spark, awkward_dir, awkward_model, awkward_rows, awkward_bundle
):
    actual = models.recursive_forecast(spark, awkward_dir, awkward_model).collect()
    forecasts = {(row.station, row.step): row for row in actual}
    input_rows, step_by_station = [], {}
    for row in filter_to_period(awkward_rows).orderBy("date", "row_no").collect():
        step = step_by_station[row.station] = step_by_station.get(row.station, 0) + 1
        if step <= 12:
            predicted_lags = {
                f"last_{lag}_flow": forecasts[row.station, step - lag].flow_pred
                for lag in LAGS
                if lag < step
            }
            input_rows.append((*(row.asDict() | predicted_lags).values(), step))
    input_df = create_small_table(
        spark, input_rows, awkward_rows.withColumn("step", lit(0)).schema
    )
    expected = scoring.score_table(input_df, awkward_bundle).select(*actual[0].asDict())
    assert_same_rows(actual, collect_rows(expected))


def test_next_hour_forecast_matches_batch_scoring(
    spark, learning_dir, rows, awkward_model
):
    hour = datetime(2015, 8, 12, 8)
    forecast_df = models.next_hour_forecast(spark, learning_dir, awkward_model, hour)
    assert forecast_df.count() == read_table(spark, learning_dir, "stations").count()
    observed_df = rows.where(col("date") == timestamp_ntz_literal(hour))
    single_row_stations = (
        observed_df.groupBy("station").count().where("count = 1").select("station")
    )
    scored_df = scoring.score_table(
        observed_df.join(single_row_stations, "station"),
        load_model(spark, awkward_model),
    )
    columns = ["station", "date", *LAG_FEATURES, "flow_pred"]
    expected = collect_rows(scored_df.select(*columns))
    assert len(expected) > 5
    assert_same_rows(
        forecast_df.join(single_row_stations, "station").select(*columns), expected
    )


def test_next_hour_forecast_trains_on_full_history_and_covers_all_stations(
    spark, awkward_dir, awkward_rows, awkward_model, monkeypatch
):
    mock_train = Mock(return_value=awkward_model)
    monkeypatch.setattr(models, "save_compact_model", mock_train)
    forecast = models.next_hour_forecast(spark, awkward_dir).sort("station").collect()
    assert mock_train.call_args.args[0].count() == awkward_rows.count()
    assert [row.station for row in forecast] == [
        station[0] for station in made_up.STATIONS
    ]
    assert {row.date for row in forecast} == {datetime(2015, 9, 2)}
    assert all(math.isfinite(row.flow_pred) for row in forecast)
    *_, without_weather, without_history = forecast
    assert (
        without_weather.weather_day is None and without_weather.last_1_flow is not None
    )
    assert (
        without_history.weather_day is not None and without_history.last_1_flow is None
    )


def test_error_reports_match_aggregates_of_scored_rows(
    spark, awkward_dir, awkward_model, awkward_rows, awkward_bundle
):
    scored = scoring.score_table(filter_from(awkward_rows), awkward_bundle).toPandas()
    scored["residual"] = scored.flow - scored.flow_pred
    holdout = scored[scored.month == 8]

    def summarize(group):
        return len(group), group.flow.abs().mean(), group.residual.abs().mean()

    actual = models.score_holdout(spark, awkward_dir, awkward_model).drop(
        "target_offset"
    )
    assert_same_rows(actual, holdout[actual.columns].itertuples(index=False))
    assert_same_rows(
        models.holdout_error_breakdown(spark, awkward_dir, awkward_model),
        [
            (
                dimension,
                value,
                *summarize(group),
                group.residual.mean(),
                group.residual.abs().max(),
            )
            for dimension in ("station", "zip", "hour", "dow")
            for value, group in holdout.groupby(dimension)
        ],
    )
    threshold = awkward_bundle.test_mae
    days = scored.date.dt.date
    daily_metrics = {day: summarize(group) for day, group in scored.groupby(days)}
    assert_same_rows(
        models.monitor_forecast_error(spark, awkward_dir, awkward_model),
        [
            (
                day,
                row_count,
                zero_mae,
                mae,
                summarize(scored[days <= day])[2],
                threshold,
                mae > threshold,
            )
            for day, (row_count, zero_mae, mae) in daily_metrics.items()
        ],
    )


def test_per_station_model_matches_ridge_regression(awkward_rows):
    history_df = filter_before(awkward_rows)
    station_rows = history_df.where("station = 1").toPandas()
    one_hot_slots = np.eye(48)[station_rows.hour + 24 * station_rows.is_weekend]
    design = np.hstack([one_hot_slots, station_rows[list(LAG_FEATURES)].fillna(0)])
    penalty = np.diag(
        [per_station.LEVEL_PENALTY] * 48 + [per_station.LAG_WEIGHT_PENALTY] * 4
    )
    expected = np.linalg.solve(
        design.T @ design + penalty, design.T @ station_rows.flow
    )
    actual = per_station.fit_station_models(
        history_df, min_rows=len(station_rows)
    ).where("station = 1")
    assert_same_rows(actual, [(1, len(station_rows), list(expected))])


def test_backtest_period_without_history_has_no_model(rows):
    december = Period(date(2014, 12, 1), date(2015, 1, 1))
    (result,) = validation.rolling_backtest(rows, [december]).collect()
    assert result.history_rows == 0 and result.zero_mae > 0
    assert result.target_offset is None and result.mae is None
