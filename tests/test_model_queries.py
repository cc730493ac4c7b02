"""Tests for the public training queries, evaluated by their accuracy on held-out data."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flowcast.functions import metrics
from flowcast.ml import candidates, forest
from flowcast.ml.bundle import load_model
from flowcast.plans.layout import RunFolder
from flowcast.queries import features_sql, models
from flowcast.schema import FEATURES
from tests.compare import assert_same_rows, connect


@pytest.fixture(scope="module")
def flows(learning_dir):
    """Return the station, date and flow of every feature row, computed without Spark."""
    return (
        connect(learning_dir)
        .sql(features_sql.BUILD_FEATURES)
        .select("station, date, flow")
        .df()
    )


@pytest.fixture(scope="module")
def history(flows):
    return flows[flows.date < "2015-08-01"]


@pytest.fixture
def ten_trees(monkeypatch):
    """Limit the ensembles to ten trees.

    Full-size models take minutes to train, so only the pipeline and boosting curve tests use them.
    """
    monkeypatch.setattr(
        candidates, "random_forest", partial(candidates.random_forest, numTrees=10)
    )
    monkeypatch.setattr(
        candidates, "boosted_trees", partial(candidates.boosted_trees, maxIter=10)
    )


def test_full_size_forecast_pipeline_beats_zero_baseline(
    spark, learning_dir, flows, history, tmp_path
):
    (summary,) = models.run_forecast(spark, learning_dir, str(tmp_path)).collect()
    holdout = flows[flows.date.dt.month == 8]
    assert (summary.history_rows, summary.holdout_rows) == (len(history), len(holdout))
    assert summary.zero_mae == pytest.approx(holdout.flow.abs().mean())
    assert summary.mae < 0.95 * summary.zero_mae
    leaderboard = spark.read.csv(
        RunFolder.at(str(tmp_path)).candidate_metrics, header=True
    ).collect()
    assert [
        float(row.mae) < 0.9 * history.flow.abs().mean() for row in leaderboard
    ] == [True, True]
    (holdout_metrics,) = models.validate_holdout(
        spark, learning_dir, str(tmp_path)
    ).collect()
    assert (holdout_metrics.model, holdout_metrics.mae) == (
        summary.model,
        pytest.approx(summary.mae),
    )


def test_training_and_validation_on_edge_case_data(spark, awkward_dir, ten_trees):
    leaderboard = (
        models.train_and_select(spark, awkward_dir).sort("position").toPandas()
    )
    assert list(leaderboard.model) == ["random_forest", "boosted_trees"]
    assert list(leaderboard[leaderboard.selected].mae) == [leaderboard.mae.min()]
    (holdout_metrics,) = models.validate_holdout(spark, awkward_dir).collect()
    assert holdout_metrics.target_offset == leaderboard.target_offset[0]
    assert np.isfinite(holdout_metrics.mae)


@pytest.mark.parametrize("fit", [models.fit_random_forest, models.fit_boosted_trees])
def test_each_candidate_predicts_every_history_row(
    spark, learning_dir, history, ten_trees, tmp_path, fit
):
    scored = fit(spark, learning_dir, str(tmp_path)).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert_same_rows(scored[history.columns].values.tolist(), history.values.tolist())
    assert set(scored.target_offset) == {abs(train.flow.min())}
    assert np.isfinite(scored.flow_pred).all()
    assert ((train.flow - train.flow_pred) ** 2).mean() < train.flow.var()
    abs_error = (test.flow - test.flow_pred).abs()
    assert abs_error.mean() < 0.95 * test.flow.abs().mean()
    if fit is models.fit_random_forest:
        assert scored.flow_pred.between(train.flow.min(), train.flow.max()).all()
    (report,) = spark.read.csv(
        RunFolder.at(str(tmp_path)).candidate_metrics, header=True
    ).collect()
    shifted_label = (test.flow + test.target_offset).abs().clip(lower=metrics.EPSILON)
    assert float(report.mae) == pytest.approx(abs_error.mean())
    assert float(report.mape) == pytest.approx((abs_error / shifted_label).mean())


def test_deep_forest_fits_training_data_and_outputs_sorted_predictions(
    spark, learning_dir, flows, ten_trees, tmp_path
):
    series = models.deep_forest_series(spark, learning_dir, str(tmp_path))
    series = series.sort("position").toPandas()
    expected = flows[flows.date < "2015-09-01"].sort_values(["station", "date"])
    assert list(series.position) == list(range(1, len(expected) + 1))
    assert series[flows.columns].values.tolist() == expected.values.tolist()
    holdout = series[series.date >= "2015-08-01"]
    mae_by_split = series.residual.abs().groupby(series.split).mean()
    assert (
        mae_by_split.train < 0.55 * mae_by_split.test
        and mae_by_split.holdout < holdout.flow.abs().mean()
    )

    run_folder = RunFolder.at(str(tmp_path))
    written = pd.concat(
        map(pd.read_csv, sorted(Path(run_folder.prediction_series).glob("*.csv")))
    )
    assert list(written.position) == list(holdout.position)
    assert load_model(spark, run_folder.model).space.names == FEATURES


def test_boosting_curve_has_one_row_per_round(spark, awkward_dir):
    curve = models.boosting_round_curve(spark, awkward_dir).sort("round").toPandas()
    assert list(curve["round"]) == list(range(1, 101))
    assert curve.train_mse.is_monotonic_decreasing and curve.best.sum() == 1


def test_cross_validation_selects_lowest_mean_mae(spark, learning_dir, history):
    cv_results = models.tune_boosted_trees(spark, learning_dir).toPandas()
    param_grid = sorted(zip(cv_results.max_depth, cv_results.learning_rate))
    assert param_grid == [(3, 0.1), (3, 0.3), (5, 0.1), (5, 0.3)]
    assert set(cv_results.history_rows) == {len(history)}
    assert [len(set(errors)) for errors in cv_results.fold_maes] == [3] * 4
    assert list(cv_results.mae) == pytest.approx(
        [np.mean(errors) for errors in cv_results.fold_maes]
    )
    assert list(cv_results[cv_results.selected].mae) == [cv_results.mae.min()]
    assert cv_results.mae.min() < history.flow.abs().mean()


def test_backtest_trains_only_on_past_data(spark, learning_dir, flows):
    monthly_results = models.rolling_backtest(spark, learning_dir).collect()
    assert [row.month_start.month for row in monthly_results] == [6, 7, 8]
    for row in monthly_results:
        train = flows[flows.date < str(row.month_start)]
        holdout = flows[flows.date.dt.month == row.month_start.month]
        assert (row.history_rows, row.holdout_rows) == (len(train), len(holdout))
        assert row.target_offset == abs(train.flow.min())
        assert row.mae < row.zero_mae == pytest.approx(holdout.flow.abs().mean())


def test_stations_with_enough_history_use_per_station_models(
    spark, learning_dir, flows, history
):
    scored = models.per_station_models(spark, learning_dir).toPandas()
    history_counts = scored.station.map(history.station.value_counts()).fillna(0)
    assert len(scored) == (flows.date.dt.month == 8).sum()
    assert list(scored.station_history_rows) == list(history_counts)
    assert set(zip(scored.scope, history_counts >= 100)) == {
        ("station", True),
        ("shared", False),
    }
    assert np.isfinite(scored.flow_pred).all()
    assert (
        scored.flow - scored.flow_pred
    ).abs().mean() < 0.95 * scored.flow.abs().mean()


def test_feature_importance_of_saved_model(spark, awkward_dir, awkward_model):
    ranked = (
        models.feature_importance(spark, awkward_dir, awkward_model)
        .sort("position")
        .collect()
    )
    importances = {row.feature: row.importance for row in ranked}
    assert tuple(importances) == FEATURES
    # cloudcover is dropped and therefore always null; max_visibilitymiles is constant.
    assert importances["cloudcover"] == importances["max_visibilitymiles"] == 0


def test_model_version_increments_after_each_degraded_week(spark, awkward_dir):
    weeks = models.retrain_on_degradation(spark, awkward_dir).toPandas()
    assert list(weeks.degraded) == list(weeks.mae > weeks.threshold)
    assert list(weeks.model_version) == [1, *(1 + weeks.degraded.cumsum())[:-1]]


@pytest.fixture
def only_a_large_forest(monkeypatch):
    """Use the full-size forest as the only candidate and force the large-scale training path."""
    estimators = {"random_forest": candidates.random_forest()}
    monkeypatch.setattr(forest, "MLLIB_RESAMPLED_ROWS", 0)
    monkeypatch.setattr(candidates, "standard_candidates", lambda **_: estimators)


def test_forecast_pipeline_validates_large_forest(
    spark, awkward_dir, only_a_large_forest, tmp_path
):
    (summary,) = models.run_forecast(spark, awkward_dir, str(tmp_path)).collect()
    saved = load_model(spark, RunFolder.at(str(tmp_path)).model)
    assert len(saved.model.crowns) == 100
    assert summary.test_mae == saved.test_mae and np.isfinite(summary.mae)


def test_large_forest_learns_commuting_pattern(
    spark, learning_dir, history, only_a_large_forest
):
    (result,) = models.train_and_select(spark, learning_dir).collect()
    assert result.history_rows == len(history)
    assert result.mae < 0.9 * history.flow.abs().mean()
