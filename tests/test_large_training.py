"""Tests for large-scale training, with size limits lowered so small tables use that code path."""

from datetime import date
from functools import partial

import numpy as np
import pytest

from flowcast.ml import boosting, candidates, forest, inspection, training, validation
from flowcast.ml.bundle import load_model
from flowcast.operators.splits import Period
from flowcast.plans.layout import RunFolder
from flowcast.queries import models
from flowcast.schema import FEATURES
from flowcast.sources.tables import read_table
from tests.test_forest import make_random_rows


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return models.materialize_history(spark, awkward_dir)


@pytest.fixture
def few_large_rounds(monkeypatch):
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    monkeypatch.setattr(
        candidates, "boosted_trees", partial(candidates.boosted_trees, maxIter=3)
    )
    return {"boosted_trees": candidates.boosted_trees()}


def test_forecast_pipeline_validates_large_boosted_model(
    spark, awkward_dir, few_large_rounds, monkeypatch, tmp_path
):
    monkeypatch.setattr(candidates, "standard_candidates", lambda **_: few_large_rounds)
    (summary,) = models.run_forecast(spark, awkward_dir, str(tmp_path)).collect()
    saved = load_model(spark, RunFolder.at(str(tmp_path)).model)
    assert len(saved.model.rounds) == 3
    assert summary.test_mae == saved.test_mae and np.isfinite(summary.mae)
    importances = inspection.feature_importance(spark, saved).toPandas().importance
    assert importances.sum() == pytest.approx(1)


def test_large_boosting_curve_final_round_matches_model_metrics(
    history, few_large_rounds
):
    selection = training.train_and_select(history, few_large_rounds, FEATURES)
    curve = inspection.compute_boosting_curve(selection).sort("round").toPandas()
    assert isinstance(selection.winner.model, boosting.BoostedTrees)
    assert len(curve) == 3 and curve.train_mse.is_monotonic_decreasing
    assert curve.test_mae[2] == pytest.approx(selection.winner.test_mae)
    assert curve.train_mse[2] == pytest.approx(
        training.compute_training_errors(selection).first()[1]
    )


def test_large_forest_scans_input_once(spark):
    df, *_ = make_random_rows(spark, 500)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    estimator = candidates.random_forest(numTrees=2, maxDepth=2)
    forest.fit_forest(df.mapInArrow(count_rows, df.schema), 500, estimator)
    assert rows_read.value == 500


def test_backtest_forest_bypasses_mllib_on_large_history(spark, history, monkeypatch):
    estimator = candidates.random_forest(numTrees=20, maxDepth=9, minInstancesPerNode=5)
    assert forest.outgrows_mllib(estimator, 400_000)
    monkeypatch.setattr(forest, "MLLIB_RESAMPLED_ROWS", 0)
    july = Period(date(2015, 7, 1), date(2015, 8, 1))
    (result,) = validation.rolling_backtest(
        history, [july], {"forest": estimator}
    ).collect()
    assert result.history_rows + result.holdout_rows == history.count()
    assert np.isfinite(result.mae)
