"""Tests for forests too large for MLlib, with limits lowered so small inputs cover every stage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flowcast.ml import candidates, forest, inspection, training, trees
from flowcast.ml.binning import Binning
from flowcast.ml.bundle import load_model, save_model
from tests.compare import collect_rows

FEATURE_NAMES = ["a", "b", "constant", "sparse"]


@pytest.fixture(autouse=True)
def low_bounds(monkeypatch):
    monkeypatch.setattr(forest, "MLLIB_RESAMPLED_ROWS", 0)


@pytest.fixture(scope="module")
def history(spark):
    return spark.range(0, 3000, numPartitions=2).selectExpr(
        "id AS station",
        "TIMESTAMP_NTZ'2015-07-01 08:00' AS date",
        "id % 11 AS a",
        "pmod(hash(id), 500) / 7 AS b",
        "true AS constant",
        "if(id % 3 = 0, NULL, id % 17) AS sparse",
        "if(id % 11 > 4, 6, -6) + pmod(hash(id, 1), 3) AS flow",
    )


def make_random_rows(spark, num_rows):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 9, (num_rows, 3)).astype(float)
    labels = values[:, 0] * values[:, 1] * 9 + rng.integers(0, 1000, num_rows)
    draws = rng.integers(-(2**63), 2**63 - 1, num_rows)
    features = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * 3, values.ravel()
    )
    df = spark.createDataFrame(
        pa.table({"features": features, "label": labels, "draw": draws})
    )
    return df, values, labels, draws


def predict_with_exhaustive_tree(values, labels, weights, depth, min_rows=1):
    """Return per-row predictions from a reference tree that evaluates every split at each node."""

    def squared_error(mask):
        mean = np.average(labels[mask], weights=weights[mask])
        return weights[mask] @ (labels[mask] - mean) ** 2

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    splits = (
        [column <= threshold for column in values.T for threshold in np.unique(column)]
        if depth
        else []
    )
    splits = [
        mask
        for mask in splits
        if min(weights[mask].sum(), weights[~mask].sum()) >= min_rows
    ]
    best = min(
        splits,
        key=lambda mask: squared_error(mask) + squared_error(~mask),
        default=None,
    )
    if (
        best is not None
        and squared_error(best) + squared_error(~best)
        < squared_error(weights >= 0) - 1e-6
    ):
        for mask in (best, ~best):
            child_args = values[mask], labels[mask], weights[mask], depth - 1, min_rows
            predictions[mask] = predict_with_exhaustive_tree(*child_args)
    return predictions


def test_only_large_forests_with_supported_params_bypass_mllib(spark, monkeypatch):
    monkeypatch.undo()
    assert forest.outgrows_mllib(candidates.random_forest(), 1_000_000)
    assert not forest.outgrows_mllib(candidates.random_forest(), 10_000)
    mllib_estimators = [
        *candidates.compact_candidates().values(),
        candidates.random_forest(featureSubsetStrategy="sqrt"),
        candidates.random_forest(subsamplingRate=0.5),
    ]
    assert not any(
        forest.outgrows_mllib(estimator, 1_000_000) for estimator in mllib_estimators
    )


def test_forest_predictions_match_exhaustive_split_search(spark):
    df, values, labels, draws = make_random_rows(spark, 9000)
    estimator = candidates.random_forest(numTrees=3, maxDepth=5, minInstancesPerNode=20)
    model = forest.fit_forest(df.repartition(3), len(labels), estimator)
    assert min(map(len, model.crowns.values())) > 3 and model.branches.count() == 3
    weights = [
        forest.bootstrap_counts(draws, 42, tree).astype(float) for tree in range(3)
    ]
    expected = np.mean(
        [predict_with_exhaustive_tree(values, labels, w, 5, 20) for w in weights],
        axis=0,
    )
    scored = model.transform(df, col("features")).select("draw", "prediction")
    assert dict(collect_rows(scored)) == pytest.approx(dict(zip(draws, expected)))


def test_bootstrap_samples_are_independent_and_drawn_with_replacement():
    draws = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 200_000)
    weights = np.array([forest.bootstrap_counts(draws, 42, tree) for tree in range(5)])
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert np.cov(weights) == pytest.approx(np.eye(5), abs=0.02)


def test_bin_thresholds_are_computed_from_all_rows(spark):
    df = spark.range(20_000).selectExpr(
        "array(double(id), double(id = 777), 1D) AS features"
    )
    uniform, rare, constant = Binning.fit(df, 32).thresholds
    assert uniform == pytest.approx(np.arange(1, 32) * 625, abs=100)
    assert (rare, constant) == ([0.5], [])


def test_large_forest_selection_persistence_and_feature_importance(
    spark, history, tmp_path
):
    estimators = {
        "mean": candidates.baseline_candidates()["mean"],
        "forest": candidates.random_forest(),
    }
    selection = training.train_and_select(history, estimators, FEATURE_NAMES)
    assert [bundle.name for bundle in selection.bundles] == ["mean", "forest"]
    assert len(selection.winner.model.crowns) == 100 and selection.winner.test_mae < 1
    save_model(spark, selection.winner, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert collect_rows(loaded.predict(history)) == collect_rows(
        selection.winner.predict(history)
    )
    assert loaded.predict(history.limit(0)).collect() == []
    ranked = inspection.feature_importance(spark, loaded)
    importances = dict(collect_rows(ranked.select("feature", "importance")))
    assert importances["a"] > 0.9 and importances["constant"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_subtrees_grow_to_single_row_leaves():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (6, 300)).astype(np.uint8)
    labels = rng.permutation(300).astype(float)
    weights = rng.integers(1, 4, 300)
    root = trees.create_leaves(0, [weights.sum()], [weights @ labels], 30)
    start_nodes = np.zeros(300, int)
    tree = trees.finish(
        trees.grow_subtrees(root, bins, start_nodes, weights, labels, 1)
    )
    assert list(
        tree["value"][trees.route_to_leaves(tree, bins, np.arange(300), start_nodes)]
    ) == list(labels)


def test_join_scoring_matches_broadcast_scoring(spark, monkeypatch):
    train_df, *_ = make_random_rows(spark, 3 * forest.PART_ROWS)
    estimator = candidates.random_forest(numTrees=2, maxDepth=candidates.FULL_DEPTH)
    model = forest.fit_forest(train_df, 3 * forest.PART_ROWS, estimator)
    assert model.branches.count() >= 4
    test_df, *_ = make_random_rows(spark, 2000)

    def predict(df):
        return (
            model.transform(df, col("features"))
            .drop("features")
            .sort("draw")
            .toPandas()
        )

    expected = predict(test_df)
    monkeypatch.setattr(forest, "BROADCAST_NODES", 0)
    monkeypatch.setitem(vars(model), "_broadcast_scorer", None)
    pd.testing.assert_frame_equal(predict(test_df), expected, rtol=1e-12)
    assert predict(test_df.limit(0)).empty


@pytest.mark.parametrize(("width", "min_rows"), [(32, 1), (32, 5), (2, 1), (20_000, 1)])
def test_sort_based_splits_on_small_nodes_produce_the_same_tree(
    monkeypatch, width, min_rows
):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, width, (6, 2500)).astype(np.min_scalar_type(width - 1))
    labels = rng.integers(0, 9, 2500).astype(float)
    weights = rng.integers(1, 4, 2500)
    root = trees.create_leaves(0, [weights.sum()], [weights @ labels], 30)
    start_nodes = np.zeros(2500, int)
    sort_based_tree = trees.grow_subtrees(
        root, bins, start_nodes, weights, labels, min_rows
    )
    monkeypatch.setattr(trees, "SORTED_ROWS_PER_BIN", 0)
    assert np.array_equal(
        sort_based_tree,
        trees.grow_subtrees(root, bins, start_nodes, weights, labels, min_rows),
    )
