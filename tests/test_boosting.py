"""Test histogram-based boosting, with limits lowered so small inputs exercise every step."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from flowcast.ml import boosting, candidates, trees
from tests.compare import collect_rows
from tests.test_forest import predict_with_exhaustive_tree, make_random_rows


def test_bypasses_mllib_only_for_large_boosting_jobs_with_supported_params(spark):
    assert boosting.exceeds_mllib_limits(candidates.boosted_trees(), 1_000_000)
    assert not boosting.exceeds_mllib_limits(candidates.boosted_trees(), 100_000)
    unsupported = [
        candidates.random_forest(),
        candidates.boosted_trees(lossType="absolute"),
        candidates.boosted_trees(subsamplingRate=0.5),
        candidates.boosted_trees(maxDepth=20),
    ]
    assert not any(
        boosting.exceeds_mllib_limits(estimator, 1_000_000) for estimator in unsupported
    )


def test_boosted_trees_match_exhaustive_search_and_mllib(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 2)
    df, features, labels, draws = make_random_rows(spark, 2000)
    estimator = candidates.boosted_trees(maxIter=5, maxDepth=3)
    model = boosting.fit_boosting(df, len(labels), estimator)
    actual = dict(
        collect_rows(model.transform(df, col("features")).select("draw", "prediction"))
    )

    expected = np.zeros(len(labels))
    for rate in (1, 0.2, 0.2, 0.2, 0.2):
        expected += rate * predict_with_exhaustive_tree(
            features, labels - expected, np.ones(len(labels)), 3
        )
    assert actual == pytest.approx(dict(zip(draws, expected)), abs=1e-4)

    vectors = df.withColumn("features", array_to_vector("features"))
    mllib_predictions = (
        estimator.fit(vectors).transform(vectors).select("draw", "prediction")
    )
    assert actual == pytest.approx(dict(collect_rows(mllib_predictions)), abs=1e-4)


@pytest.mark.parametrize("width", [1, 32, 300])
def test_paired_feature_counting_matches_per_feature_histograms(width):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, width, (5, 900)).astype(np.min_scalar_type(width - 1))
    labels = rng.integers(-9, 9, 900).astype(float)
    node_indices = rng.integers(0, 3, 900)
    expected = trees.build_histograms(
        bins, np.arange(900), node_indices, np.ones(900), labels, (3, width)
    )
    assert np.array_equal(
        trees.build_unweighted_histograms(bins, labels, node_indices, (3, width)),
        list(expected),
    )
