"""Candidate regressors for model selection.

A candidate is any MLlib estimator that reads `features` and `label` and adds `prediction`.
Candidates are passed as dicts keyed by name; ties go to the first entry.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)

from flowcast.operators.splits import SEED

Candidates = Mapping[str, Estimator]

# The random forest's default maximum tree depth and maximum bins per feature.
FOREST_DEPTH = 10
FOREST_BINS = 32
# The maximum tree depth that MLlib supports.
FULL_DEPTH = 30


def random_forest(**params) -> RandomForestRegressor:
    """Create a forest of 100 bootstrapped trees using all features. `params` override defaults.

    Leaves may hold a single row. Each level can double the histogram data that tasks shuffle.
    """
    forest = RandomForestRegressor(
        numTrees=100,
        maxDepth=FOREST_DEPTH,
        maxBins=FOREST_BINS,
        minInstancesPerNode=1,
        featureSubsetStrategy="all",
        bootstrap=True,
        # These two settings do not affect the fitted trees. They avoid sending partial trees to
        # tasks and reduce the number of histograms each task holds in memory.
        cacheNodeIds=True,
        maxMemoryInMB=128,
        seed=SEED,
    )
    return forest.setParams(**params)


def boosted_trees(**params) -> GBTRegressor:
    """Create a GBT regressor with 100 trees of depth 5, learning rate 0.1 and squared error loss.

    `params` override these defaults.
    """
    gbt = GBTRegressor(
        maxIter=100, maxDepth=5, stepSize=0.1, lossType="squared", seed=SEED
    )
    return gbt.setParams(**params)


def standard_candidates(**forest) -> Candidates:
    """Return the training job's two full-size ensembles. `forest` overrides the forest's params."""
    return {"random_forest": random_forest(**forest), "boosted_trees": boosted_trees()}


def compact_candidates(**forest) -> Candidates:
    """Return both ensembles with 10 trees each, for jobs that train often or need a basic model."""
    defaults = {
        "numTrees": 10,
        "maxDepth": 7,
        "minInstancesPerNode": 5,
        "cacheNodeIds": False,
    }
    return {
        "random_forest": random_forest(**defaults | forest),
        "boosted_trees": boosted_trees(maxIter=10),
    }


def compact_forest() -> Candidates:
    """Return only the compact random forest, the cheapest useful model.

    A forest needs one pass per level, whereas boosting needs one per level of every tree.
    """
    return {"random_forest": compact_candidates()["random_forest"]}


def baseline_candidates() -> Candidates:
    """Return baselines for the ensembles: the mean label, linear regression and a single tree."""
    return {
        "mean": DecisionTreeRegressor(maxDepth=0),
        # The day type features are collinear (they sum to 1), so the normal equations need a small
        # ridge penalty to be solvable.
        "linear": LinearRegression(solver="normal", regParam=1e-8),
        "single_tree": DecisionTreeRegressor(maxDepth=5, seed=SEED),
    }


def describe_candidates(candidates: Candidates) -> list[dict]:
    """Return each candidate's name, class and explicit params, safe to round-trip through JSON."""
    return [
        {
            "name": name,
            "kind": type(regressor).__name__,
            "settings": {
                param.name: str(regressor.getOrDefault(param))
                for param in regressor.params
                if regressor.isSet(param)
            },
        }
        for name, regressor in candidates.items()
    ]
