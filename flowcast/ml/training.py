"""Candidate model training and selection on a shared training set."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, xxhash64

from flowcast.concurrency import run_concurrently
from flowcast.functions import metrics
from flowcast.ml import boosting, forest
from flowcast.ml.bundle import ModelBundle
from flowcast.ml.candidates import Candidates, standard_candidates
from flowcast.ml.matrix import FeatureSpace
from flowcast.operators.evaluation import build_leaderboard
from flowcast.operators.features import get_feature_names
from flowcast.operators.frames import add_codegen_barrier, create_small_table
from flowcast.operators.profiles import compute_feature_ranges
from flowcast.operators.splits import random_split
from flowcast.schema import STATION_HOUR
from flowcast.workspace import checkpoint, materialize

# Every task sends a full set of split histograms at every tree level, so the task count scales with
# the square root of the row count, within these bounds on rows per task.
MIN_TASK_ROWS = 1_500
MAX_TASK_ROWS = 2_000_000

# Either `repeat_no` or `row_no` distinguishes duplicate rows of a station-hour.
_ROW_KEY = (*STATION_HOUR, "repeat_no", "row_no")


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, with the target offset and imputation values derived only from those rows."""

    rows: DataFrame
    row_count: int
    offset: int
    space: FeatureSpace

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Build a training set in one pass over `df`, which should be materialized."""
        ranges = compute_feature_ranges(df, ["flow", *features]).collect()
        if not ranges:
            raise NoTrainingRowsError("There are no rows to train on")
        flow_stats = next(row for row in ranges if row.feature == "flow")
        # Round the means, as their last digits depend on floating-point summation order.
        space = FeatureSpace.from_ranges(ranges, features, digits=9)
        return cls(df, flow_stats.value_count, int(abs(flow_stats.lowest)), space)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Convert feature rows to MLlib input: a `features` vector and the shifted `label`."""
        return df.select(self.space.vector(), self._label())

    def labelled_arrays(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select `keep_cols`, `features` as a plain array, and the shifted `label`."""
        features = self.space.values().alias("features")
        return add_codegen_barrier(df).select(*keep_cols, features, self._label())

    def fit(self, candidates: Candidates) -> list[ModelBundle]:
        """Fit all candidates on the same rows, using MLlib unless an ensemble is too large."""
        fitted = {}
        for name, candidate in candidates.items():
            if forest.outgrows_mllib(candidate, self.row_count):
                fitted[name] = self._fit_binned(name, forest.fit_forest, candidate)
            elif boosting.exceeds_mllib_limits(candidate, self.row_count):
                fitted[name] = self._fit_binned(name, boosting.fit_boosting, candidate)
        if remaining := {
            name: estimator
            for name, estimator in candidates.items()
            if name not in fitted
        }:
            fitted |= {
                bundle.name: bundle for bundle in self._fit_with_mllib(remaining)
            }
        return [fitted[name] for name in candidates]

    def _fit_binned(
        self, name: str, fit_fn: Callable, estimator: Estimator
    ) -> ModelBundle:
        df = self.labelled_arrays(self.rows, *self._key())
        hashed_df = df.select("features", "label", xxhash64(*df.columns).alias("draw"))
        return ModelBundle(
            name, fit_fn(hashed_df, self.row_count, estimator), self.space, self.offset
        )

    def _fit_with_mllib(self, candidates: Candidates) -> list[ModelBundle]:
        """Fit all candidates concurrently on one evenly partitioned checkpoint of the rows.

        MLlib resamples per partition. Rows are partitioned and sorted by key, so the model does not
        depend on cluster size, file layout or task retries. The checkpoint also truncates the
        lineage, keeping the query plan out of the hundreds of stages that boosting submits.
        """
        key_cols = self._key()
        row_hash = xxhash64("flow", self.space.values())
        partitioned = self.rows.repartition(
            self._task_count(), *key_cols
        ).sortWithinPartitions(*key_cols, row_hash)
        train_df = checkpoint(self.labelled(partitioned))

        def fit_candidate(name: str) -> ModelBundle:
            model = Pipeline(stages=[candidates[name].copy()]).fit(train_df)
            return ModelBundle(name, model, self.space, self.offset)

        return run_concurrently(
            self.rows.sparkSession, fit_candidate, candidates, self.row_count
        )

    def _label(self) -> Column:
        return (
            metrics.shift_target(col("flow"), self.offset).cast("double").alias("label")
        )

    def _key(self) -> list[str]:
        return [name for name in _ROW_KEY if name in self.rows.columns]

    def _task_count(self) -> int:
        min_tasks = math.ceil(self.row_count / MAX_TASK_ROWS)
        return max(min_tasks, math.ceil(math.sqrt(self.row_count / MIN_TASK_ROWS)))


@dataclass(frozen=True)
class ModelSelection:
    """The result of `train_and_select`.

    `rows` is the history with its `split`. `board` has one row per candidate: `model`, `position`,
    `history_rows`, `train_rows`, `test_rows`, `target_offset`, `mae`, `mape` and `selected`.
    """

    rows: DataFrame
    training: TrainingSet
    bundles: list[ModelBundle]
    board: DataFrame
    winner: ModelBundle


def train_and_select(
    history: DataFrame,
    candidates: Candidates | None = None,
    features: Sequence[str] | None = None,
) -> ModelSelection:
    """Fit each candidate on a random 70% of the history and select the best on the other 30%.

    The model with the lowest MAE is selected and is not refitted. The leaderboard's `mape` uses the
    shifted label. By default every column except date and flow is a feature. `history` is read
    twice, so it should be materialized.
    """
    split_df = materialize(random_split(history))
    return train_and_select_on_split(
        split_df, features or get_feature_names(history), candidates
    )


def train_and_select_on_split(
    split_df: DataFrame, features: Sequence[str], candidates: Candidates | None = None
) -> ModelSelection:
    """Train and select as in `train_and_select`, given materialized `random_split` output."""
    training = TrainingSet.of(split_df.filter("split = 'train'"), features)
    fitted = training.fit(standard_candidates() if candidates is None else candidates)
    scored, forecasts = score_with_models(split_df.filter("split = 'test'"), fitted)
    leaderboard = build_leaderboard(scored, forecasts, training.offset).selectExpr(
        "model",
        "position",
        f"scored_rows + {training.row_count} AS history_rows",
        f"{training.row_count}L AS train_rows",
        "scored_rows AS test_rows",
        f"{training.offset}L AS target_offset",
        "mae",
        "shifted_mape AS mape",
        "selected",
    )
    results = sorted(leaderboard.collect(), key=lambda result: result.position)
    bundles = [
        replace(b, test_mae=result.mae)
        for b, result in zip(fitted, results, strict=True)
    ]
    best_bundle = next(
        bundles[result.position - 1] for result in results if result.selected
    )
    leaderboard = create_small_table(split_df.sparkSession, results, leaderboard.schema)
    return ModelSelection(split_df, training, bundles, leaderboard, best_bundle)


def score_with_models(
    df: DataFrame, bundles: Sequence[ModelBundle]
) -> tuple[DataFrame, dict]:
    """Return `df` with a prediction column per model, and those columns keyed by model name."""
    forecasts = {}
    for i, bundle in enumerate(bundles):
        pred_col = f"flow_pred_{i}"
        df = (
            bundle.predict(df)
            .withColumnRenamed("flow_pred", pred_col)
            .drop("raw_prediction")
        )
        forecasts[bundle.name] = col(pred_col)
    return df, forecasts


def compute_training_errors(selection: ModelSelection) -> DataFrame:
    """Compute `train_mse` per `model`. A value far below the test error suggests overfitting."""
    scored, forecasts = score_with_models(selection.training.rows, selection.bundles)
    errors = array(
        *[metrics.mse(col("flow"), forecast) for forecast in forecasts.values()]
    )
    mse_by_model = scored.agg(
        map_from_arrays(lit(list(forecasts)), errors).alias("errors")
    )
    return mse_by_model.select(explode("errors").alias("model", "train_mse"))
