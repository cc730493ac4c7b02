"""Model validation with k-fold cross-validation and rolling backtests."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flowcast.concurrency import run_concurrently
from flowcast.functions.metrics import mae
from flowcast.ml.candidates import Candidates, boosted_trees, compact_forest
from flowcast.ml.training import NoTrainingRowsError, TrainingSet, score_with_models
from flowcast.operators.evaluation import build_error_aggregates, select_best
from flowcast.operators.features import get_feature_names
from flowcast.operators.frames import create_small_table
from flowcast.operators.splits import (
    Period,
    filter_before,
    filter_to_period,
    assign_random_folds,
)
from flowcast.workspace import materialize

_TUNING_SCHEMA = "max_depth int, learning_rate double, history_rows bigint, rounds int, fold_maes array<double>"
_BACKTEST_SCHEMA = (
    "period_start date, history_rows bigint, holdout_rows bigint, target_offset bigint, "
    "zero_mae double, mae double"
)


def tune_boosted_trees(
    history: DataFrame,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.1, 0.3),
    num_trees: int = 10,
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate every combination of depth and learning rate on the same folds.

    `selected` marks the lowest mean MAE. Ties go to the lower depth, then the lower learning rate.
    """
    spark = history.sparkSession
    features = get_feature_names(history)
    folds_df = materialize(assign_random_folds(history, num_folds))
    grid = list(product(depths, learning_rates))

    def evaluate_fold(fold: int) -> Sequence[float]:
        candidates = {
            f"{depth}/{rate}": boosted_trees(
                maxIter=num_trees, maxDepth=depth, stepSize=rate
            )
            for depth, rate in grid
        }
        is_holdout = col("fold") == fold
        bundles = TrainingSet.of(folds_df.filter(~is_holdout), features).fit(candidates)
        scored, forecasts = score_with_models(folds_df.filter(is_holdout), bundles)
        errors = [mae(col("flow"), forecast) for forecast in forecasts.values()]
        return scored.agg(*errors).first()

    row_count = folds_df.count()
    errors_by_params = zip(
        *run_concurrently(
            spark, evaluate_fold, range(num_folds), row_count * len(grid)
        ),
        strict=True,
    )
    results = [
        (*params, row_count, num_trees, list(errors))
        for params, errors in zip(grid, errors_by_params, strict=True)
    ]
    mean_mae = expr(
        "aggregate(fold_maes, 0D, (total, error) -> total + error) / size(fold_maes)"
    )
    leaderboard = create_small_table(spark, results, _TUNING_SCHEMA).withColumn(
        "mae", mean_mae
    )
    return select_best(leaderboard, ties=["max_depth", "learning_rate"])


def rolling_backtest(
    features_df: DataFrame,
    periods: Sequence[Period],
    candidate: Candidates | None = None,
) -> DataFrame:
    """For each period, train a single `candidate` on all earlier rows and evaluate on the period.

    A period without earlier rows has no model, so its offset and `mae` are null. `features_df` is
    read many times, so it should come from `materialize_by_time`.
    """

    def evaluate_period(period: Period) -> tuple:
        holdout = filter_to_period(features_df, period)
        try:
            training = TrainingSet.of(
                filter_before(features_df, period.start), get_feature_names(features_df)
            )
        except NoTrainingRowsError:
            history_rows, offset = 0, None
            scored = holdout.withColumn("flow_pred", lit(None).cast("double"))
        else:
            history_rows, offset = training.row_count, training.offset
            (bundle,) = training.fit(candidate or compact_forest())
            scored = bundle.predict(holdout)
        errors = scored.agg(*build_error_aggregates()).first()
        return (
            period.start,
            history_rows,
            errors.scored_rows,
            offset,
            errors.zero_mae,
            errors.mae,
        )

    spark = features_df.sparkSession
    return create_small_table(
        spark, run_concurrently(spark, evaluate_period, periods), _BACKTEST_SCHEMA
    )
