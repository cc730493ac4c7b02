"""Feature importances and learning curves for fitted tree ensembles."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.ml.boosting import BoostedTrees
from flowcast.ml.bundle import BinnedModel, ModelBundle
from flowcast.ml.training import ModelSelection
from flowcast.operators.evaluation import select_best
from flowcast.operators.frames import create_small_table


def feature_importance(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """Return each feature's share of the model's total squared error reduction, and its rank."""
    if isinstance(bundle.model, BinnedModel):
        importances = [
            gain / (sum(bundle.model.gains) or 1) for gain in bundle.model.gains
        ]
    else:
        importances = bundle.regressor.featureImportances.toArray().tolist()
    ranking = sorted(range(len(importances)), key=lambda i: (-importances[i], i))
    rows = [
        (bundle.space.names[i], i + 1, importances[i], rank)
        for rank, i in enumerate(ranking, 1)
    ]
    return create_small_table(
        spark,
        rows,
        "feature string, position int, importance double, importance_rank int",
    )


def compute_boosting_curve(selection: ModelSelection) -> DataFrame:
    """Compute the selected boosted model's training and test error after each round.

    `best` flags the round with the lowest test error. Each curve takes one pass over its data.
    """
    model = selection.winner.regressor
    training = selection.training

    def evaluate_rounds(df: DataFrame, loss: str) -> list[float]:
        if isinstance(model, BoostedTrees):
            power = {"absolute": 1, "squared": 2}[loss]
            return model.errors_by_round(training.labelled_arrays(df), power)
        return model.evaluateEachIteration(training.labelled(df), loss)

    test_df = selection.rows.filter("split = 'test'")
    test_count = test_df.count()
    train_mse = evaluate_rounds(training.rows, "squared")
    test_mae = [None] * len(train_mse)
    if test_count:
        test_mae = evaluate_rounds(test_df, "absolute")
    rows = [
        (num_trees, training.row_count + test_count, *errors)
        for num_trees, errors in enumerate(
            zip(train_mse, test_mae, strict=True), start=1
        )
    ]
    schema = "round int, history_rows bigint, train_mse double, test_mae double"
    return select_best(
        create_small_table(test_df.sparkSession, rows, schema),
        "test_mae",
        ["round"],
        "best",
    )
