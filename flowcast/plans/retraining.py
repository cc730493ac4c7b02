"""Monitor a deployed model's error and retrain it when performance degrades."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, floor, lit

from flowcast.functions.times import day_key
from flowcast.ml.bundle import ModelBundle, load_model, save_model
from flowcast.ml.candidates import Candidates
from flowcast.ml.scoring import score_table
from flowcast.ml.training import train_and_select_on_split
from flowcast.operators.evaluation import build_error_aggregates
from flowcast.operators.features import get_feature_names
from flowcast.operators.frames import create_small_table
from flowcast.operators.splits import (
    Period,
    filter_before,
    filter_to_period,
    random_split,
    filter_from,
    materialize_by_time,
)
from flowcast.sources import files

_ACTIVE_MODEL_FILE = "in_force.json"
_REPORT_SCHEMA = (
    "period_start date, scored_rows bigint, zero_mae double, model_version int, known_rows bigint, "
    "target_offset bigint, threshold double, mae double, degraded boolean"
)


def deploy_model(
    spark: SparkSession, bundle: ModelBundle, out_dir: str, version: int, since: date
) -> None:
    """Save a model version, and mark it as active only after the save succeeds."""
    save_model(spark, bundle, f"{out_dir}/versions/{version}")
    files.write_json(
        spark,
        f"{out_dir}/{_ACTIVE_MODEL_FILE}",
        {"version": version, "since": str(since)},
    )


def load_active_model(spark: SparkSession, out_dir: str) -> ModelBundle:
    """Load the most recently deployed model version."""
    version = files.read_json(spark, f"{out_dir}/{_ACTIVE_MODEL_FILE}")["version"]
    return load_model(spark, f"{out_dir}/versions/{version}")


def retrain_on_degradation(
    features: DataFrame,
    out_dir: str,
    start: date,
    candidates: Candidates | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Run a walk-forward evaluation from `start`, and return one report row per non-empty period.

    A period is degraded if the model's MAE in it exceeds its test MAE. The next period then gets a
    new model version, with a new offset, trained on all preceding rows. `features` is read twice,
    so it should be materialized. After that, scoring a period reads only the weekly partitions
    that it overlaps.
    """
    spark = features.sparkSession
    feature_names = get_feature_names(features)
    # A row's train/test assignment does not depend on other rows, so all versions share one split.
    split_df = materialize_by_time(random_split(features), "week")
    report_rows, version, needs_training = [], 0, True
    for period in _find_non_empty_periods(split_df, start, period_days):
        if needs_training:
            version += 1
            selection = train_and_select_on_split(
                filter_before(split_df, period.start), feature_names, candidates
            )
            bundle = selection.winner
            history_rows = selection.board.first().history_rows
            deploy_model(spark, bundle, out_dir, version, period.start)
        scored = score_table(filter_to_period(split_df, period), bundle)
        row_count, zero_mae, mae = scored.agg(*build_error_aggregates()).first()
        needs_training = bundle.test_mae is not None and mae > bundle.test_mae
        model_info = (version, history_rows, bundle.offset, bundle.test_mae)
        report_rows.append(
            (period.start, row_count, zero_mae, *model_info, mae, needs_training)
        )
    return create_small_table(spark, report_rows, _REPORT_SCHEMA)


def _find_non_empty_periods(
    features: DataFrame, start: date, period_days: int
) -> list[Period]:
    period_index = floor(datediff(day_key(col("date")), lit(start)) / period_days)
    indices = sorted(
        i
        for (i,) in filter_from(features, start)
        .select(period_index)
        .distinct()
        .collect()
    )
    duration = timedelta(days=period_days)
    return [Period(start + i * duration, start + (i + 1) * duration) for i in indices]
