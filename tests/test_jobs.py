"""End-to-end tests for the batch jobs: persisted outputs and stop/resume behavior."""

import csv
import json
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from flowcast import cli
from flowcast.ml.bundle import load_model
from flowcast.ml.candidates import boosted_trees, random_forest
from flowcast.operators.splits import DEFAULT_HOLDOUT, Period, filter_before
from flowcast.plans import forecast, retraining
from flowcast.queries import features_sql
from flowcast.queries.features import feature_rows, prepare_datasets, train_test_split
from flowcast.sources.tables import read_inputs
from flowcast.workspace import materialize
from tests.compare import assert_matches_sql


@pytest.fixture
def tiny(spark):
    return {
        "random_forest": random_forest(numTrees=2, maxDepth=2),
        "boosted_trees": boosted_trees(maxIter=2, maxDepth=2),
    }


def test_exported_columns_depend_on_input_and_rerun_overwrites_files(
    spark, awkward_dir, tmp_path
):
    prepare_datasets(spark, awkward_dir, str(tmp_path))
    rerun_result = prepare_datasets(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_result, features_sql.PREPARE_DATASETS, awkward_dir)
    part_file = next((tmp_path / "datasets" / "history").glob("*.csv"))
    header = set(next(csv.reader(part_file.read_text().splitlines())))
    assert {"events_Rain", "events_Rain ", "events_RAIN_2", "events_rain_3"} <= header
    assert (
        not {"cloudcover", "max_gust_speedmph", "events_Rain-Thunderstorm", "row_no"}
        & header
    )


def test_trips_require_only_id_timestamp_and_station_columns(
    spark, awkward_dir, tmp_path
):
    for name, table in read_inputs(spark, awkward_dir)._asdict().items():
        table.drop("rider_type", "loaded_at").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    datasets = prepare_datasets(spark, str(tmp_path))
    assert_matches_sql(datasets, features_sql.PREPARE_DATASETS, awkward_dir)
    spark.range(1).toDF("trip_id").write.parquet(f"{tmp_path}/fewer/trips.parquet")
    with pytest.raises(ValueError, match="start_station"):
        read_inputs(spark, f"{tmp_path}/fewer")


def test_empty_holdout_reports_null_metrics(spark, awkward_dir, tmp_path, tiny):
    next_year = Period(date(2016, 1, 1), date(2016, 2, 1))
    inputs = read_inputs(spark, awkward_dir)
    (summary,) = forecast.run_forecast(inputs, str(tmp_path), next_year, tiny).collect()
    assert summary.holdout_rows == 0
    assert {summary.zero_mae, summary.mae, summary.mape, summary.shifted_mape} == {None}


def test_degraded_week_triggers_new_model_version(spark, awkward_dir, tmp_path, tiny):
    df = feature_rows(spark, awkward_dir)
    drifted_flow_expr = (
        "flow * if(date < '2015-08-01', 1, if(date < '2015-08-08', 50, 0))"
    )
    df = materialize(df.withColumn("flow", expr(drifted_flow_expr)))
    estimators = {"random_forest": tiny["random_forest"]}
    report = retraining.retrain_on_degradation(
        df, str(tmp_path), DEFAULT_HOLDOUT.start, estimators
    )
    weeks = report.collect()
    assert [week.period_start.day for week in weeks] == [1, 15, 29]
    assert [week.model_version for week in weeks] == [1, 2, 2]
    assert [week.degraded for week in weeks] == [True, False, False]
    assert all(week.degraded == (week.mae > week.threshold) for week in weeks)
    for prev_week, week in pairwise(weeks):
        history = filter_before(df, week.period_start)
        expected_count = history.count() if prev_week.degraded else prev_week.known_rows
        assert week.known_rows == expected_count
    assert weeks[1].target_offset > weeks[0].target_offset
    assert (
        load_model(spark, str(tmp_path / "versions" / "1")).offset
        == weeks[0].target_offset
    )
    assert (
        retraining.load_active_model(spark, str(tmp_path)).offset
        == weeks[-1].target_offset
    )


def test_cli_runs_query_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "trip_loss_audit", "--data", awkward_dir, "--out", str(tmp_path)]
    )
    output_dir = tmp_path / "queries" / "trip_loss_audit"
    assert spark.read.parquet(str(output_dir / "result")).count() == 6
    assert (output_dir / "quarantine").is_dir()
