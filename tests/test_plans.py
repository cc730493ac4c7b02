"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from flowcast import workspace
from flowcast.ml.bundle import load_model
from flowcast.ml.scoring import score_records
from flowcast.operators.features import join_weather_and_add_lags
from flowcast.operators.flows import (
    count_daily_departures,
    hourly_arrivals,
    hourly_departures,
    hourly_net_flow,
    join_stations,
)
from flowcast.operators.profiles import compute_feature_ranges
from flowcast.operators.splits import (
    Period,
    filter_to_period,
    filter_to_matching_days,
    materialize_by_time,
)
from flowcast.queries import features, flows, models
from flowcast.sources.tables import read_table
from tests.compare import assert_same_rows, connect
from tests.scans import recorded_scans

# Lower Spark's size thresholds so that small tables get the same plans as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_net_flow_uses_one_pruned_scan_one_parse_and_one_shuffle(spark, sample_dir):
    plan = get_executed_plan(flows.hourly_net_flow(spark, sample_dir))
    (columns,) = re.findall(r"FileScan parquet \[(trip_id.*?)\]", plan)
    assert (
        re.sub(r"#\w+", "", columns) == "trip_id,start_date,start_station,end_station"
    )
    assert plan.count("regexp_replace") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_feature_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir
):
    plan = get_executed_plan(features.build_features(spark, sample_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_requests_are_parsed_once_and_scored_without_a_shuffle(
    spark, awkward_dir, awkward_model
):
    requests = read_table(spark, awkward_dir, "score_requests")
    plan = get_executed_plan(
        score_records(requests, load_model(spark, awkward_model)).filter(
            "status = 'ok'"
        )
    )
    assert plan.count("from_json") == 1
    assert not re.search("Python|Exchange", plan)


@pytest.mark.parametrize(
    "count",
    [
        hourly_net_flow,
        lambda *tables: hourly_departures(join_stations(*tables)),
        lambda *tables: hourly_arrivals(join_stations(*tables)),
        lambda *tables: count_daily_departures(join_stations(*tables)),
    ],
    ids=["flow", "departures", "arrivals", "daily"],
)
def test_station_joins_split_skewed_partitions_when_not_broadcast(
    spark, settings, count
):
    trips = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS trip_id",
        "concat(id % 28 + 1, '/7/2015 ', id % 23, ':00') AS start_date",
        "if(id % 3 = 0, id % 997, 1) AS start_station",
        "if(id % 5 = 0, id % 991, 1) AS end_station",
    )
    stations = spark.range(1000).selectExpr(
        "id", "'' AS name", "0D AS lat", "0D AS long", "id AS zip", "9L AS dock_count"
    )
    expected = sorted(count(trips, stations).collect())
    with settings(LARGE_TABLE_CONF):
        counts = count(trips, stations)
        assert sorted(counts.collect()) == expected
        assert get_executed_plan(counts).count("SortMergeJoin(skew=true)") == 2


def test_both_weather_joins_split_skewed_partitions(spark, settings):
    flow = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS station",
        "TIMESTAMP_NTZ'2015-07-01 08:00' AS date",
        "if(id % 3 = 0, id % 997, 1) AS zip",
        "id % 7 AS flow",
    )
    weather = spark.range(1000).selectExpr(
        "id AS row_no", "DATE'2015-07-01' AS date", "id AS zip"
    )
    with settings(LARGE_TABLE_CONF):
        joined_df = join_weather_and_add_lags(
            workspace.materialize(flow), workspace.materialize(weather)
        )
        assert len(joined_df.collect()) == 60_000
        assert get_executed_plan(joined_df).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize(
    ("unit", "start", "end", "days_scanned"),
    [
        ("month", date(2015, 8, 1), date(2015, 9, 1), 31),
        ("month", datetime(2015, 6, 30, 23), datetime(2015, 7, 1, 1), 61),
        ("week", date(2015, 8, 1), date(2015, 8, 8), 14),
    ],
)
def test_period_filter_prunes_partitions(spark, unit, start, end, days_scanned):
    hour_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ'2015-01-01') AS date"
    partitioned_df = materialize_by_time(
        spark.range(24 * 300).selectExpr(hour_expr), unit
    )
    with recorded_scans(spark) as scans:
        row_count = filter_to_period(partitioned_df, Period(start, end)).count()
    assert row_count == (end - start) / timedelta(hours=1)
    assert [scan.rows for scan in scans] == [24 * days_scanned]


def test_matching_days_filter_prunes_weekly_partitions(spark):
    days = spark.range(70).selectExpr(
        "date_add(DATE'2015-01-05', int(id)) AS date", "id"
    )
    partitioned_df = materialize_by_time(days, "week")
    with recorded_scans(spark) as scans:
        assert (
            filter_to_matching_days(
                partitioned_df, days.filter("id IN (3, 4, 66)")
            ).count()
            == 3
        )
    assert [scan.rows for scan in scans] == [14]


def test_holdout_scoring_scans_only_holdout_rows(spark, awkward_dir, awkward_model):
    scored_df = models.score_holdout(spark, awkward_dir, awkward_model)
    with recorded_scans(spark) as scans:
        row_count = len(scored_df.collect())
    assert [scan.rows for scan in scans] == [row_count]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        workspace.get_shared_folder(spark) in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)


def test_feature_ranges_attach_feature_names_after_aggregation(spark):
    ranges = compute_feature_ranges(
        spark.range(4).selectExpr("id AS a", "id > 0 AS b"), ["a", "b"]
    )
    assert_same_rows(ranges, [("a", 4, 1.5, 0.0, 3.0), ("b", 4, 0.75, 0.0, 1.0)])
    plan = ranges._jdf.queryExecution().optimizedPlan().toString()
    assert "[a,b]" in plan.splitlines()[0]
