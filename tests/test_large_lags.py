"""Tests for lag features on large tables, where the task count scales with input size."""

import re

from flowcast.operators import frames
from flowcast.operators.lags import add_clock_lags, add_lags, summarize_lag_ages
from tests.compare import assert_same_rows


def test_clock_lag_partitions_scale_with_input_size(spark, monkeypatch):
    def get_num_partitions(num_rows):
        flow = spark.range(num_rows).selectExpr(
            "id div 4 AS station",
            "timestampadd(HOUR, id % 4, TIMESTAMP_NTZ '2015-06-01 22:00:00') AS date",
            "id AS flow",
        )
        lagged = add_clock_lags(flow, lags=[2]).select("flow", "flow_2h_ago")
        assert_same_rows(
            lagged, [(n, n - 2 if n % 4 >= 2 else 0) for n in range(num_rows)]
        )
        return lagged.rdd.getNumPartitions()

    # spark.range is estimated at 8 bytes per row, so this is 20 rows per task.
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 160)
    base_partitions = spark.sparkContext.defaultParallelism + 1
    assert (
        get_num_partitions(20 * base_partitions),
        get_num_partitions(60 * base_partitions),
    ) == (base_partitions, 3 * base_partitions)


def make_two_hourly_flows(spark, num_rows):
    """Build a DataFrame with four flow records per station, two hours apart."""
    return spark.range(num_rows).selectExpr(
        "id div 4 AS station",
        "timestampadd(HOUR, id % 4 * 2, TIMESTAMP_NTZ '2015-06-01 22:00:00') AS date",
        "id AS flow",
    )


def test_row_lag_partitions_scale_with_input_size(spark, monkeypatch):
    def get_num_partitions(num_rows):
        lagged = add_lags(make_two_hourly_flows(spark, num_rows), lags=[2]).select(
            "flow", "last_2_flow"
        )
        assert_same_rows(
            lagged, [(n, n - 2 if n % 4 >= 2 else None) for n in range(num_rows)]
        )
        return lagged.rdd.getNumPartitions()

    monkeypatch.setattr(frames, "BYTES_PER_TASK", 160)
    base_partitions = spark.sparkContext.defaultParallelism + 1
    assert (
        get_num_partitions(20 * base_partitions),
        get_num_partitions(60 * base_partitions),
    ) == (base_partitions, 3 * base_partitions)


def test_lag_age_partitions_scale_with_input_size(spark, monkeypatch):
    def get_num_partitions(num_rows):
        ages = summarize_lag_ages(make_two_hourly_flows(spark, num_rows), lags=[2])
        assert_same_rows(ages, [(2, num_rows // 2, 0.0, 4.0, 4)])
        plan = ages._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(station#\w+, (\d+)\)", plan)[1])

    monkeypatch.setattr(frames, "BYTES_PER_TASK", 160)
    base_partitions = spark.sparkContext.defaultParallelism + 1
    assert (
        get_num_partitions(20 * base_partitions),
        get_num_partitions(60 * base_partitions),
    ) == (base_partitions, 3 * base_partitions)
