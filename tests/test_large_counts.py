"""Tests for count aggregations on large tables, where the task count scales with input size."""

import re

import pytest

from flowcast.operators import frames
from flowcast.queries import flows
from tests.compare import assert_same_rows, collect_rows


def test_trip_count_partitions_scale_with_input_size(
    spark, sample_dir, learning_dir, monkeypatch
):
    def get_num_partitions(data_dir):
        plan = (
            flows.approx_flow_quantiles(spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
        return int(re.search(r", (\d+)\), REPARTITION_BY_NUM", plan.toString())[1])

    expected = collect_rows(
        flows.approx_flow_quantiles(spark, sample_dir).drop("p05", "p50", "p95")
    )
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 200)
    assert get_num_partitions(learning_dir) > 5 * get_num_partitions(sample_dir)
    monkeypatch.setattr(frames, "MAX_TASKS", 3)
    actual = flows.approx_flow_quantiles(spark, sample_dir)
    assert_same_rows(actual.drop("p05", "p50", "p95"), expected)
