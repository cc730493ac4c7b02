"""Tests for joining a large trips table to a stations table that is too large to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from flowcast.operators import frames, lookups
from flowcast.operators.flows import join_stations
from flowcast.queries import flows, flows_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

QUERY_SQL_PAIRS = [
    (flows.net_flow_by_arrival_time, flows_sql.NET_FLOW_BY_ARRIVAL_TIME),
    (flows.net_flow_with_one_sided_hours, flows_sql.NET_FLOW_WITH_ONE_SIDED_HOURS),
    (flows.hourly_net_flow, flows_sql.HOURLY_NET_FLOW),
]


@pytest.fixture
def as_if_large(settings, monkeypatch, spark):
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 1)
    monkeypatch.setattr(frames, "MAX_TASKS", 5)
    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 20)
    with settings(NO_BROADCAST_CONF):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_network(spark, num_trips):
    """Build skewed trips and stations, with half of all trip starts and ends at station 1.

    Some station IDs are null, unmatched or duplicated.
    """
    trips = spark.range(num_trips).selectExpr(
        "id AS trip_id",
        "if(id % 2 = 0, 1, if(id % 3 = 0, NULL, id % 997)) AS start_station",
        "if(id % 4 < 2, 1, if(id % 5 = 0, NULL, id % 991)) AS end_station",
    )
    stations = spark.range(903).selectExpr(
        "nullif(id % 900, 0) AS id", "nullif(id, 7) AS zip"
    )
    return trips, stations


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_counts_trips_without_sorting(spark, awkward_dir, as_if_large, query, sql):
    counts = query(spark, awkward_dir)
    assert "Sort" not in get_executed_plan(counts)
    assert_matches_sql(counts, sql, awkward_dir)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_large_join_handles_null_unmatched_and_duplicate_keys(spark, request, how):
    expected = collect_rows(
        join_stations(*make_skewed_network(spark, 3000), how, ["zip"])
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        join_stations(*make_skewed_network(spark, 3000), how, ["zip"]), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_partitions_scale_with_input_size_despite_key_skew(
    spark, settings, monkeypatch, how
):
    # spark.range is estimated at 8 bytes per row, so this is 1,000 rows per task.
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 8000)
    monkeypatch.setattr(lookups, "ROWS_PER_SHARE", 250)
    base_partitions = spark.sparkContext.defaultParallelism + 1
    for num_partitions in (base_partitions, 4 * base_partitions):
        trips, stations = make_skewed_network(spark, 1000 * num_partitions)
        with settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "2"}):
            joined = join_stations(trips, stations.dropDuplicates(["id"]), how, ["zip"])
            partition_sizes = [
                size
                for _, size in collect_rows(
                    joined.groupBy(spark_partition_id()).count()
                )
            ]
        assert len(partition_sizes) == num_partitions and max(partition_sizes) < 2500


def test_small_stations_table_is_still_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 1)
    plan = get_executed_plan(
        join_stations(*make_skewed_network(spark, 3000), details=["zip"])
    )
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
