import csv

import pytest
from pyspark.sql.functions import hour

from flowcast.operators import flows
from flowcast.operators.frames import create_small_table
from flowcast.operators.lags import add_lags
from flowcast.plans.exports import export_sorted
from flowcast.queries.quality import trip_loss_audit
from flowcast.schema import STATIONS_SCHEMA, TRIPS_SCHEMA
from flowcast.sources.tables import read_trips_and_stations
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def network(spark):
    rides = [
        ("8:05", "8:20", 1, 2),
        ("8:10", "8:30", 1, 2),
        ("8:50", "9:10", 2, 1),
        ("9:15", "9:25", 1, 2),
        ("11:00", "11:30", 1, 1),
        ("11:10", "11:20", 1, 99),
        ("11:40", "11:50", 1, 3),
    ]
    trips = [
        (
            trip_id,
            f"1/7/2015 {start}",
            f"1/7/2015 {end}",
            origin,
            destination,
            None,
            None,
        )
        for trip_id, (start, end, origin, destination) in enumerate(rides)
    ]
    stations = [
        (n, None, None, None, zip_code, None)
        for n, zip_code in {1: 100, 2: 200, 3: None}.items()
    ]
    return create_small_table(spark, trips, TRIPS_SCHEMA), create_small_table(
        spark, stations, STATIONS_SCHEMA
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, 8, 1, None), (1, 11, 1, 1), (2, 8, -1, None)]),
        (
            {"how": "full"},
            [
                (1, 8, 1, None),
                (1, 9, 1, 1),
                (1, 11, 1, 1),
                (2, 8, -1, None),
                (2, 9, -1, -1),
            ],
        ),
        (
            {"arrival_time": "end_date"},
            [(1, 9, 0, None), (1, 11, 1, 0), (2, 8, -1, None)],
        ),
    ],
)
def test_net_flow_and_first_lag_match_expected_values(network, options, expected):
    lagged = add_lags(flows.hourly_net_flow(*network, **options))
    assert_same_rows(
        lagged.select("station", hour("date"), "flow", "last_1_flow"), expected
    )


def test_rejects_unsupported_join_type(network):
    with pytest.raises(ValueError, match="left"):
        flows.hourly_net_flow(*network, how="left")


@pytest.mark.parametrize("how", ["inner", "full"])
def test_single_aggregation_matches_joined_counts(spark, awkward_dir, how):
    trips, stations = read_trips_and_stations(spark, awkward_dir)
    joined = flows.join_stations(trips, stations)
    expected = flows.join_counts(
        flows.hourly_departures(joined), flows.hourly_arrivals(joined), how
    )
    assert_same_rows(
        flows.add_flow(flows.compute_hourly_counts(trips, stations), how),
        collect_rows(expected),
    )


def test_hourly_flow_sums_to_zero_when_all_stations_have_a_zip(spark, awkward_dir):
    trips, stations = read_trips_and_stations(spark, awkward_dir)
    flow = flows.hourly_net_flow(trips, stations.fillna(0, ["zip"]), how="full")
    assert {total for _, total in collect_rows(flow.groupBy("date").sum("flow"))} == {0}


def test_export_is_sorted_and_overwrites_previous_output(spark, settings, tmp_path):
    df = spark.range(2000).selectExpr(
        "id * 7 % 13 AS station", "id * 31 % 2003 AS hour"
    )
    export_sorted(df.limit(5), ["station", "hour"], str(tmp_path))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_rows(
            export_sorted(df, ["station", "hour"], str(tmp_path))
        )
    parts = [
        list(csv.reader(p.read_text().splitlines()))
        for p in sorted(tmp_path.glob("*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == ["station", "hour"] for part in parts)
    written = [tuple(map(int, line)) for part in parts for line in part[1:]]
    assert written == sorted(collect_rows(df))
    assert sorted(numbered_rows) == [
        (n, *row) for n, row in enumerate(written, start=1)
    ]


def test_quarantine_contains_exactly_the_dropped_trips(spark, awkward_dir, tmp_path):
    audit = trip_loss_audit(spark, awkward_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.columns == [*TRIPS_SCHEMA.names, "outcome"]
    dropped_counts = audit.filter("outcome != 'counted'").select("outcome", "trip_rows")
    assert_same_rows(
        quarantine.groupBy("outcome").count(), collect_rows(dropped_counts)
    )
