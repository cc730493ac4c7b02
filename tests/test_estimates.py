"""Test approximate and randomized results against exact values, within their stated tolerances."""

import math
from collections import defaultdict

import numpy as np
import pytest

from flowcast.operators.splits import assign_random_folds, random_split
from flowcast.queries import features, features_sql, flows, flows_sql
from flowcast.schema import FEATURES
from tests.compare import assert_same_rows, connect, collect_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def assert_quantile(value, values, probability, tolerance):
    values = np.array(values, dtype=float)
    is_equal = np.isclose(values, value, rtol=1e-12, atol=0)
    assert is_equal.any()
    assert np.mean((values < value) & ~is_equal) <= probability + tolerance
    assert np.mean((values < value) | is_equal) >= probability - tolerance


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_flow_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = (
        connect(data_dir)
        .sql(flows_sql.HOURLY_NET_FLOW)
        .select("station, flow")
        .fetchall()
    )
    flows_by_station = group_by_key(exact)
    actual = collect_rows(flows.approx_flow_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(flows_by_station)
    for station, hours, min_flow, *quantiles, max_flow in actual:
        values = flows_by_station[station]
        assert (hours, min_flow, max_flow) == (len(values), min(values), max(values))
        for value, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(value, values, probability, 0.01)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_feature_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = (
        connect(data_dir)
        .sql(features_sql.HISTORY_VALUES)
        .select("feature, value")
        .fetchall()
    )
    values_by_feature = group_by_key(exact)
    actual = collect_rows(features.approx_feature_quantiles(spark, data_dir))
    expected_keys = [
        (name, percent) for name in FEATURES for percent in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:2] for row in actual], expected_keys)
    for feature, percent, count, value in actual:
        assert count == len(values_by_feature[feature])
        if count:
            assert_quantile(value, values_by_feature[feature], percent / 100, 0.005)
        else:
            assert value is None


@pytest.mark.parametrize("tables", ["learning_dir", "awkward_dir", "empty_dir"])
def test_monthly_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect(data_dir).sql(f"""
        SELECT coalesce(period, 'all'), count(*), count(DISTINCT trip_id),
               count(DISTINCT start_station),
               count(DISTINCT start_station || date_trunc('hour', start)::VARCHAR)
        FROM (SELECT *, {flows_sql.parse_day_first_sql("start_date")} AS start,
                     strftime(start, '%Y-%m') AS period FROM trips)
        WHERE start IS NOT NULL GROUP BY ROLLUP (period) ORDER BY 1
        """)
    actual = sorted(collect_rows(flows.approx_monthly_distinct_counts(spark, data_dir)))
    for row, exact_row in zip(actual, exact.fetchall(), strict=True):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_split_covers_history_and_offsets_labels_by_training_minimum(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(features.train_test_split(spark, data_dir))
    history = (
        connect(data_dir)
        .sql(features_sql.BUILD_FEATURES)
        .filter(features_sql.IN_HISTORY)
    )
    assert_same_rows(
        [row[:3] for row in rows], history.select("station, date, flow").fetchall()
    )
    offset = abs(min((row[2] for row in rows if row[3] == "train"), default=0))
    assert all(row[4:] == (offset, row[2] + offset) for row in rows)
    groups = [
        (key, row[3] == "test")
        for row in rows
        for key in ("all", row[0], f"{row[1]:%b}")
    ]
    for test_flags in group_by_key(groups).values():
        assert abs(np.mean(test_flags) - 0.3) <= 3 / math.sqrt(len(test_flags))


def test_split_ignores_partitioning_and_assigns_duplicates_independently(spark):
    df = spark.range(4000).selectExpr(
        "if(id < 2000, 0, id) AS station", "1 AS date", "id % 2 AS x"
    )
    split_rows = collect_rows(random_split(df))
    assert_same_rows(
        random_split(df.repartition(5).sortWithinPartitions("x")), split_rows
    )
    duplicate_test_flags = [row[-1] == "test" for row in split_rows if row[0] == 0]
    assert np.mean(duplicate_test_flags) == pytest.approx(0.3, abs=0.05)
    assert sorted(collect_rows(random_split(df, seed=1))) != sorted(split_rows)
    fold_sizes = dict(collect_rows(assign_random_folds(df, 3).groupBy("fold").count()))
    assert fold_sizes == pytest.approx({0: 1333, 1: 1333, 2: 1333}, rel=0.1)
