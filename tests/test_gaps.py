import math
import random
from datetime import date

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcast.operators import series
from flowcast.operators.frames import create_small_table
from flowcast.operators.gaps import fill_gaps, list_gaps
from flowcast.operators.weather import clean_weather
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows


def make_numbered_rows(series_list):
    return [
        (key, i, v)
        for key, values in enumerate(series_list)
        for i, v in enumerate(values)
    ]


def table(spark, series_list):
    rows = make_numbered_rows(series_list)
    random.Random(0).shuffle(rows)
    return create_small_table(spark, rows, "zip bigint, row_no bigint, value double")


def fill_value_gaps(df, in_blocks=False):
    return fill_gaps(df, ["value"], order_by=["row_no"], in_blocks=in_blocks)


def test_fills_interior_gaps_with_successive_midpoints_and_leaves_edges_null(spark):
    inputs = [[10, None, 20], [10, None, math.nan, None, 26]]
    inputs += [[None, 5, 7], [5, 7, None], [None] * 2]
    expected = [
        [10, 15, 20],
        [10, 18, 22, 24, 26],
        [None, 5, 7],
        [5, 7, None],
        [None] * 2,
    ]
    assert_same_rows(
        fill_value_gaps(table(spark, inputs)), make_numbered_rows(expected)
    )


def test_infinite_and_huge_values_are_not_treated_as_missing(spark):
    inf, huge = math.inf, 1.5e308
    inputs = [
        [10, None, inf],
        [-inf, None, None, 3],
        [inf, None, inf],
        [huge, None, -huge],
    ]
    expected = [
        [10, inf, inf],
        [-inf, -inf, -inf, 3],
        [inf, inf, inf],
        [huge, 0, -huge],
    ]
    assert_same_rows(
        fill_value_gaps(table(spark, inputs)), make_numbered_rows(expected)
    )


def test_gap_between_opposite_infinities_drops_only_the_affected_column(spark):
    days = [
        ("1/7/2015", 10, -math.inf),
        ("2/7/2015", None, None),
        ("3/7/2015", math.inf, math.inf),
    ]
    rows = [(row_no, 100, *day, None) for row_no, day in enumerate(days)]
    schema = (
        "row_no long, zip long, date string, wind double, rain double, events string"
    )
    cleaned = clean_weather(create_small_table(spark, rows, schema))
    assert "rain" not in cleaned.columns
    assert_same_rows(cleaned.select("wind"), [(10,), (math.inf,), (math.inf,)])


@examples(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e3, 1e3), max_size=25),
        min_size=10,
        max_size=30,
    )
)
def test_fill_matches_brute_force_and_is_idempotent(spark, series_list):
    expected = make_numbered_rows(map(brute_force.fill_gaps, series_list))
    filled = fill_value_gaps(table(spark, series_list))
    assert_same_rows(filled, expected)
    assert_same_rows(fill_value_gaps(filled), expected)


def test_fills_series_longer_than_window_buffer(spark):
    rng = random.Random(5)
    long_series = [
        [rng.choice([None, None, rng.random()]) for _ in range(6000)] + [None] * 9
    ]
    assert_same_rows(
        fill_value_gaps(table(spark, long_series)),
        make_numbered_rows(map(brute_force.fill_gaps, long_series)),
    )


def test_blockwise_results_match_when_gaps_span_entire_blocks(spark):
    rng = random.Random(3)
    random_gaps = [rng.choice([None, None, rng.random()]) for _ in range(300)]
    sparse = [None] * 250 + [4.0] + [None] * 500 + [8.0] + [None] * 250
    series_list = [
        [1.0, None, 2.0],
        random_gaps,
        [None, 3.0],
        sparse,
        [None] * 300,
        [5.0, None, 6.0],
    ]
    df = table(spark, series_list)
    assert_same_rows(
        fill_value_gaps(df, in_blocks=True),
        make_numbered_rows(map(brute_force.fill_gaps, series_list)),
    )
    expected, blockwise = (
        list_gaps(df, ["value"], ["zip"], ["row_no"], in_blocks)
        for in_blocks in (False, True)
    )
    assert_same_rows(blockwise, collect_rows(expected))


def test_skewed_zip_and_date_is_split_into_balanced_blocks_and_filled_exactly(spark):
    num_rows = 3 * series.SHORT_SERIES_ROWS + 1
    raw = spark.range(num_rows).selectExpr(
        "id AS row_no",
        "'1/7/2015' AS date",
        "100L AS zip",
        "if(id % 3 = 0, double(id), NULL) AS heat",
        "string(NULL) AS events",
    )
    assert series.has_long_series(raw, ["zip"])
    assert not series.has_long_series(raw, ["row_no"])
    block_sizes = (
        series.split_into_blocks(raw, ["zip"], ["row_no"])
        .groupBy(series.BLOCK_COLUMN)
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < num_rows / 4
    heat = [n + (0, 0.5, 0.25)[n % 3] for n in range(num_rows)]
    expected = [
        (n, date(2015, 7, 1), 100, value, "sunny") for n, value in enumerate(heat)
    ]
    assert_same_rows(clean_weather(raw), expected)


def test_duplicate_rows_are_numbered_consecutively_across_blocks(spark):
    df = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "1 AS value")
    numbered = series.add_row_numbers(df, ["key"], ["value"], "place", in_blocks=True)
    expected = [(0, 1, n) for n in range(1, 501)] + [
        (key, 1, 1) for key in range(500, 600)
    ]
    assert_same_rows(numbered, expected)


def test_single_unfilled_gap_drops_column_for_all_zips(spark):
    rows = [
        (1, "1/7/2015", 100, 1, 1.0, "ok", None),
        (2, "3/7/2015", 100, 3, 2.0, "ok", "Fog"),
        (3, "2/7/2015", 100, None, 3.0, None, None),
        (4, "1/7/2015", 200, 7, None, "ok", ""),
        (5, "no date", 200, None, 1.0, "ok", None),
        (6, "1/7/2015", None, None, 1.0, "ok", None),
    ]
    schema = (
        "row_no long, Date string, Zip long, `Max Heat` int, Gust double, Note string, "
        "Events string"
    )
    cleaned = clean_weather(create_small_table(spark, rows, schema))
    assert cleaned.columns == ["row_no", "date", "zip", "max_heat", "events"]
    expected = [(1, 1, "sunny"), (2, 3, "Fog"), (3, 2, "sunny"), (4, 7, "")]
    assert_same_rows(cleaned.drop("date", "zip"), expected)


def test_detects_leading_and_trailing_gaps_with_more_than_64_measures(spark):
    null_row_by_measure = {2: 0, 62: 2, 63: 1, 64: 2}
    raw = spark.range(3).selectExpr(
        "array(9223372036854775807L, -9223372036854775807L, 5L)[id] AS row_no",
        "if(id = 0, '31/12/1969', '1/1/1970') AS date",
        "1L AS zip",
        "'Rain' AS events",
        *[
            f"if(id = {null_row_by_measure.get(i, -1)}, NULL, 1D) AS m{i}"
            for i in range(66)
        ],
    )
    assert set(raw.columns) - set(clean_weather(raw).columns) == {"m2", "m62", "m64"}
