import math

import pytest

from flowcast.operators import frames, quality
from flowcast.operators.encoding import one_hot_encode
from flowcast.operators.frames import create_small_table
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def patchy(spark):
    rows = [(1, 1.0, "", None), (2, math.nan, "NA", "x"), (2, None, "b", "x")]
    return create_small_table(
        spark, rows, "id int, `wind.max` double, note string, Zone string"
    )


def test_normalizes_column_names_without_trimming(spark):
    raw = create_small_table(spark, [], "`Max TemperatureF` int, ` CloudCover` int")
    assert frames.normalize_columns(raw).columns == ["max_temperaturef", "_cloudcover"]


def test_rejects_column_names_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="start_date"):
        frames.normalize_columns(
            create_small_table(spark, [], "`Start Date` int, start_date int")
        )


def test_projection_selects_renames_and_drops_columns(patchy):
    projected = frames.project_columns(
        patchy, ["wind.max", "id", "note"], {"id": "key"}, ["note"]
    )
    assert projected.columns == ["wind.max", "key"]


def test_constant_fill_and_distinct_values(patchy):
    assert_same_rows(frames.get_distinct_values(patchy, "Zone"), [("x",)])
    filled = frames.fill_constant(patchy, "Zone", "none")
    assert_same_rows(frames.get_distinct_values(filled, "Zone"), [("none",), ("x",)])


def test_union_resolves_columns_by_name_and_keeps_duplicates(spark):
    df = create_small_table(spark, [(1, 2), (1, 2)], "a int, b int")
    unioned = frames.union_all([df, df.select("b", "a"), df.select("b")])
    assert_same_rows(unioned, [(1, 2)] * 4 + [(None, 2)] * 2)


def test_first_rows_and_shape(patchy):
    first_rows = frames.get_first_rows(patchy.select("note"), ["note"], 2)
    assert collect_rows(first_rows) == [(1, ""), (2, "NA")]
    assert collect_rows(frames.compute_table_shape(patchy)) == [(3, 4)]


def test_null_and_nan_are_missing_but_empty_string_is_not(patchy):
    expected = [("id", 3, 0), ("wind.max", 3, 2), ("note", 3, 0), ("Zone", 3, 1)]
    assert_same_rows(quality.null_profile(patchy), expected)
    assert quality.drop_incomplete_columns(patchy).columns == ["id", "note"]


def test_assert_complete_reports_incomplete_columns_or_returns_input(patchy):
    with pytest.raises(
        quality.IncompleteTableError, match=r"Zone \(1\), wind.max \(2\)"
    ):
        quality.assert_complete(patchy)
    assert quality.assert_complete(patchy, ["id", "note"]) is patchy


def test_one_hot_disambiguates_case_variants_and_preserves_standard_names(spark):
    values = ["rain", "Rain", "RAIN", "Rain ", "", "hail", "Hail", "a.`b`"]
    encoded = one_hot_encode(
        create_small_table(
            spark, [(value,) for value in sorted(values)], "events string"
        )
    )
    suffixes = ["", "Hail", "RAIN_2", "Rain", "Rain ", "a.`b`", "hail_2", "rain_3"]
    assert encoded.columns == [f"events_{suffix}" for suffix in suffixes]
    assert collect_rows(encoded) == [tuple(i == j for j in range(8)) for i in range(8)]


def test_one_hot_encodes_unknown_categories_and_nulls_as_false(spark):
    events = create_small_table(spark, [("Fog",), ("Snow",), (None,)], "events string")
    assert collect_rows(one_hot_encode(events, categories=["Fog"])) == [
        (True,),
        (False,),
        (False,),
    ]


def test_one_hot_does_not_truncate_large_vocabulary(spark):
    events = spark.range(10_001).selectExpr("format_string('%05d', id) AS events")
    assert one_hot_encode(events).columns == [
        f"events_{number:05d}" for number in range(10_001)
    ]
