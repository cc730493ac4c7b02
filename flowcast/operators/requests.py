"""Scoring requests: flat JSON objects with one key per feature.

A missing key is an error but a null value is not, since a new station has no earlier flows to send.
Validation, parsing and export need no shuffle, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    json_object_keys,
    lit,
    to_json,
    transform,
    when,
)

from flowcast.functions.columns import quoted
from flowcast.functions.json_text import extract_json_fields, json_number
from flowcast.functions.times import hour_bucket
from flowcast.operators.frames import add_columns_without_inlining, create_small_table
from flowcast.schema import FEATURES
from flowcast.workspace import materialize

# Error message returned for each rejection status; %s is the offending feature.
ERROR_MESSAGES = {
    "malformed": "The request is not one JSON object",
    "missing_feature": "Missing feature in the input data: '%s'",
    "bad_value": "Unusable value in the input data: '%s'",
}

STATUSES = ("ok", *ERROR_MESSAGES)


def check_requests(
    requests: DataFrame, json_col: str = "body", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Validate requests, adding `status`, the first offending `feature`, and `feature_values`.

    The first matching status applies: `malformed` unless the text is a single JSON object,
    `missing_feature` if a key is missing, `bad_value` unless every value is null, a boolean or a
    finite number (quoted or not), and otherwise `ok`. Duplicate keys use the last value.
    `feature_values` holds doubles in `features` order, and is null unless the request is `ok`.
    """
    feature_names = lit(list(features))
    parsed = add_columns_without_inlining(
        requests, _members=extract_json_fields(col(json_col), features)
    )
    raw_values = expr(f"slice(array(_members.*), 1, {len(features)})")
    with_numbers = add_columns_without_inlining(
        parsed, _numbers=transform(raw_values, json_number)
    )
    # Only a null can indicate a missing key, so most requests are not parsed a second time.
    has_null = expr("_members IS NOT NULL AND exists(_numbers, x -> x IS NULL)")
    missing_key = when(
        has_null, get(array_except(feature_names, json_object_keys(json_col)), 0)
    )
    # NaN sorts above infinity, so one comparison finds both.
    not_finite = expr("transform(_numbers, x -> abs(x) >= double('inf'))")
    invalid_pos = array_position(not_finite, True).cast("int")
    checked = add_columns_without_inlining(
        with_numbers, _absent=missing_key, _unusable=get(feature_names, invalid_pos - 1)
    )
    status = expr(
        "CASE WHEN _members IS NULL THEN 'malformed' "
        "WHEN _absent IS NOT NULL THEN 'missing_feature' "
        "WHEN _unusable IS NOT NULL THEN 'bad_value' ELSE 'ok' END"
    )
    return checked.select(
        *map(quoted, requests.columns),
        status.alias("status"),
        coalesce("_absent", "_unusable").alias("feature"),
        when(status == "ok", col("_numbers")).alias("feature_values"),
    )


def read_json_records(
    requests: DataFrame, json_col: str = "body", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the valid requests, replacing `json_col` with one double column per feature."""
    passthrough_cols = [quoted(name) for name in requests.columns if name != json_col]
    feature_exprs = [
        f"feature_values[{i}] AS {quoted(name)}" for i, name in enumerate(features)
    ]
    valid_requests = check_requests(requests, json_col, features).filter(
        "status = 'ok'"
    )
    return valid_requests.selectExpr(*passthrough_cols, *feature_exprs)


def build_error_message(status: Column, feature: Column) -> Column:
    """Return the error message for a rejected request, or null for a valid one."""
    return coalesce(
        *[
            when(status == name, format_string(template, feature))
            for name, template in ERROR_MESSAGES.items()
        ]
    )


def export_json_records(
    df: DataFrame, features: Sequence[str] = FEATURES, json_col: str = "record"
) -> DataFrame:
    """Serialize each row as a request in `json_col`. Nulls are kept, as a missing key is an error."""
    record = expr(f"struct({', '.join(map(quoted, features))})")
    return df.withColumn(json_col, to_json(record, {"ignoreNullFields": "false"}))


def compare_request_keys(requests: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count the requests that contain each key and those that would be rejected for omitting it.

    Returns one row per required, standard or observed key `name`. Malformed requests are excluded.
    Requests logged twice are deduplicated, as are repeated keys within a request.
    """
    is_object = extract_json_fields(col("body"), []).isNotNull()
    # Append a null sentinel key to every request; its count is the total number of requests.
    key_names = array_append(array_distinct(json_object_keys("body")), None)
    deduplicated = (
        requests.filter(is_object)
        .select("request_id", key_names.alias("names"))
        .distinct()
    )
    key_counts = materialize(
        deduplicated.select(explode("names").alias("name")).groupBy("name").count()
    )
    total = sum(row["count"] for row in key_counts.filter("name IS NULL").collect())
    expected_keys = create_small_table(
        requests.sparkSession,
        [(name, name in required, name in FEATURES) for name in {*required, *FEATURES}],
        "name string, in_model boolean, in_standard boolean",
    )
    comparison = (
        expected_keys.join(key_counts.dropna(), "name", "full").fillna(False).fillna(0)
    )
    return comparison.selectExpr(
        *expected_keys.columns,
        "count AS sent",
        f"if(in_model, {total} - count, 0) AS refused",
    )


def get_request_statuses(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return `request_id`, `hour_start` (the hour received) and `status` for health metrics."""
    hour = hour_bucket(col("received_at")).alias("hour_start")
    return check_requests(requests, features=features).select(
        "request_id", hour, "status"
    )


def compute_hourly_health(statuses: DataFrame) -> DataFrame:
    """Aggregate `get_request_statuses` output into hourly totals, status counts and error rate."""
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    hourly_counts = statuses.groupBy("hour_start").agg(
        count("*").alias("requests"), *status_counts
    )
    return sum_health(hourly_counts)


def sum_health(counts: DataFrame) -> DataFrame:
    """Sum `compute_hourly_health` counts from disjoint sets of requests."""
    totals = [F.sum(name).alias(name) for name in ("requests", *STATUSES)]
    hourly_counts = counts.groupBy("hour_start").agg(*totals)
    return hourly_counts.withColumn("error_share", expr("(requests - ok) / requests"))
