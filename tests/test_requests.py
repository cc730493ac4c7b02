import json
import random

import pytest

from flowcast.operators.frames import create_small_table
from flowcast.operators.requests import check_requests
from flowcast.queries import features_sql
from flowcast.queries.requests import export_scoring_records
from flowcast.schema import FEATURES
from flowcast.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, connect, collect_rows

REQUIRED_FEATURES = ("station", "last_1_flow", "hour")


def assert_matches_brute_force(spark, bodies):
    requests = create_small_table(spark, [(body,) for body in bodies], "body string")
    for body, *result in collect_rows(
        check_requests(requests, features=REQUIRED_FEATURES)
    ):
        assert tuple(result) == brute_force.check_request(body, REQUIRED_FEATURES), body


def test_validation_results_for_known_requests(spark):
    expected_by_body = {
        '{"hour": 8, "station": 1, "last_1_flow": 2, "x": 0}': ("ok", None, [1, 2, 8]),
        '{"station": "1", "last_1_flow": null, "hour": true}': (
            "ok",
            None,
            [1, None, 1],
        ),
        '{"station": 1}': ("missing_feature", "last_1_flow", None),
        '{"station": [], "last_1_flow": 1}': ("missing_feature", "hour", None),
        '{"hour": "x", "last_1_flow": {}, "station": 1}': (
            "bad_value",
            "last_1_flow",
            None,
        ),
        "oops": ("malformed", None, None),
        "[1]": ("malformed", None, None),
    }
    requests = create_small_table(
        spark, [(body,) for body in expected_by_body], "body string"
    )
    expected = [(body, *result) for body, result in expected_by_body.items()]
    assert_same_rows(check_requests(requests, features=REQUIRED_FEATURES), expected)


def test_json_parser_length_and_depth_limits(spark):
    def make_extra_fields(key_length, num_digits, depth):
        return [
            f'"{"k" * key_length}": 1',
            f'"x": {"9" * num_digits}',
            f'"x": {"[" * depth}{"]" * depth}',
        ]

    extra_fields = make_extra_fields(49_000, 990, 990) + make_extra_fields(
        51_000, 1010, 1010
    )
    bodies = [
        (f'{{"station": 1, "last_1_flow": 2, "hour": 3, {field}}}',)
        for field in extra_fields
    ]
    validated_df = check_requests(
        create_small_table(spark, bodies, "body string"), features=REQUIRED_FEATURES
    )
    assert (
        collect_rows(validated_df.select("status"))
        == [("ok",)] * 3 + [("malformed",)] * 3
    )


def test_value_formats_match_reference_validator(spark):
    tokens = "0 -0 2.50 1e3 1E-2 1e999 1e-999 01 +1 1. .5 0x1 1d 1,5 NaN Infinity -Infinity".split()
    tokens += [
        "true",
        "True",
        "false",
        "null",
        "",
        " 1",
        "1\\n",
        "\\u0031",
        "9" * 30,
        "[1]",
        "{}",
    ]
    values = tokens + [f'"{token}"' for token in tokens]
    templates = [
        '{"station": 1, "last_1_flow": 2, "hour": %s}',
        '{"hour": %s, "station": 1, "last_1_flow": 2, "hour": 3}',
        '{"hour": 3, "station": 1, "last_1_flow": 2, "h\\u006fur": %s}',
        '{"station": 1, "last_1_flow": 2, "other": {"hour": %s}}',
    ]
    assert_matches_brute_force(
        spark, [template % value for template in templates for value in values]
    )


def test_rejects_extra_content_around_json_object(spark):
    # Synthetic injection payloads that try to escape the JSON array wrapping the body.
    valid_body = '{"station": 1, "last_1_flow": 2, "hour": 3}'
    suffixes = [
        "x",
        ",",
        "}",
        "]",
        "]}",
        valid_body,
        f",{valid_body}",
        ',{"seal":"x"}]}',
        '],"items":[' + valid_body,
    ]
    suffixes += [" \r\n\t", "\0", "// note", '],"other":[1', ',{"seal":null}],"x":[0']
    prefixes = ["", " ", "[", ",", "null,", "\N{BYTE ORDER MARK}"]
    assert_matches_brute_force(
        spark,
        [
            prefix + valid_body + suffix
            for prefix in prefixes
            for suffix in ["", *suffixes]
        ],
    )


def test_fuzzed_requests_match_reference_validator(spark):
    # Synthetic data: a valid request with up to three random edits.
    valid_body = '{"station": 1, "x": [{"a": "b\\"c"}, null], "last_1_flow": "-2.5", "hour": true}'
    rng = random.Random(4)
    bodies = []
    for _ in range(5000):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:'\\ \n0e-.é"]
            )
        bodies.append("".join(chars))
    assert_matches_brute_force(spark, bodies)


def test_oversized_requests_are_validated_without_failing_the_job(spark):
    template = '{"station": 1, "last_1_flow": null, "hour": %s, "note": %s}'
    bodies = [
        template % (8, json.dumps("x" * 3_000_000)),
        template % (json.dumps("1" * 100_000), 0),
        template % (8, "[" * 100_000),
    ]
    requests = create_small_table(spark, [(body,) for body in bodies], "body string")
    statuses = check_requests(requests, features=REQUIRED_FEATURES).select("status")
    assert collect_rows(statuses) == [("ok",), ("bad_value",), ("malformed",)]


def test_provided_requests_match_reference_validator(spark, learning_dir):
    requests = read_table(spark, learning_dir, "score_requests").select("body")
    for body, *result in collect_rows(check_requests(requests)):
        assert tuple(result) == brute_force.check_request(body)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exported_records_are_valid_and_match_holdout(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    exported = collect_rows(export_scoring_records(spark, data_dir, str(tmp_path)))
    assert {tuple(json.loads(record)) for _, _, record in exported} == {FEATURES}
    feature_casts = ", ".join(
        f"{name}::DOUBLE" for name in features_sql.FEATURE_COLUMNS
    )
    holdout = (
        connect(data_dir)
        .sql(features_sql.BUILD_FEATURES)
        .filter(features_sql.IN_HOLDOUT)
    )
    assert_same_rows(
        [(*key, brute_force.check_request(record)[2]) for *key, record in exported],
        holdout.select(f"station, date, [{feature_casts}]").fetchall(),
    )
    lines = spark.read.text(str(tmp_path / "scoring_records"))
    assert_same_rows(lines, [row[2:] for row in exported])
