"""Column expressions for parsing untrusted JSON requests and serializing responses."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    size,
    struct,
    to_json,
    transform,
    when,
)

from flowcast.functions.columns import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def extract_json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract `keys` as a struct of strings, or null unless `text` is exactly one JSON object.

    Duplicate keys use the last value, and missing keys are null. Input that exceeds the parser's
    limits is treated as invalid, as the JSON spec permits. The limits are about 50,000 characters
    per key, 1,000 digits per number and 1,000 levels of nesting.

    Spark stops parsing after the first value and would accept `{} junk`. To reject trailing
    content, the input is wrapped in an array between two sentinel objects containing its digest.
    The input cannot forge these, so both stay in position only if it is exactly one object.
    """
    fields = ", ".join(f"{quoted(key)}: string" for key in (*keys, "_seal"))
    schema = f"items array<struct<{fields}>>, broken string"

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
        wrapped = concat(
            lit('{"items":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
        )

        def extract_payload(parsed: Column) -> Column:
            first, payload, last = (get(parsed["items"], i) for i in range(3))
            well_formed = parsed["broken"].isNull() & (size(parsed["items"]) == 3)
            return when(
                well_formed & (first["_seal"] == digest) & (last["_seal"] == digest),
                payload,
            )

        return _evaluate_once(
            from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_payload
        )

    return _evaluate_once(md5(text), parse_with_sentinels)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def json_number(text: Column) -> Column:
    """Parse a JSON field's text as a double.

    True maps to 1 and false to 0. Nulls are preserved, and invalid values become NaN.
    """
    number = when(text.rlike(_NUMBER), text.cast("double"))
    bool_value = when(text == "true", 1.0).when(text == "false", 0.0)
    return when(text.isNotNull(), coalesce(number, bool_value, lit(math.nan)))


def format_response_json(prediction: Column, error: Column) -> Column:
    """Serialize a response as `{"prediction":[x]}`, or `{"error":"..."}` if `error` is not null."""
    response = struct(
        when(error.isNull(), array(prediction)).alias("prediction"),
        error.alias("error"),
    )
    return to_json(response, {"ignoreNullFields": "true"})
