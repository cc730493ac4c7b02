"""Pure Python reference implementations, written for clarity, to test the Spark code against."""

import csv
import io
import json
import math
import re
from collections.abc import Sequence
from datetime import datetime

from flowcast.schema import FEATURES, FEED_MEASURES


def parse_day_first(text: str | None) -> datetime | None:
    pattern = r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    day, month, year, *time_parts = map(int, match.groups("0"))
    try:
        return datetime(year, month, day, *time_parts)
    except ValueError:
        return None


def fill_gaps(values: Sequence[float | None]) -> list[float | None]:
    """Fill gaps in order, each with the midpoint of the previous row and the next observation."""
    filled = [None if value is None or math.isnan(value) else value for value in values]
    for i in range(1, len(filled)):
        next_value = next((value for value in filled[i:] if value is not None), None)
        if filled[i] is None and filled[i - 1] is not None and next_value is not None:
            filled[i] = (filled[i - 1] + next_value) / 2
    return filled


def parse_weather_records(content: str | None) -> list[tuple]:
    """Parse CSV text into one `(date, zip, *measures, events)` tuple per record."""
    rows = [row for row in csv.reader(io.StringIO(content or "", newline="")) if row]
    header = [name.lower().replace(" ", "_") for name in rows[0]] if rows else []

    def get_field(row: list[str], name: str) -> str | None:
        text = row[header.index(name)] if name in header[: len(row)] else ""
        null_values = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
        return None if text in null_values else text

    def parse_number(text: str | None, numeric_type: type) -> float | None:
        try:
            return (
                numeric_type(text) if re.fullmatch(r"[-+.\deE]+", text or "") else None
            )
        except ValueError:
            return None

    records = []
    for row in rows[1:]:
        timestamp = parse_day_first(get_field(row, "date"))
        measures = [parse_number(get_field(row, name), float) for name in FEED_MEASURES]
        zip_code = parse_number(get_field(row, "zip"), int)
        records.append(
            (
                timestamp and timestamp.date(),
                zip_code,
                *measures,
                get_field(row, "events"),
            )
        )
    return records


def _parse_strict_json(text: str) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant, parse_int=float)


def check_request(body: str | None, features: Sequence[str] = FEATURES) -> tuple:
    """Validate a request and return its status, first failing feature and feature values."""
    try:
        payload = _parse_strict_json(body or "")
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "malformed", None, None
    for name in features:
        if name not in payload:
            return "missing_feature", name, None
    values = []
    for name in features:
        value = payload[name]
        if isinstance(value, str) and value == value.strip() and value != "null":
            try:
                value = _parse_strict_json(value)
            except ValueError:
                return "bad_value", name, None
        if value is not None and not (
            isinstance(value, (bool, float)) and math.isfinite(value)
        ):
            return "bad_value", name, None
        values.append(None if value is None else float(value))
    return "ok", None, values
