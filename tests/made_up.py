"""Synthetic input rows with deliberate data quality issues."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flowcast.schema import FEATURES, FEED_MEASURES, TABLE_SCHEMAS

# Dates on both sides of every boundary used by the jobs, from June through September.
DAYS = [date(2015, 6, 29), date(2015, 6, 30), date(2015, 7, 1)]
DAYS += [date(2015, 7, 28) + timedelta(days=n) for n in range(7)]
DAYS += [date(2015, 8, 17), date(2015, 8, 31), date(2015, 9, 1)]

UNPARSEABLE_DATES = [
    None,
    "",
    "6/25/2015 8:15",
    "2015-07-01 8:00",
    " 1/7/2015",
    "1/7/2015 24:00",
]
EVENTS = [
    None,
    None,
    "Rain",
    "Fog",
    "Fog-Rain",
    "rain",
    "RAIN",
    "Rain ",
    "",
    'a.`b`, "c"\nd',
]

STATIONS = [
    (1, 'Quay, "north"  ', 41.1, -33.1, 100, 4),
    (2, "", None, -33.2, 100, None),
    (3, "Kølrud Depot", 41.3, math.nan, 200, 9),
    (10, None, 41.4, -33.4, 200, 2),
    (11, "No zip", 41.5, -33.5, None, 12),
    (12, "No weather", 41.6, -33.6, 300, 12),
    (13, "Never used", 41.7, -33.7, 100, 12),
]


def add_parquet_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append `rows` as a new Parquet file to a table in `data_dir`."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "trips": trips(),
        "stations": STATIONS,
        "weather": weather(),
        "weather_files": weather_files(),
        "score_requests": score_requests(),
    }


def _format_day_first(ts: datetime, rng: random.Random) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(UNPARSEABLE_DATES)
    if rng.random() < 0.3:
        return ts.strftime("%d/%m/%Y %H:%M:%S")
    return f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute:02d}"


def trips() -> list[tuple]:
    rng = random.Random(1)
    station_ids = [1] * 8 + [2, 3, 10] * 3 + [11, 12, 12, 99, None]
    rows = []
    for i in range(1500):
        day = datetime.combine(rng.choice(DAYS), datetime.min.time())
        start = day.replace(
            hour=rng.choice([0, 1, 7, 8, 12, 22, 23]), minute=rng.randrange(60)
        )
        end = start + timedelta(minutes=rng.choice([-90, 5, 20, 45, 3000]))
        loaded_at = start.replace(minute=0) + timedelta(
            hours=rng.choice([1] * 8 + [-2, 24, 25, 900])
        )
        trip_id = None if rng.random() < 0.1 else i % 1400
        times = _format_day_first(start, rng), _format_day_first(end, rng)
        row = (
            trip_id,
            *times,
            *rng.choices(station_ids, k=2),
            rng.choice(["member", None]),
            loaded_at,
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def weather() -> list[tuple]:
    """Generate 0 to 9 weather rows per zip code and day.

    Gust speed and cloud cover are missing at the ends of one series, so those columns get dropped.
    """
    rng = random.Random(2)
    rows = []
    for zip_code in (100, 200, 400, None):
        for day in [date(2015, 6, 1), *DAYS, date(2015, 9, 9)]:
            is_endpoint = day not in DAYS
            for _ in range(1 if is_endpoint else rng.choice([0, 1, 1, 1, 2, 3, 9])):
                values = {name: rng.randrange(400) / 4 for name in FEED_MEASURES}
                values["max_visibilitymiles"] = 10.1
                missing_columns = (
                    ["max_gust_speedmph", "cloudcover"] if zip_code == 400 else []
                )
                for name in (
                    missing_columns if is_endpoint else rng.sample(FEED_MEASURES, 7)
                ):
                    values[name] = rng.choice([None, math.nan])
                date_str = rng.choice(
                    [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/2015 13:00"]
                )
                rows.append((date_str, zip_code, *values.values(), rng.choice(EVENTS)))
    rows += [
        (date_str, zip_code, *[None] * 22)
        for date_str in UNPARSEABLE_DATES
        for zip_code in (100, 500)
    ]
    rng.shuffle(rows)
    return [(7 * i - 50, *row) for i, row in enumerate(rows)]


def weather_files() -> list[tuple]:
    contents = [
        None,
        "",
        "Date,Zip\n",
        "Date,Max TemperatureF,Events,Zip\r\n30/6/2015,71,Rain,100\r\n\r\n2/7/2015,T,,100\r\n",
        "\nzip,DATE,EVENTS,events, CloudCover\n100,30/06/2015,NA,Fog,3\n100,30/6/2015,na,Fog,4",
        'Note,"Date",Zip,Events\n"a, ""b""\nc","1/7/2015",200,"Fog, ""x"""\n5" rain,3/7/2015,200\n',
        "Date,Zip,CloudCover\n1/8/2015\n1/8/2015,100.0,1\n1/8/2015,+300,-.5,x\n8/13/2015,1, 2\n,,",
        "Date,Zip,CloudCover\n2/7/2015,100,1e2\n2/7/2015,100,Infinity\n4/7/2015,100,5d\n \n",
    ]
    return [
        (file_id, datetime(2015, 9, 3 - file_id % 2), content)
        for file_id, content in enumerate([*contents, contents[3]])
    ]


def make_request_body(**overrides: object) -> str:
    """Build a valid JSON request body, then apply `overrides` to its default values."""
    return json.dumps(
        {name: position for position, name in enumerate(FEATURES)} | overrides
    )


def score_requests() -> list[tuple]:
    valid_body = make_request_body()
    bodies = [
        valid_body,
        make_request_body(
            last_1_flow=None, hour="8", is_weekend=True, dow="false", extra={"a": [1]}
        ),
        make_request_body(station=1, zip=100, hour=-1.5e3),
        make_request_body(hour=[8], zip="n/a"),
        make_request_body(woy="null"),
        valid_body[:-1] + ', "hour": 23}',
        valid_body[:-1] + ', "hour": ""}',
        valid_body.replace('"zip"', '"Zip"').replace('"woy"', '"week"'),
        valid_body[:200],
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        f" \n{valid_body}\t",
        valid_body + " junk",
        "{}",
        "17",
        "",
        None,
    ]
    rows = [
        (
            request_id,
            datetime(2015, 8, 30) + timedelta(minutes=25 * request_id**2),
            body,
        )
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[::3]
