import pyarrow.parquet as pq
import pytest

from flowcast.operators.frames import create_small_table
from flowcast.operators.weather import clean_weather
from flowcast.queries.weather import read_weather_files
from flowcast.sources.tables import read_table
from flowcast.sources.weather_files import parse_weather_files, read_weather_csv
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def feed(tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text(
        "Date,Max TemperatureF,PrecipitationIn,Checked,Events,Zip\n"
        "1/7/2015,60,0.5,true,,100\n"
        '2/7/2015,NA,T,False,"Fog, ""thick""",100\n'
        "3/7/2015,70,1.5,null,Rain ,100\n"
    )
    return str(path)


@pytest.mark.parametrize("tables", ["learning_dir", "awkward_dir", "empty_dir"])
def test_parses_each_file_using_its_own_header(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (weather_file["file_id"], *record)
        for weather_file in pq.read_table(
            f"{data_dir}/weather_files.parquet"
        ).to_pylist()
        for record in brute_force.parse_weather_records(weather_file["content"])
    ]
    assert_same_rows(read_weather_files(spark, data_dir), expected)


def test_long_fields_and_wide_files_are_not_truncated(spark):
    event = 'a "b",\n' * 20_000
    escaped = event.replace('"', '""')
    content = "x," * 3000 + "Events\n" + "1," * 3000 + f'"{escaped}"\n'
    records = parse_weather_files(
        create_small_table(spark, [(content,)], "content string")
    )
    assert collect_rows(records.select("record_no", "events")) == [(1, event)]


def test_clean_weather_accepts_csv_feed(spark, feed):
    cleaned = clean_weather(read_weather_csv(spark, feed)).drop("row_no", "date", "zip")
    assert_same_rows(
        cleaned, [(60, 0.5, "sunny"), (65, 1.0, 'Fog, "thick"'), (70, 1.5, "Rain ")]
    )


def test_read_table_normalizes_column_names_and_rejects_missing_columns(
    spark, tmp_path
):
    raw = create_small_table(
        spark,
        [(7, None, "{}")],
        "`Request ID` long, Received_At timestamp_ntz, BODY string",
    )
    raw.write.parquet(str(tmp_path / "score_requests.parquet"))
    raw.write.parquet(str(tmp_path / "weather_files.parquet"))
    df = read_table(spark, str(tmp_path), "score_requests")
    assert df.first().asDict() == {"request_id": 7, "received_at": None, "body": "{}"}
    with pytest.raises(ValueError, match="file_id"):
        read_table(spark, str(tmp_path), "weather_files")
