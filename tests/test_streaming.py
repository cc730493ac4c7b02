"""Streaming results must match batch results regardless of arrival order, batching or failures."""

from datetime import date, datetime, time

import pytest
from pyspark.errors import StreamingQueryException
from flowcast.ml.scoring import score_table
from flowcast.operators.frames import create_small_table
from flowcast.operators.weather import clean_weather
from flowcast.queries import flows_sql
from flowcast.queries.requests import score_records
from flowcast.schema import STATIONS_SCHEMA, TRIPS_SCHEMA
from flowcast.sources import files
from flowcast.streaming.closed_hours import ClosedHours
from flowcast.workspace import materialize
from tests import made_up
from tests.compare import connect, collect_rows


@pytest.fixture
def run_in_parts(spark, tmp_path, monkeypatch):
    """Return a runner that writes a table as three files, restarting the query after each.

    If `failing_table` is set, the first attempt to process the second file fails just before
    committing that table.
    """

    def run(query, table, failing_table=None, **options):
        data_dir = str(tmp_path / "data")
        out_dir = str(tmp_path / "out")
        tables = made_up.make_edge_case_tables()
        rows = tables.pop(table)
        for name, static_rows in tables.items():
            made_up.add_parquet_file(data_dir, name, static_rows)
        for file_index in range(3):
            made_up.add_parquet_file(data_dir, table, rows[file_index::3])
            if file_index == 1 and failing_table:
                with monkeypatch.context() as patch, expect_stream_failure():
                    patch.setattr(
                        files,
                        "write_json",
                        make_failing_writer(f"/{failing_table}/commits/"),
                    )
                    query(spark, data_dir, out_dir, **options)
            result = query(spark, data_dir, out_dir, **options)
        return result

    return run


def expect_stream_failure():
    return pytest.raises(StreamingQueryException, match="machine lost")


def make_failing_writer(failing_path):
    write_json = files.write_json

    def write(spark, path, value):
        if failing_path in path:
            raise OSError("machine lost")
        write_json(spark, path, value)

    return write


START_HOUR_SQL = f"date_trunc('hour', {flows_sql.parse_day_first_sql('start_date')})"


def test_hour_is_published_only_after_closing_and_is_unchanged_by_late_data(
    spark, tmp_path
):
    job = ClosedHours(
        create_small_table(spark, made_up.STATIONS, STATIONS_SCHEMA), str(tmp_path)
    )
    close_time = datetime(2015, 7, 2, 8)

    def process_batch(batch_id, *trips):
        rows = [
            (batch_id, start, None, 1, 1, None, loaded_at) for start, loaded_at in trips
        ]
        job.apply(create_small_table(spark, rows, TRIPS_SCHEMA), batch_id)
        return collect_rows(job.read())

    expected = [(1, datetime(2015, 7, 1, 8), 100, 0)]
    assert (
        process_batch(0, ("1/7/2015 8:59", close_time), ("1/1/2030", close_time)) == []
    )
    assert process_batch(1, ("2/7/2015 7:00", close_time.replace(second=1))) == expected
    assert process_batch(2, ("1/7/2015 8:10", close_time)) == expected
    assert collect_rows(job.read_late_trips().select("trip_id")) == [(2,)]
