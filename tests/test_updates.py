import math
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from flowcast.operators.frames import create_small_table
from flowcast.plans.weather_store import WeatherStore
from flowcast.schema import FEED_MEASURES
from flowcast.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows

JUNE, JULY = date(2015, 6, 1), date(2015, 7, 1)
TOTALS_SCHEMA = "day date, total bigint"


def sum_totals_by_day(df):
    return df.groupBy("day").agg(F.sum("total").alias("total"))


def add(table, rows, batch_id):
    table.upsert(create_small_table(table.spark, rows, TOTALS_SCHEMA), batch_id)


def get_row_counts_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    }


def get_expected_weather_rows(data_dir):
    feed = {}
    for row in (
        pq.read_table(f"{data_dir}/weather.parquet").sort_by("row_no").to_pylist()
    ):
        timestamp = brute_force.parse_day_first(row["date"])
        if timestamp and row["zip"] is not None:
            measures = [
                None if row[m] is None or math.isnan(row[m]) else row[m]
                for m in FEED_MEASURES
            ]
            feed[row["zip"], timestamp.date()] = (
                *measures,
                row["events"],
                None,
                "kept",
            )
    latest_by_key = dict(feed)
    deliveries = pq.read_table(f"{data_dir}/weather_files.parquet").to_pylist()
    for delivery in sorted(
        deliveries, key=lambda file: (file["delivered_at"], file["file_id"])
    ):
        for day, zip_code, *values in brute_force.parse_weather_records(
            delivery["content"]
        ):
            if day and zip_code is not None:
                change_type = "replaced" if (zip_code, day) in feed else "inserted"
                latest_by_key[zip_code, day] = (
                    *values,
                    delivery["file_id"],
                    change_type,
                )
    return [(*key, *values) for key, values in latest_by_key.items()]


def test_weather_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    deliveries = read_table(spark, awkward_dir, "weather_files")
    store = WeatherStore(spark, str(tmp_path))
    store.add_deliveries(deliveries.filter("file_id > 5"))
    store.add_feed(read_table(spark, awkward_dir, "weather"))
    store.add_deliveries(deliveries.filter("file_id < 8"))
    store.add_deliveries(deliveries.filter("file_id < 8"))
    assert store.version() == 3
    assert_same_rows(store.current(), get_expected_weather_rows(awkward_dir))
