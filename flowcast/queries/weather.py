"""Queries that read and clean the weather feed and join it to stations and flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, get, lit

from flowcast.operators import audits, encoding, profiles, weather
from flowcast.operators.flows import COUNT_KEYS
from flowcast.operators.frames import ensure_parallelism
from flowcast.operators.quality import assert_complete
from flowcast.queries.flows import hourly_net_flow
from flowcast.schema import FEED_MEASURES, MEASURES, WEATHER_SCHEMA
from flowcast.sources.outputs import store
from flowcast.sources.tables import read_table
from flowcast.sources.weather_files import parse_weather_files
from flowcast.workspace import materialize, resolve_output_folder

__all__ = [
    "read_weather_files",
    "clean_weather",
    "weather_gap_fill",
    "weather_fill_accuracy",
    "weather_dropped_measures",
    "weather_event_one_hot",
    "zip_coverage",
    "flow_weather_mismatches",
    "flow_by_weather_event",
    "flow_with_latest_weather",
]


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered CSV files into one typed DataFrame, keeping duplicates."""
    records = parse_weather_files(
        ensure_parallelism(read_table(spark, data_dir, "weather_files"))
    )
    return records.drop("delivered_at", "record_no")


def clean_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and write the weather feed. Dropped measures are returned as null columns."""
    cleaned = weather.clean_weather(read_table(spark, data_dir, "weather"))
    stored = assert_complete(
        store(cleaned, f"{resolve_output_folder(spark, out_dir)}/clean_weather")
    )
    return weather.add_missing_measures(stored, FEED_MEASURES).selectExpr(
        *WEATHER_SCHEMA.names
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing weather value with its imputed value, if any."""
    gaps = weather.list_weather_gaps(read_table(spark, data_dir, "weather"))
    value_cols = ("previous_value", "next_value", "filled_value")
    return gaps.select("row_no", "measure", "zip", "date", "gap_position", *value_cols)


def weather_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate midpoint interpolation against the observed values of each measure."""
    return weather.evaluate_fill_accuracy(read_table(spark, data_dir, "weather"))


def weather_dropped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures are dropped as incomplete and how many zips have unfilled gaps."""
    return weather.summarize_dropped_measures(read_table(spark, data_dir, "weather"))


def weather_event_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed with one-hot encoded events and return each row's encoding."""
    feed = weather.fill_events(read_table(spark, data_dir, "weather"))
    categories = encoding.find_categories(feed, "events")
    encoded = encoding.one_hot_encode(feed, "events", categories)
    stored = store(encoded, f"{resolve_output_folder(spark, out_dir)}/encoded_weather")
    indicators = encoding.build_indicator_array("events", categories)
    index = (array_position(indicators, True) - 1).cast("int")
    return stored.select(
        "row_no",
        get(lit(categories).cast("array<string>"), index).alias("event"),
        index.alias("category_index"),
        indicators.alias("indicators"),
    )


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the station count, weather date range and missing days for each zip."""
    stations = read_table(spark, data_dir, "stations")
    return audits.zip_coverage(stations, read_table(spark, data_dir, "weather"))


def flow_weather_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zips and days where the weather join drops or duplicates station-hours."""
    reports = weather.parse_weather_reports(read_table(spark, data_dir, "weather"))
    return audits.find_weather_mismatches(hourly_net_flow(spark, data_dir), reports)


def flow_by_weather_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly flow magnitude by weather event, day type and hour of day."""
    reports = weather.parse_weather_reports(read_table(spark, data_dir, "weather"))
    return profiles.summarize_flow_by_event(hourly_net_flow(spark, data_dir), reports)


def flow_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each station-hour to the latest weather for its zip, keeping unmatched rows."""
    cleaned = weather.clean_weather(read_table(spark, data_dir, "weather"))
    joined = weather.join_latest_weather(
        materialize(hourly_net_flow(spark, data_dir)), cleaned
    )
    return weather.add_missing_measures(joined, MEASURES).selectExpr(
        *COUNT_KEYS, "flow", "weather_day", "age_days", *MEASURES, "events"
    )
