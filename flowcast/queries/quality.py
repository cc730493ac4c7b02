"""Data quality queries for missing values, dropped rows and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowcast.operators import audits, quality
from flowcast.operators.frames import union_all
from flowcast.operators.weather import fill_weather
from flowcast.plans import preparation
from flowcast.plans.exports import quarantine_dropped_trips
from flowcast.sources.tables import read_inputs, read_trips_and_stations, read_table
from flowcast.workspace import materialize, resolve_output_folder

__all__ = [
    "null_profile",
    "completeness_gate",
    "trip_loss_audit",
    "repeated_trips",
    "stage_shapes",
]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the trips, stations and weather tables."""
    return union_all(
        quality.null_profile(table).select(lit(name).alias("table_name"), "*")
        for name, table in read_inputs(spark, data_dir)._asdict().items()
    )


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the raw, filled and cleaned weather data pass the completeness check."""
    raw_df = read_table(spark, data_dir, "weather")
    filled_df = materialize(fill_weather(raw_df))
    clean_df = quality.drop_incomplete_columns(filled_df)
    return audits.build_completeness_report(
        {"raw": raw_df, "filled": filled_df, "clean": clean_df}
    )


def trip_loss_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine trips dropped from the flow counts and report totals by reason."""
    quarantine_path = f"{resolve_output_folder(spark, out_dir)}/quarantine"
    return quarantine_dropped_trips(
        *read_trips_and_stations(spark, data_dir), quarantine_path
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip IDs, which inflate flows, and how their rows differ."""
    return audits.repeated_trips(read_table(spark, data_dir, "trips"))


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each preparation stage."""
    return preparation.stage_shapes(read_inputs(spark, data_dir))
