"""Readers for the input tables, stored as `<name>.parquet` files or folders in one data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flowcast.functions.columns import normalize_column_name
from flowcast.operators.frames import normalize_columns
from flowcast.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from flowcast.sources import files


class Inputs(NamedTuple):
    """The three raw input tables of a forecast."""

    trips: DataFrame
    stations: DataFrame
    weather: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema and normalized column names.

    Source files may use names such as `Start Date`. A missing column raises `ValueError`, since
    Spark would silently read it as nulls. Missing `OPTIONAL_COLUMNS` are omitted instead.
    """
    path = f"{data_dir}/{name}.parquet"
    source_names = {
        normalize_column_name(col): col for col in spark.read.parquet(path).columns
    }
    missing_cols = sorted(
        set(TABLE_SCHEMAS[name].names) - {*source_names, *OPTIONAL_COLUMNS}
    )
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    fields = [field for field in TABLE_SCHEMAS[name] if field.name in source_names]
    schema = StructType(
        [StructField(source_names[field.name], field.dataType) for field in fields]
    )
    return normalize_columns(spark.read.schema(schema).parquet(path))


def read_trips_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read trips and stations."""
    return read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "stations")


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read trips, stations and weather."""
    return Inputs(
        *read_trips_and_stations(spark, data_dir),
        read_table(spark, data_dir, "weather"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a folder or a glob, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )
