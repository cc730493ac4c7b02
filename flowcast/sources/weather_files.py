"""Readers for raw weather CSV files, whose headers vary in case, order and included columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    transform,
    translate,
)
from pyspark.sql.types import StructField

from flowcast.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    parse_csv_value,
)
from flowcast.functions.times import day_key, parse_dayfirst
from flowcast.operators.frames import add_columns_without_inlining, normalize_columns
from flowcast.schema import WEATHER_SCHEMA
from flowcast.sources.csv_files import read_csv
from flowcast.workspace import materialize

_FEED_FIELDS = [field for field in WEATHER_SCHEMA if field.name != "row_no"]


def parse_weather_files(
    raw_files: DataFrame, content_col: str = "content"
) -> DataFrame:
    """Parse the CSV text in `content_col` into one typed row per data record.

    Each file is parsed using its own normalized header. Missing columns are null, unknown columns
    are ignored, and the first occurrence of a duplicate column name is used. The other columns
    of `raw_files` pass through, and `record_no` is the record's position in its file.
    """
    passthrough_cols = [name for name in raw_files.columns if name != content_col]
    with_records = add_columns_without_inlining(
        raw_files, _records=split_csv_records(col(content_col))
    )
    header = translate(lower(get("_records", 0)), " ", "_")
    with_header = add_columns_without_inlining(
        with_records, _header=split_csv_fields(header)
    )
    field_indices = transform(
        lit([field.name for field in _FEED_FIELDS]),
        lambda name: (array_position("_header", name) - 1).cast("int"),
    )
    records = (
        with_header.withColumn("_places", field_indices)
        .select(
            *passthrough_cols,
            "_places",
            posexplode("_records").alias("record_no", "_record"),
        )
        .filter("record_no > 0")
    )
    with_fields = add_columns_without_inlining(
        records, _fields=split_csv_fields(col("_record"))
    )
    return with_fields.select(
        *passthrough_cols,
        "record_no",
        *[_parse_field(i, field) for i, field in enumerate(_FEED_FIELDS)],
    )


def _parse_field(index: int, field: StructField) -> Column:
    value = parse_csv_value(expr(f"get(_fields, _places[{index}])"), field.dataType)
    return (day_key(parse_dayfirst(value)) if field.name == "date" else value).alias(
        field.name
    )


def read_weather_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a full weather feed from CSV, in the format that `clean_weather` expects.

    The feed may contain any measures. A generated `row_no` increases within each file split, and
    the result is materialized so that the IDs stay stable across reads.
    """
    feed = normalize_columns(read_csv(spark, path, WEATHER_SCHEMA, multiline))
    if "row_no" in feed.columns:
        return feed
    return materialize(feed.select(monotonically_increasing_id().alias("row_no"), "*"))
