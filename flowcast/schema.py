"""Column names and schemas for the input tables and the feature table."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Daily weather measures included in scoring requests. Names match the weather feed.
MEASURES = (
    "max_temperaturef",
    "mean_temperaturef",
    "min_temperaturef",
    "max_dew_pointf",
    "meandew_pointf",
    "min_dewpointf",
    "max_humidity",
    "mean_humidity",
    "min_humidity",
    "max_sea_level_pressurein",
    "mean_sea_level_pressurein",
    "min_sea_level_pressurein",
    "max_visibilitymiles",
    "mean_visibilitymiles",
    "min_visibilitymiles",
    "max_wind_speedmph",
    "mean_wind_speedmph",
    "precipitationin",
    "cloudcover",
    "winddirdegrees",
)

# The feed also reports gust speed, but it is too sparse to require in scoring requests.
FEED_MEASURES = (*MEASURES, "max_gust_speedmph")

# Weather events that are one-hot encoded in scoring requests.
NO_EVENT = "sunny"
EVENTS = ("Fog", "Fog-Rain", "Rain", "Rain-Thunderstorm", NO_EVENT)

# Row offsets of the lag features.
LAGS = (1, 2, 4, 5)

STATION_HOUR = ("station", "date")
DAY_TYPES = ("is_weekend", "is_workingday")
EVENT_FEATURES = tuple(f"events_{event}" for event in EVENTS)
LAG_FEATURES = tuple(f"last_{lag}_flow" for lag in LAGS)
CALENDAR_PARTS = ("hour", "dow", "month", "woy")

# Default features: the keys of a scoring request, in model input order.
FEATURES = (
    "station",
    "zip",
    *MEASURES,
    *DAY_TYPES,
    *EVENT_FEATURES,
    *LAG_FEATURES,
    *CALENDAR_PARTS,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRIPS_SCHEMA = _build_schema(
    trip_id=LongType(),
    start_date=StringType(),
    end_date=StringType(),
    start_station=LongType(),
    end_station=LongType(),
    rider_type=StringType(),
    loaded_at=TimestampNTZType(),
)

# Columns that may be missing. Only jobs that pass them through or use load times require them.
OPTIONAL_COLUMNS = ("rider_type", "loaded_at")

STATIONS_SCHEMA = _build_schema(
    id=LongType(),
    name=StringType(),
    lat=DoubleType(),
    long=DoubleType(),
    zip=LongType(),
    dock_count=LongType(),
)

WEATHER_SCHEMA = _build_schema(
    row_no=LongType(),
    date=StringType(),
    zip=LongType(),
    **dict.fromkeys(FEED_MEASURES, DoubleType()),
    events=StringType(),
)

WEATHER_FILES_SCHEMA = _build_schema(
    file_id=LongType(), delivered_at=TimestampNTZType(), content=StringType()
)

SCORE_REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(), received_at=TimestampNTZType(), body=StringType()
)

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "weather_files": WEATHER_FILES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}
