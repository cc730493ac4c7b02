"""Data preparation job that builds the history and holdout datasets from raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from flowcast.operators.features import (
    STANDARD_COLUMNS,
    build_features_from_flow,
    select_standard_columns,
)
from flowcast.operators.flows import (
    COUNT_KEYS,
    build_flow_series,
    join_stations,
    compute_counts_with_trip_totals,
)
from flowcast.operators.frames import project_columns, compute_table_shapes, union_all
from flowcast.operators.quality import assert_complete
from flowcast.operators.splits import (
    DEFAULT_HOLDOUT,
    Period,
    filter_before,
    filter_to_period,
)
from flowcast.operators.weather import clean_weather
from flowcast.plans.layout import RunFolder
from flowcast.plans.progress import RunCheckpoint
from flowcast.sources.csv_files import read_dataset, write_dataset
from flowcast.sources.outputs import read_report, write_report
from flowcast.sources.tables import Inputs
from flowcast.workspace import materialize

SHAPES_SCHEMA = "stage string, row_count bigint, column_count int"


def prepare_datasets(
    inputs: Inputs, out_dir: str, holdout: Period = DEFAULT_HOLDOUT
) -> DataFrame:
    """Write the feature rows before and within `holdout` as two CSV datasets.

    The datasets contain the measures retained by cleaning and an indicator per observed event.
    Lags are computed before the split, so the first holdout rows use the end of the history.
    Returns the saved report of row and column counts.
    """
    spark = inputs.trips.sparkSession
    folder = RunFolder.at(out_dir)
    RunCheckpoint(spark, out_dir).begin("preparation")
    weather = assert_complete(materialize(clean_weather(inputs.weather)))
    counts, joined_shape = _count_trips(inputs, "joined_trips")
    features = build_features_from_flow(
        build_flow_series(counts), weather, categories=None
    ).drop("row_no")
    write_dataset(filter_before(features, holdout.start), folder.history)
    write_dataset(filter_to_period(features, holdout), folder.holdout)
    shapes = compute_table_shapes({"weather": weather, "features": features})
    write_report(joined_shape.unionByName(shapes), folder.shapes)
    return read_report(spark, folder.shapes, SHAPES_SCHEMA)


def read_datasets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read and union both datasets in the standard schema, tagged with a `dataset` column."""
    folder = RunFolder.at(out_dir)
    return union_all(
        select_standard_columns(read_dataset(spark, path)).select(
            lit(name).alias("dataset"), "*"
        )
        for name, path in {"history": folder.history, "holdout": folder.holdout}.items()
    )


def stage_shapes(inputs: Inputs, holdout: Period = DEFAULT_HOLDOUT) -> DataFrame:
    """Return row and column counts for each preparation stage, using standard features only."""
    counts, joined_shape = _count_trips(inputs, "trips_with_stations")
    flow = build_flow_series(counts)
    weather = clean_weather(inputs.weather)
    all_features = build_features_from_flow(flow, weather)
    features = project_columns(
        all_features,
        [name for name in all_features.columns if name in STANDARD_COLUMNS],
    )
    stages = {
        "trips": inputs.trips,
        "weather": inputs.weather,
        "clean_weather": weather,
        "hourly_departures": counts.select(*COUNT_KEYS, "departures").dropna(),
        "hourly_arrivals": counts.select(*COUNT_KEYS, "arrivals").dropna(),
        "hourly_net_flow": flow,
        "build_features": features,
        "history": filter_before(features, holdout.start),
        "holdout": filter_to_period(features, holdout),
    }
    return joined_shape.unionByName(compute_table_shapes(stages))


def _count_trips(inputs: Inputs, stage: str) -> tuple[DataFrame, DataFrame]:
    """Compute hourly counts and the shape of the trip-station join in one pass over the trips."""
    counts = materialize(compute_counts_with_trip_totals(inputs.trips, inputs.stations))
    columns = join_stations(inputs.trips.limit(0), inputs.stations).columns
    shape = counts.agg(
        lit(stage).alias("stage"),
        coalesce(F.sum("trips"), lit(0)).alias("row_count"),
        lit(len(columns)).alias("column_count"),
    )
    return counts.dropna(subset=COUNT_KEYS).drop("trips"), shape
