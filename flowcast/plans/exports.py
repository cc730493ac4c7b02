"""Jobs that export data for users and downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from flowcast.operators.audits import COUNTED, count_outcomes, add_trip_outcome
from flowcast.operators.frames import repartition_by_range, sort_series
from flowcast.operators.series import BLOCK_COLUMN, number_across_blocks
from flowcast.sources.csv_files import read_dataset, write_dataset
from flowcast.sources.outputs import store
from flowcast.workspace import materialize


def export_sorted(df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write CSV files that are globally sorted by `keys` when read in file name order.

    Returns the rows as read back, with their global `position`. Rows are numbered per file and
    offset by the row counts of preceding files, so no task processes the whole table. A larger
    table produces more files rather than larger ones.
    """
    write_dataset(sort_series(repartition_by_range(df, keys), keys), path)
    file_blocks = read_dataset(df.sparkSession, path).withColumn(
        BLOCK_COLUMN, col("_metadata.file_name")
    )
    return number_across_blocks(file_blocks, [], keys, "position").select(
        "position", *df.columns
    )


def quarantine_dropped_trips(
    trips: DataFrame, stations: DataFrame, path: str
) -> DataFrame:
    """Quarantine trips excluded from the flow counts, with their reasons, and count all outcomes.

    The joins run once. For counted trips, only the id and outcome are materialized.
    """
    dropped_trip = when(col("outcome") != COUNTED, struct("*")).alias("lost_trip")
    outcomes = materialize(
        add_trip_outcome(trips, stations).select("outcome", "trip_id", dropped_trip)
    )
    store(outcomes.filter("lost_trip IS NOT NULL").select("lost_trip.*"), path)
    return count_outcomes(outcomes)
