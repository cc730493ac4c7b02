"""Time-based and random splits of feature rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)

from flowcast.functions.columns import column
from flowcast.functions.times import day_key, timestamp_ntz_literal
from flowcast.operators.series import add_row_numbers
from flowcast.schema import STATION_HOUR
from flowcast.workspace import materialize

SEED = 42
TEST_FRACTION = 0.3

# Supported partition columns, each mapped to the time unit that its dates are truncated to.
TIME_PARTITIONS = {"stored_month": "month", "stored_week": "week"}


@dataclass(frozen=True)
class Period:
    """The half-open time interval [`start`, `end`)."""

    start: date
    end: date

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends: {self.start}, {self.end}"
            )

    def contains(self, timestamp: Column) -> Column:
        """Return whether `timestamp` falls within the period."""
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )


DEFAULT_HOLDOUT = Period(date(2015, 8, 1), date(2015, 9, 1))


def materialize_by_time(df: DataFrame, unit: str = "month") -> DataFrame:
    """Materialize rows partitioned by the `month` or `week` of `date` to enable partition pruning.

    Spark does not push `timestamp_ntz` filters down to Parquet. The rows therefore get a date
    column from `TIME_PARTITIONS`, which the filters below also check.
    """
    (partition_col,) = (
        name
        for name, partition_unit in TIME_PARTITIONS.items()
        if partition_unit == unit
    )
    with_partition = df.withColumn(partition_col, trunc(day_key(col("date")), unit))
    return materialize(with_partition, partition_by=partition_col)


def filter_before(df: DataFrame, cutoff: date = DEFAULT_HOLDOUT.start) -> DataFrame:
    """Return the rows dated before `cutoff`."""
    for name in TIME_PARTITIONS.keys() & df.columns:
        df = df.filter(col(name).cast("timestamp_ntz") < timestamp_ntz_literal(cutoff))
    return df.filter(col("date") < timestamp_ntz_literal(cutoff))


def filter_from(df: DataFrame, start: date = DEFAULT_HOLDOUT.start) -> DataFrame:
    """Return the rows dated on or after `start`."""
    for name in TIME_PARTITIONS.keys() & df.columns:
        df = df.filter(
            col(name)
            >= trunc(day_key(timestamp_ntz_literal(start)), TIME_PARTITIONS[name])
        )
    return df.filter(col("date") >= timestamp_ntz_literal(start))


def filter_to_period(df: DataFrame, period: Period = DEFAULT_HOLDOUT) -> DataFrame:
    """Return the rows dated within `period`."""
    return filter_before(filter_from(df, period.start), period.end)


def filter_to_matching_days(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows whose day appears in `reference_df`. Collects those days to the driver."""
    days = [
        day for (day,) in reference_df.select(day_key(col("date"))).distinct().collect()
    ]
    for name in TIME_PARTITIONS.keys() & df.columns:
        partition_values = [trunc(lit(day), TIME_PARTITIONS[name]) for day in days]
        df = df.filter(col(name).isin(partition_values))
    return df.filter(day_key(col("date")).isin(days))


def _add_random_draw(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add `_draw`, uniform in [0, 1) and independent of row order, partitioning and retries.

    The value is a hash of the keys and `repeat_no`, which numbers the rows that share a key. Each
    row therefore gets its own draw, and duplicate keys cannot skew the split proportions.
    """
    content_cols = [column(name) for name in df.columns if name not in TIME_PARTITIONS]
    hashed = df.withColumn("_content", xxhash64(*content_cols))
    numbered = add_row_numbers(hashed, keys, ["_content"], "repeat_no")
    num_buckets = 2**32
    draw = pmod(xxhash64(lit(seed), *keys, "repeat_no"), lit(num_buckets)) / num_buckets
    return numbered.withColumn("_draw", draw).drop("_content")


def random_split(
    df: DataFrame,
    keys: Sequence[str] = STATION_HOUR,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `repeat_no` and `split`: `test` for about `test_fraction` of the rows, else `train`."""
    split = when(col("_draw") < test_fraction, "test").otherwise("train")
    return _add_random_draw(df, keys, seed).withColumn("split", split).drop("_draw")


def assign_random_folds(
    df: DataFrame, num_folds: int, keys: Sequence[str] = STATION_HOUR, seed: int = SEED
) -> DataFrame:
    """Add `repeat_no` and a zero-based `fold`, assigning rows to folds of roughly equal size."""
    fold = floor(col("_draw") * num_folds).cast("int")
    return _add_random_draw(df, keys, seed).withColumn("fold", fold).drop("_draw")


def compute_split_coverage(
    features: DataFrame, holdout: Period = DEFAULT_HOLDOUT
) -> DataFrame:
    """Count each station's rows before, in and after the holdout; flag those first seen in it."""
    timestamp = col("date")
    coverage = features.groupBy("station").agg(
        count_if(timestamp < timestamp_ntz_literal(holdout.start)).alias(
            "history_rows"
        ),
        count_if(holdout.contains(timestamp)).alias("holdout_rows"),
        count_if(timestamp >= timestamp_ntz_literal(holdout.end)).alias("later_rows"),
        F.min(timestamp).alias("first_date"),
        F.max(timestamp).alias("last_date"),
    )
    return coverage.withColumn("unseen", expr("holdout_rows > 0 AND history_rows = 0"))
