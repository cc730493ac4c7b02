"""Skew-tolerant window operations on ordered series.

A window sends all rows of a key to one task. That is the cheapest plan as long as no key exceeds
one task's share of the rows, so key sizes are checked first. Skewed tables are range-partitioned
into ordered blocks of equal size. Windows then run within each block, and only one summary row per
block is exchanged between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from flowcast.operators.frames import repartition_by_key
from flowcast.workspace import materialize

BLOCK_COLUMN = "_block"

# A series up to this size is never worth splitting, regardless of its share of the table.
SHORT_SERIES_ROWS = 10_000

_ROWS_PER_PROBE = 50


def _task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_long_series(spark: SparkSession, series_rows: int, table_rows: int) -> bool:
    """Return whether a series holds more of its table's rows than one task should process."""
    return series_rows > max(SHORT_SERIES_ROWS, table_rows / _task_count(spark))


def has_long_series(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Reads only the key columns.

    This check only selects a plan and never affects results. A small sample is enough to detect a
    skewed key, so only the sample is shuffled.
    """
    key_counts = (
        df.select(*keys).sample(1 / _ROWS_PER_PROBE, seed=0).groupBy(*keys).count()
    )
    sample_stats = key_counts.agg(F.max("count"), F.sum("count")).first()
    return is_long_series(
        df.sparkSession, *[(count or 0) * _ROWS_PER_PROBE for count in sample_stats]
    )


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition into similarly sized blocks, with `BLOCK_COLUMN` increasing along each series.

    Range boundaries are sampled, so the result is materialized: all readers must see the same ones.
    """
    partitioned = df.repartitionByRange(_task_count(df.sparkSession), *keys, *order_by)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def join_block_summary(
    blocks: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the per-block `summary` onto the rows of series that span multiple blocks.

    At most two series extend beyond any block, so at most two rows per block are broadcast.
    """
    block_count = F.count("*").over(Window.partitionBy(*keys))
    multi_block_summary = (
        summary.withColumn("_spans", block_count).filter("_spans > 1").drop("_spans")
    )
    return blocks.join(broadcast(multi_block_summary), [*keys, BLOCK_COLUMN], "left")


def number_across_blocks(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each series from 1, offsetting per-block row numbers by the size of earlier blocks."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = blocks.groupBy(*keys, BLOCK_COLUMN).count()
    offsets = block_sizes.select(
        *keys, BLOCK_COLUMN, F.sum("count").over(preceding_window).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    )
    with_offsets = join_block_summary(
        repartition_by_key(blocks, [*keys, BLOCK_COLUMN]), offsets, keys
    )
    return with_offsets.withColumn(
        output_col, row_number + coalesce("_offset", lit(0))
    ).drop("_offset")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    in_blocks: bool | None = None,
) -> DataFrame:
    """Number the rows of each non-null key from 1, breaking ties arbitrarily.

    Pass `in_blocks` to skip the skew check when its result is already known.
    """
    if in_blocks is None:
        in_blocks = has_long_series(df, keys)
    if not in_blocks:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("long"))
    # Splitting exact duplicates across blocks requires a unique id that is stable across retries.
    with_ids = materialize(df.withColumn("_id", monotonically_increasing_id()))
    sort_cols = [*order_by, "_id"]
    numbered = number_across_blocks(
        split_into_blocks(with_ids, keys, sort_cols), keys, sort_cols, output_col
    )
    return numbered.drop(BLOCK_COLUMN, "_id")
