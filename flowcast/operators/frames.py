"""General DataFrame utilities for renaming, projection, unions, sorting and counting."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, inline, lit, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowcast.functions.columns import column, normalize_column_name, quoted

# Target source bytes per task in `repartition_by_key`, equivalent to about a million trips.
BYTES_PER_TASK = 8 << 20
# A checkpoint inherits its plan's size estimate, which can be far too high after a join.
MAX_TASKS = 20_000


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    names = [normalize_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to avoid SQL quoting: `events_Fog-Rain` becomes `events_fog_rain`."""
    return df.toDF(
        *[normalize_column_name(name).replace("-", "_") for name in df.columns]
    )


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select the columns in `keep` (all by default), exclude `drop` and apply `rename`."""
    rename = rename or {}
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.selectExpr(
        *[
            f"{quoted(name)} AS {quoted(rename.get(name, name))}"
            for name in selected_cols
        ]
    )


def fill_constant(df: DataFrame, col: str, value: object) -> DataFrame:
    """Replace nulls in `col` with `value`."""
    return df.withColumn(col, coalesce(column(col), lit(value)))


def add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a regular column's expression into every downstream filter and lambda that
    references it, but does not inline generator output.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing or shuffling the rows.

    Fusing a wide scan with per-column checks can produce a method too large for the JVM to compile.
    """
    return df.coalesce(MAX_TASKS)


def ensure_parallelism(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the input partitions would use fewer than half of them.

    Text compresses so well that a small file can take minutes to parse. Large tables already have
    enough partitions and are not shuffled. For a stream, `source_df` is the table it reads from.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(cores) if 2 * num_partitions < cores else df


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a large DataFrame by `keys`, scaling the partition count to its source size.

    Intended for high-cardinality aggregations with nearly as many groups as rows. By default, a
    task would hold the groups of a whole file split before the shuffle, and those of a fixed
    fraction of the table after it. Inputs that are small or of unknown size are returned unchanged.
    """
    num_partitions = estimate_partition_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `repartition_by_key`, but use ascending ranges so sorting by `keys` adds no shuffle."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartitionByRange(num_partitions, *map(column, keys))
        if num_partitions
        else df
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count from the source size; return None if it is small or unknown."""
    if df.isStreaming:
        return None
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    num_partitions = (
        sum(size for size in sizes if size < default_size) // BYTES_PER_TASK
    )
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return None
    return min(num_partitions, MAX_TASKS)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        size
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct non-null values of `col`."""
    return df.select(column(col)).where(column(col).isNotNull()).distinct()


def sort_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort globally by `keys`. Each task sorts one range partition."""
    return df.orderBy(*map(column, keys))


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `position`. Each task emits only its top `n`."""
    position = row_number().over(Window.orderBy(*map(column, order_by)))
    return sort_series(df, order_by).limit(n).select(position.alias("position"), "*")


def get_last_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the last `n` rows per key. Each task applies the limit locally before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(order_by)))
    return df.withColumn("_rank", rank).where(f"_rank <= {n}").drop("_rank")


def compute_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return df.agg(
        F.count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def compute_table_shapes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named `stage`."""
    return union_all(
        compute_table_shape(df).select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as a report.

    Unlike a list passed to `createDataFrame`, the result can be read without Python workers.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def add_missing_key_rows(
    summary: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Left-join the expected `values` of `key` to `summary`, giving missing keys a row of nulls."""
    expected_keys = create_small_table(
        summary.sparkSession, [(value,) for value in values], f"{key} string"
    )
    return expected_keys.join(summary, key, "left")
