"""Join a large table to lookup tables that may be too large to broadcast."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from flowcast.operators.frames import (
    fits_broadcast,
    create_small_table,
    estimate_partition_count,
)

# Target rows per salt bucket. Keys with more rows are split across multiple tasks.
ROWS_PER_SHARE = 250_000


def join_lookup_tables(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to each of `tables`, matching the mapping key to that table's first column.

    Without a broadcast, Spark would sort a fixed fraction of `df` in each task. A large `df` is
    instead repartitioned according to its size and joined with a shuffle hash join. Skewed keys
    are salted using the integer `salt_source`, and matching lookup rows are replicated for each
    salt value. Detecting skew eagerly counts the keys and collects at most one row per
    `ROWS_PER_SHARE` key occurrences to the driver.
    """
    can_salt = how in ("inner", "left") and not any(
        t.isStreaming for t in tables.values()
    )
    num_partitions = estimate_partition_count(df) if can_salt else None
    if not num_partitions or all(map(fits_broadcast, tables.values())):
        for key, table in tables.items():
            df = df.join(table, col(key) == col(table.columns[0]), how)
        return df

    skewed_keys = broadcast(_find_skewed_keys(df, list(tables)))
    num_buckets = coalesce("_shares", lit(1))

    def add_salt(input_df: DataFrame, key: str, salt: Column) -> DataFrame:
        joined = input_df.join(skewed_keys, col(key).eqNullSafe(col("_key")), "left")
        return joined.withColumn(f"_{key}_share", salt).drop("_key", "_shares")

    # Assign all salts first to avoid shuffling the columns that `salt_source` depends on.
    for key in tables:
        df = add_salt(df, key, pmod(salt_source, num_buckets).cast("int"))
    for key, table in tables.items():
        lookup_key = table.columns[0]
        salt_col = f"_{key}_share"
        lookup_salt_col = f"_{lookup_key}_share"
        salted_lookup = add_salt(
            table, lookup_key, explode(sequence(lit(0), num_buckets - 1))
        )
        build_side = salted_lookup.repartition(
            num_partitions, lookup_key, lookup_salt_col
        ).hint("shuffle_hash")
        join_condition = (col(key) == col(lookup_key)) & (
            col(salt_col) == col(lookup_salt_col)
        )
        df = (
            df.repartition(num_partitions, key, salt_col)
            .join(build_side, join_condition, how)
            .drop(salt_col, lookup_salt_col)
        )
    return df


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each skewed `_key` across `keys`, including null, and its bucket count `_shares`."""
    key_values = df.select(explode(array(*keys)).alias("_key"))
    num_buckets = ceil(count("*") / ROWS_PER_SHARE).cast("int").alias("_shares")
    skewed_keys = key_values.groupBy("_key").agg(num_buckets).filter("_shares > 1")
    return create_small_table(
        df.sparkSession, skewed_keys.collect(), skewed_keys.schema
    )
