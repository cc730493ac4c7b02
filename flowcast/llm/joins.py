"""Join helpers that salt skewed keys and pre-filter rows to reduce shuffle volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

# Any key outside the MAX_HOT_KEYS most frequent has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 64
MAX_SALTS = 4096
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `lookup_df` to `df`, salting hot keys to spread their rows across tasks.

    The `count_col` column of `lookup_df` holds the row count for each key. `lookup_df` is read
    twice, so it should be materialized. Only the salt counts of the `MAX_HOT_KEYS` most frequent
    keys are broadcast.
    """
    salts_per_key = least(ceil(col(count_col) / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        lookup_df.filter(col(count_col) > ROWS_PER_SALT)
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
        .groupBy(*keys)
        .agg(F.max(salts_per_key).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    left_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), n_salts)
    )
    right_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left_df.drop("_salts")
        .join(right_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Rows are tested against a broadcast bitmap of bounded size, so `df` is not shuffled. The first
    result still needs an exact join. Its false positive rate rises as the bitmap fills, which
    affects performance but not correctness.
    """
    bitmap_df = keys_df.groupBy(_word(key).alias("_word")).agg(
        bit_or(_key_bitmask(key)).alias("_bits")
    )
    might_contain = (_word(key) == col("_word")) & (
        col("_bits").bitwiseAND(_key_bitmask(key)) != 0
    )
    bitmap_df = broadcast(bitmap_df)
    return df.join(bitmap_df, might_contain, "left_semi"), df.join(
        bitmap_df, might_contain, "left_anti"
    )


def _word(key: str) -> Column:
    return pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))


def _key_bitmask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
