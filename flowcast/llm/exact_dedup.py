"""Exact deduplication using only DataFrame functions.

Documents are grouped by a 128-bit hash of their bytes. Only texts with a duplicate hash are
shuffled, and they are compared byte by byte, so a hash collision never merges different texts.
Every grouping uses partial aggregation, which reduces a large duplicate group to one row per task.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    min_by,
    struct,
    unhex,
    xxhash64,
)

from flowcast.llm.documents import doc_id, text_bytes, unpack_rows, pack_row
from flowcast.llm.joins import salted_join, split_by_bloom_filter
from flowcast.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, the default content hash. Collisions only affect run time."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    carry: tuple[Column, ...] = (),
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for each document.

    Texts are compared by their bytes, with null treated as empty. `keep` selects the id to retain
    in each duplicate group. Duplicate rows all count towards `group_size` and get the same result.
    A null id is kept only if its text has no other id.
    """
    aggregates = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), count("*").alias(
        "group_size"
    )
    texts_df = _hash_documents(
        docs, content_hash, struct(doc_id(), *carry).alias("carried")
    )
    hashes_df = materialize(texts_df.drop("content"))

    candidates_df, _ = split_by_bloom_filter(
        texts_df, _find_duplicate_hashes(hashes_df), "hash"
    )
    groups_df = materialize(
        candidates_df.groupBy("hash", "content")
        .agg(*aggregates)
        .drop("content")
        .withColumn("collides", count("*").over(Window.partitionBy("hash")) > 1)
    )

    # A hash that maps to a single text is a sufficient join key. Colliding hashes are joined on
    # the text as well.
    per_hash_df = groups_df.filter(~col("collides")).unionByName(
        groups_df.filter("collides").dropDuplicates(["hash"])
    )
    result_df = salted_join(hashes_df, per_hash_df, ["hash"], "group_size", "left")
    result_df = result_df.filter(~col("collides").eqNullSafe(True)).drop("collides")
    collisions_df = groups_df.filter("collides").select("hash")
    if not collisions_df.isEmpty():
        colliding_texts_df = split_by_bloom_filter(texts_df, collisions_df, "hash")[
            0
        ].join(collisions_df, "hash", "left_semi")
        colliding_groups_df = materialize(
            colliding_texts_df.groupBy("hash", "content").agg(*aggregates)
        )
        resolved_df = salted_join(
            colliding_texts_df, colliding_groups_df, ["hash", "content"], "group_size"
        )
        result_df = result_df.unionByName(resolved_df.drop("content"))

    keep_id = coalesce("keep_id", "doc_id")
    return result_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *[col("carried")[name].alias(name) for name in docs.select(*carry).columns],
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, retaining the id selected by `keep`.

    Null text is treated as empty, null ids rank last, and identical rows collapse to one. Ties on
    id and text are broken by a hash of the other columns, so the result is deterministic.
    """
    texts_df = _hash_documents(docs, content_hash, pack_row())
    candidates_df, unique_df = split_by_bloom_filter(
        texts_df, materialize(_find_duplicate_hashes(texts_df)), "hash"
    )
    rank = {"smallest": col("doc_id"), "largest": bitwise_not("doc_id")}[keep]
    sort_key = struct(isnull("doc_id"), rank, xxhash64(col("row").cast("string")))
    deduplicated_df = candidates_df.groupBy("hash", "content").agg(
        min_by("row", sort_key).alias("row")
    )
    return unpack_rows(unique_df.select("row").union(deduplicated_df.select("row")))


def _hash_documents(
    docs: DataFrame, content_hash: ContentHash, payload: Column
) -> DataFrame:
    content = text_bytes()
    return docs.select(
        doc_id(), content.alias("content"), content_hash(content).alias("hash"), payload
    )


def _find_duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy("hash").count().filter("count > 1").select("hash")
