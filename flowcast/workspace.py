"""Storage helpers for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowcast.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

MAX_OPEN_FILES = 16


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by `spark.checkpoint.dir`.

    A session on one machine gets a temporary folder if it names none. A cluster has to name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flowcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/flowcast-output/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    This truncates the lineage like `checkpoint()`, but allows column pruning, predicate pushdown
    and partition pruning on `partition_by`. The files are deleted when the application ends.
    """
    path = _make_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so that a join on `key` shuffles only the other side."""
    spark = df.sparkSession
    name = f"flowcast_scratch_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=_make_scratch_path(spark)
    )
    bucketed = spark.table(name)
    # The table is external and already resolved, so dropping it only removes the catalog entry.
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def _make_scratch_path(spark: SparkSession) -> str:
    scratch_dir = f"{get_shared_folder(spark)}/flowcast-scratch"
    return files.make_temporary_folder(spark, scratch_dir, uuid.uuid4().hex) + "/rows"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, one per partition, for writing narrow rows.

    Otherwise each task buffers all its rows just to sort them by partition. A task that reaches
    `MAX_OPEN_FILES` falls back to sorting the rest. This changes a session config unless it is
    already set; callers must set it if other threads write partitioned tables in the same session.
    """
    if spark.conf.get(OPEN_FILES_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_CONF_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_CONF_KEY)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a block. Lost partitions are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
