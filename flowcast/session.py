"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins on station and zip rely on these two AQE settings to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid recompilation: a run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF` set. Master and resources are left to `spark-submit`."""
    return SparkSession.builder.appName("flowcast").config(map=SPARK_CONF)
