"""Capture Spark's file scan metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Scan(NamedTuple):
    description: str
    rows: int


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[Scan]]:
    """Yield a list that is populated on exit with the Parquet scans that returned rows."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    scans: list[Scan] = []
    previous_id = get_last_execution_id()
    yield scans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        raw_metrics = store.executionMetrics(execution_id).mkString("|")
        values = dict(entry.split(" -> ") for entry in raw_metrics.split("|") if entry)
        for node in as_java(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                metric = {m.name(): m for m in as_java(node.metrics())}[
                    "number of output rows"
                ]
                if row_count := int(
                    values.get(str(metric.accumulatorId()), "0").replace(",", "")
                ):
                    scans.append(Scan(node.desc(), row_count))
