"""Capture the Spark plans executed within a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_writes(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Yield a list that is populated on exit with the plan node names of each write."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    writes: list[list[str]] = []
    previous_id = get_last_execution_id()
    yield writes
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        node_names = [
            node.name() for node in as_java(store.planGraph(execution_id).allNodes())
        ]
        if "WriteFiles" in node_names:
            writes.append(node_names)
