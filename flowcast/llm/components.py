"""Distributed connected components for graphs that may not fit on a single machine.

Each task contracts its local edges. Components that span tasks are merged by alternating
large-star and small-star rounds (Kiveris et al., 2014), which in practice converge in a logarithmic
number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from flowcast.llm.batches import Batches
from flowcast.llm.joins import salted_join
from flowcast.workspace import materialize

EDGE_SCHEMA = "node long, root long"


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges_df` has long columns `node` and `root`. Edges are undirected and may be duplicated. Each
    round is materialized to shared storage, so executor loss recomputes at most part of one round.
    """

    def contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= links_per_task:
                yield _contract_edges(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield _contract_edges(buffer)

    while True:
        edges_df = materialize(edges_df.select("node", "root"))
        num_partitions = edges_df.count() // links_per_task + 1
        edges_df = materialize(
            edges_df.coalesce(num_partitions)
            .mapInArrow(contract_partition, EDGE_SCHEMA)
            .distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))


def with_component_aggregates(
    nodes_df: DataFrame, edges_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add component-level aggregates to `nodes_df`, which has one row per `node`."""
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    labelled_df = materialize(labelled_df.withColumn("root", coalesce("root", "node")))
    components_df = materialize(
        labelled_df.groupBy("root").agg(count("*").alias("nodes"), *agg_exprs)
    )
    return salted_join(labelled_df, components_df, ["root"], "nodes").drop(
        "root", "nodes"
    )


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    star_edges = compute_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.record_batch(list(star_edges), ["node", "root"])


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    return (
        _aggregate_neighbours(_symmetrize_edges(edges_df))
        .filter("least < node AND degree > 1")
        .isEmpty()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    min_node = least(F.min("root"), col("node")).alias("least")
    return edges_df.groupBy("node").agg(min_node, count("*").alias("degree"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return salted_join(
        edges_df, materialize(_aggregate_neighbours(edges_df)), ["node"], "degree"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        col("root") > col("node")
    )
    return larger_df.select(
        col("root").alias("node"), col("least").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges_df).select(
        src_node.alias("node"), col("least").alias("root")
    )
