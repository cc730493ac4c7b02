import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from flowcast.llm.batches import (
    split_batches_by_size,
    find_run_starts,
    align_batches_to_groups,
)
from flowcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from flowcast.llm.joins import salted_join, split_by_bloom_filter
from flowcast.operators.frames import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_star_edges_point_to_smallest_node(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = enumerate(brute_force.min_reachable_ids(list(range(31)), edges))
    assert list(zip(nodes, roots)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_connected_components_merge_across_tasks(spark, settings):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]
    random.Random(2).shuffle(edges)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = connected_components(
            create_small_table(spark, edges, EDGE_SCHEMA), links_per_task=20
        )
    expected = enumerate(brute_force.min_reachable_ids(list(range(301)), edges))
    assert_same_rows(actual, [(node, root) for node, root in expected if node != root])


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    key_counts = df.groupBy("key").count()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(conf):
        joined = salted_join(df, key_counts, ["key"], "count")
        joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined.id) == list(range(6000))
    assert list(joined["count"]) == [3000 if key == 0 else 1 for key in joined.key]
    assert joined.task.value_counts().max() < 1500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(5000), spark.range(0, 5000, 50), "id"
    )
    assert set(collect_rows(candidates)) >= {(key,) for key in range(0, 5000, 50)}
    assert candidates.count() < 110 and candidates.count() + unmatched.count() == 5000


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    aligned = align_batches_to_groups(
        batches, lambda batch: find_run_starts(batch["key"].to_numpy())
    )
    chunks = [batch["key"].to_pylist() for batch in aligned]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


@given(st.lists(st.binary(max_size=30)))
def test_split_batches_exceed_size_limit_by_at_most_one_value(values):
    batch = pa.record_batch({"value": pa.array(values, pa.binary())})
    chunks = [
        chunk["value"].to_pylist()
        for chunk in split_batches_by_size([batch], "value", 20)
    ]
    assert sum(chunks, []) == values
    assert all(len(b"".join(chunk[:-1])) <= 20 for chunk in chunks)
