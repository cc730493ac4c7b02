import math

import numpy as np

from flowcast.llm import queries
from flowcast.llm.embedding_dedup import PivotSettings, find_similar_vectors
from flowcast.operators.frames import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import read_sample_rows, add_clashing_columns


def embeddings(spark, rows):
    return add_clashing_columns(
        create_small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def expected_rows(rows):
    ids, vectors = map(list, zip(*rows))
    adjacency = brute_force.cosine_adjacency_matrix(vectors, 0.9)
    roots = brute_force.min_reachable_ids(ids, np.argwhere(adjacency))
    return [
        (i, n, root, i == root) for i, n, root in zip(ids, adjacency.sum(axis=1), roots)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9001, 0.8999] * 1000:
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [a, 3 * (cosine * a + math.sqrt(1 - cosine**2) * b)]
    actual = find_similar_vectors(embeddings(spark, list(enumerate(vectors))))
    actual = actual.sort("vec_id").toPandas()
    expected_degrees = brute_force.cosine_adjacency_matrix(vectors, 0.9).sum(axis=1)
    assert (actual.n_links <= expected_degrees).all()
    assert actual.n_links.sum() >= 0.99 * expected_degrees.sum() > 1900


def test_counts_each_edge_once_in_dense_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.12 * rng.standard_normal((150, 32))
    rows = list(
        enumerate(
            [*rng.standard_normal((200, 32)), *cluster, *cluster[:1].repeat(100, 0)]
        )
    )
    actual = find_similar_vectors(embeddings(spark, rows), PivotSettings(list_size=40))
    assert_same_rows(actual, expected_rows(rows))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 4e299]),
        (None, [1e-300, 9e-301]),
    ]
    rows += [
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0]),
        (6, [7.0]),
        (None, [-1.0]),
    ]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 3, 1, False), (None, 1, 1, False)]
    expected += [(3, 0, 3, True), (4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False)]
    isolated = [(None, 0, None, True), *[(i, 0, i, True) for i in range(10, 22)]]
    actual = find_similar_vectors(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    assert_same_rows(actual, expected + isolated)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(queries.embedding_dedup(spark, sample_dir), expected_rows(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_similar_vectors(embeddings(spark, []))) == []
