from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length

from flowcast.llm import queries, queries_sql
from flowcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents

ROWS = make_edge_case_documents() + [
    (100 + n, "a third of all rows", "a") for n in range(200)
]


def colliding_hash(content):
    return length(content) % 5


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize(
    ("keep", "best", "content_hash"),
    [("smallest", min, md5_bytes), ("largest", max, colliding_hash)],
)
def test_deduplicates_only_byte_identical_texts(spark, keep, best, content_hash):
    docs = documents(spark, ROWS)
    groups = group_ids_by_text()
    keep_ids = {
        text: best(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    assert_same_rows(
        find_exact_duplicates(docs, keep, content_hash=content_hash),
        [
            (i, keep_ids[t], len(ids), i == keep_ids[t])
            for t, ids in groups.items()
            for i in ids
        ],
    )
    deduplicated = drop_exact_duplicates(docs, keep, content_hash)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.selectExpr("coalesce(text, '')", "doc_id"), keep_ids.items()
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    actual = queries.exact_dedup(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.EXACT_DEDUP)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
