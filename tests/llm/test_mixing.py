from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowcast.llm import queries
from flowcast.llm.apportionment import sainte_lague
from flowcast.llm.documents import word_count
from flowcast.llm.mixing import MixSettings, mix_sources
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    read_sample_rows,
    make_edge_case_documents,
    prose,
)

ROWS = [(n, prose(n, 20 + n % 50), "web" if n % 4 else "books") for n in range(400)]
WEIGHTS = {"web": 1, "books": 1}


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=7),
    st.integers(0, 200),
)
def test_sainte_lague_allocates_by_highest_quotient(parties, seats):
    weights = [Fraction(w) for w, _ in parties]
    limits = [limit for _, limit in parties]
    expected = brute_force.allocate_by_highest_quotient(seats, weights, limits)
    assert sainte_lague(seats, weights, limits) == expected


def test_sainte_lague_scales_to_large_seat_counts():
    seats = sainte_lague(4 * 10**12, [Fraction(3), Fraction(1)], [10**15] * 2)
    assert seats == [3 * 10**12, 10**12]


def assert_usage_matches_targets(usage, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sources = sorted(set(sizes) - {None}) + [None]
    targets = brute_force.redistribute_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 9)), 1.5, 2
    )
    assert_same_rows(
        [row[:4] for row in usage],
        [
            (i, len(brute_force.words(text)), sizes[s], targets[s])
            for i, text, s in rows
        ],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        sampled_tokens = sum(row.taken for row in usage if row.source == source)
        assert sampled_tokens == pytest.approx(target, rel=0.01, abs=1)


def test_query_meets_source_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_usage_matches_targets(
        queries.source_mixing(spark, sample_dir).collect(), rows
    )


def test_edge_case_documents_meet_source_targets(spark):
    rows = [*make_edge_case_documents(), (30, None, "wordless")]
    mix = mix_sources(
        documents(spark, rows),
        word_count(),
        queries.source_weights,
        queries.MIX_SETTINGS,
    )
    assert_usage_matches_targets(mix.usage().collect(), rows)


def test_every_shard_gets_its_quota_of_whole_blocks(spark):
    docs = documents(spark, ROWS)
    mix = mix_sources(
        docs, word_count(), WEIGHTS, MixSettings(budget=0.8, max_epochs=2, shards=7)
    )
    quotas = {
        (source, shard): blocks for source, shard, blocks in collect_rows(mix.quotas())
    }
    assert len(quotas) == 14 and max(quotas.values()) - min(quotas.values()) <= 1
    token_counts, usage_counts = Counter(), Counter()
    for doc_id, source, shard, start, length in collect_rows(mix.excerpts()):
        token_counts[source, shard] += length
        usage_counts.update(
            (doc_id, position) for position in range(start, start + length)
        )
    assert token_counts == {
        key: blocks * mix.block_tokens for key, blocks in quotas.items()
    }
    assert mix.block_tokens > 1 and max(usage_counts.values()) == 2

    sampled_docs = mix.documents()
    assert sampled_docs.columns == docs.columns
    expected = [
        row
        for row in ROWS
        for _ in range(usage_counts[row[0], len(row[1].split()) // 2])
    ]
    assert_same_rows(sampled_docs.select("doc_id", "text", "source"), expected)


def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark):
    def get_usage(rows, num_partitions, seed):
        docs = documents(spark, rows).repartition(num_partitions)
        mix = mix_sources(
            docs, word_count(), {"web": 1}, MixSettings(budget=0.3, seed=seed)
        )
        return dict(collect_rows(mix.usage().select("doc_id", "taken")))

    baseline = get_usage(ROWS, 1, seed=1)
    assert baseline == get_usage(ROWS[::-1], 5, seed=1) != get_usage(ROWS, 1, seed=2)
    assert not any(baseline[doc_id] for doc_id, _, source in ROWS if source == "books")


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, []), word_count(), WEIGHTS).usage().collect() == []
    )
