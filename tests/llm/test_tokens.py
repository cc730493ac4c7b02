import random
import re

import pytest
from pyspark.sql.functions import array, col, lit, struct
from tokenizers.normalizers import Prepend

from flowcast.llm import bpe, queries
from flowcast.llm.token_counts import (
    count_tokens,
    concat_fields,
    load_encoding,
    paragraph_sections,
)
from flowcast.llm.vocabularies import resolve_vocabulary_path
from flowcast.operators.frames import create_small_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.made_up import documents, read_sample_rows, make_edge_case_documents


@pytest.fixture(scope="module")
def word_bpe():
    return bpe.load_tokenizer(resolve_vocabulary_path(queries.ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def byte_bpe():
    """Load the counting vocabulary in a second library to compute token offsets independently."""
    tokenizer = bpe.load_tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(resolve_vocabulary_path(queries.COUNTING_VOCABULARY))


def iter_round_trips(tokenizer, rows):
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_round_trip_matches_reference_tokenizer(spark, word_bpe):
    encoded = bpe.encode(
        documents(spark, make_edge_case_documents()), word_bpe, block_bytes=1000
    )
    decoded = bpe.decode(encoded, word_bpe, ["doc_id", "ids"])
    assert_same_rows(decoded, iter_round_trips(word_bpe, make_edge_case_documents()))


def test_round_trip_query_matches_reference_without_shuffling_text(
    spark, sample_dir, word_bpe
):
    actual = queries.bpe_round_trip(spark, sample_dir)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan
    expected = iter_round_trips(
        word_bpe, read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        actual,
        [
            (i, len(ids), sha256(" ".join(map(str, ids))), sha256(t))
            for i, ids, t in expected
        ],
    )


def test_decode_uses_decoder_and_skips_unknown_ids(spark, byte_bpe):
    ids = byte_bpe.encode("Grüße,  world\n").ids
    rows = [(1, ids), (2, None), (3, [None, 99_999]), (4, [99_999, *ids])]
    assert_same_rows(
        bpe.decode(
            create_small_table(spark, rows, "doc_id long, ids array<int>"),
            byte_bpe,
            ["doc_id"],
        ),
        [(1, "Grüße,  world\n"), (2, ""), (3, ""), (4, "Grüße,  world\n")],
    )


def test_byte_level_ids_match_reference_and_decode_losslessly(spark):
    tokenizer = bpe.load_tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    rng = random.Random(1)
    fragments = [*"   \n\t\xa0\u2003\u3000aàя日1.", "'s", "word", "<|endoftext|>"]
    rows = [row[:2] for row in make_edge_case_documents()]
    rows += [(n, "".join(rng.choices(fragments, k=n % 12))) for n in range(100, 2100)]
    encoded = bpe.encode(documents(spark, rows), tokenizer, block_bytes=5000)
    expected = [(i, tokenizer.encode(text or "").ids, text or "") for i, text in rows]
    assert_same_rows(bpe.decode(encoded, tokenizer, ["doc_id", "ids"]), expected)


def test_block_of_empty_texts_has_no_byte_level_ids(spark, byte_bpe):
    encoded = bpe.encode(documents(spark, [(1, None), (2, "")]), byte_bpe)
    assert_same_rows(encoded, [(1, []), (2, [])])


def test_rejects_tokenizer_that_needs_context_across_whitespace(spark):
    prefix_tokenizer = bpe.load_tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    prefix_tokenizer.normalizer = Prepend("^")
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(documents(spark, []), prefix_tokenizer)


def allocate_tokens_to_sections(offsets, section_by_char, rule):
    """Return token counts per section and the number of tokens that cross a section boundary."""
    token_counts = dict.fromkeys(section_by_char, 0.0)
    n_crossing = 0
    for start, end in offsets:
        overlapping = section_by_char[start:end]
        n_crossing += len(set(overlapping)) > 1
        assigned = {
            "first": overlapping[:1],
            "last": overlapping[-1:],
            "proportional": overlapping,
        }
        assigned = assigned.get(rule, [max(overlapping, key=overlapping.count)])
        for section in assigned:
            token_counts[section] += 1 / len(assigned)
    return token_counts, n_crossing


@pytest.mark.parametrize("rule", ["first", "last", "majority", "proportional"])
def test_boundary_tokens_follow_allocation_rule(spark, encoding, byte_bpe, rule):
    lengths = [1, 0, 1, None, 2, -3, 5, 7, 3, 1, 1, 4, 300]
    sections = array([struct(lit("part"), lit(n).cast("int")) for n in lengths])
    section_by_char = [
        index for index, length in enumerate(lengths) for _ in range(length or 0)
    ]
    expected = []
    for doc_id, text, _ in make_edge_case_documents():
        offsets = byte_bpe.encode(text or "").offsets
        token_counts, n_crossing = allocate_tokens_to_sections(
            offsets, section_by_char + ["rest"] * len(text or ""), rule
        )
        counts = [token_counts.get(index, 0.0) for index in range(len(lengths))]
        expected.append(
            (doc_id, len(offsets), n_crossing, token_counts.get("rest", 0.0), counts)
        )
    actual = count_tokens(
        documents(spark, make_edge_case_documents()), sections, encoding, rule
    )
    assert_same_rows(actual.withColumn("sections", col("sections.tokens")), expected)
    assert sum(n_crossing for _, _, n_crossing, _, _ in expected) > 20


def test_counts_field_tokens_within_concatenated_text(spark, encoding):
    schema = "doc_id int, a string, b string, c string"
    df = create_small_table(spark, [(1, "Hello", None, "world!")], schema)
    concatenated = concat_fields(df, ["a", "b", "c"], separator=" ")
    (actual,) = count_tokens(concatenated, col("sections"), encoding).collect()
    assert (actual.n_tokens, actual.n_crossing) == (4, 1)
    assert actual.sections == [("a", 0, 6, 2), ("b", 6, 7, 0), ("c", 7, 13, 2)]
    assert collect_rows(count_tokens(concatenated, lit(None), encoding)) == [
        (1, 4, 0, 4, [])
    ]


def test_paragraph_token_counts_sum_to_document_total(spark, sample_dir, byte_bpe):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for row in queries.token_counts(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        assert (
            row.n_tokens
            == len(byte_bpe.encode(text))
            == sum(s.tokens for s in row.sections)
        )
        lead, *body = (text[section.start : section.end] for section in row.sections)
        assert lead == re.split(r"(?<=[.!?] )|(?<=\n)", text)[0]
        assert [line.removesuffix("\n") for line in body] == text.removeprefix(
            lead
        ).split("\n")
        assert row.n_crossing >= lead.endswith(" ")
    assert not texts


def test_counts_tokens_in_long_whitespace_run(spark, encoding, byte_bpe):
    text = "a" + " " * 1_100_000 + "b"
    (actual,) = count_tokens(
        documents(spark, [(1, text)]), paragraph_sections(), encoding
    ).collect()
    assert actual.n_tokens == len(byte_bpe.encode(text))


def test_empty_input_returns_no_rows(spark, encoding, word_bpe):
    empty_docs = documents(spark, [])
    assert count_tokens(empty_docs, paragraph_sections(), encoding).collect() == []
    assert (
        bpe.decode(bpe.encode(empty_docs, word_bpe), word_bpe, ["doc_id"]).collect()
        == []
    )
