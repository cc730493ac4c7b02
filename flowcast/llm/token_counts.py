"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each token is mapped to its character span, the spans are
interval-joined to the sections in the task that encoded them, and an attribution rule allocates the
tokens that cross a boundary. No shuffle is required.
"""

import base64
from collections.abc import Iterator
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
)

from flowcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_batches_by_size,
    get_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
)
from flowcast.llm.documents import doc_id, sanitize_text

AttributionRule = Literal["first", "last", "majority", "proportional"]

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies. Whitespace is matched up to
# 2^19 characters at a time, as a longer run would overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,524288}(?!\S)|\s+"
SLICE_BYTES = 1 << 19

_SECTIONS_TYPE = "array<struct<name: string, length: long>>"
_RESULT_SCHEMA = """
    doc_id long, n_tokens long, n_crossing long, unassigned double,
    sections array<struct<name: string, start: long, end: long, tokens: double>>
"""


def load_encoding(path: str | Path, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a ranks file. No text is treated as a special token."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def paragraph_sections() -> Column:
    """Build sections for `count_tokens`: the first sentence as `lead`, then each line as `body`."""

    def make_section(name: str, length: Column) -> Column:
        return struct(lit(name).alias("name"), length.alias("length"))

    lead_length = F.length(
        regexp_extract(sanitize_text(), r"\A[^\n]*?(?:[.!?] |\n|\z)", 0)
    )
    lines = split(substr(sanitize_text(), lead_length + 1), "\n")
    body = transform(lines, lambda line: make_section("body", F.length(line) + 1))
    return array_prepend(body, make_section("lead", lead_length))


def concat_fields(
    records: DataFrame, fields: list[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields`, returning `doc_id`, `text` and `sections` named after the fields.

    Each separator counts toward the preceding field, and null fields are treated as empty.
    """
    values = [sanitize_text(name) for name in fields]
    sections = [
        struct(
            lit(name).alias("name"), (F.length(value) + len(separator)).alias("length")
        )
        for name, value in zip(fields, values)
    ]
    return records.select(
        doc_id(),
        concat_ws(separator, *values).alias("text"),
        array(sections).alias("sections"),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    encoding: tiktoken.Encoding,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_crossing`, `unassigned` and `sections` for each document.

    `sections` is an array of (name, length in characters). Sections are contiguous from the start
    of the text and truncated at its end. Null or negative lengths are treated as 0. Output sections
    have `start`, `end` and `tokens`. Their counts plus the `unassigned` tokens after the last
    section sum to `n_tokens`.

    `n_crossing` counts the tokens that span multiple sections. `rule` assigns each one to the
    section of its `first` or `last` character, to the section with the `majority` of its characters
    (ties go to the earliest), or to all of them, `proportional` to character overlap. A partially
    covered character counts as part of the token. Null and empty texts have no tokens.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"The rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    for token in encoding.token_byte_values():
        token_byte_lengths[encoding.encode_single_token(token)] = len(token)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (encoding, token_byte_lengths)
    )

    def attribute_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
            yield _attribute_tokens_to_sections(
                batch, *_token_spans(batch["text"], *tokenizer_bc.value), rule
            )

    sections_col = coalesce(sections.cast(_SECTIONS_TYPE), array()).alias("sections")
    return docs.select(doc_id(), sanitize_text(), sections_col).mapInArrow(
        attribute_tokens, _RESULT_SCHEMA
    )


def _token_spans(
    texts: pa.Array, encoding: tiktoken.Encoding, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, token ends and text bounds as character offsets in the joined texts."""
    token_ids = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    token_offsets = lengths_to_offsets(token_byte_lengths[np.concatenate(token_ids)])
    data, text_offsets = get_bytes_and_offsets(texts)
    byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
    return (
        byte_to_char[token_offsets[:-1] + 1] - 1,
        byte_to_char[token_offsets[1:]],
        byte_to_char[text_offsets],
    )


def _attribute_tokens_to_sections(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    text_offsets: np.ndarray,
    rule: AttributionRule,
) -> pa.RecordBatch:
    names, lengths = batch["sections"].flatten().flatten()
    n_sections = batch["sections"].value_lengths().to_numpy()
    list_offsets = lengths_to_offsets(n_sections)
    text_idx = np.repeat(np.arange(len(batch)), n_sections)
    text_length = np.diff(text_offsets)[text_idx]
    section_offsets = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().clip(0, text_length)
    )
    section_start = np.minimum(
        section_offsets[:-1] - section_offsets[list_offsets[text_idx]], text_length
    )
    section_end = np.minimum(
        section_offsets[1:] - section_offsets[list_offsets[text_idx]], text_length
    )

    # Add an interval for the remainder of each text so that every character is covered exactly once.
    boundaries = np.append(
        0,
        np.insert(
            text_offsets[text_idx] + section_end, list_offsets[1:], text_offsets[1:]
        ),
    )
    token_counts, crossing = _allocate_tokens(starts, ends, boundaries, rule)
    remainder_idx = list_offsets[1:] + np.arange(len(batch))
    sections = pa.StructArray.from_arrays(
        [names, section_start, section_end, np.delete(token_counts, remainder_idx)],
        ["name", "start", "end", "tokens"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(np.searchsorted(starts, text_offsets)),
            "n_crossing": np.diff(np.searchsorted(starts[crossing], text_offsets)),
            "unassigned": token_counts[remainder_idx],
            "sections": to_list_array(list_offsets, sections),
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per interval and the indices of tokens that cross `boundaries`."""
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends, "left") - 1
    crossing = np.flatnonzero(first != last)
    n_intervals = last[crossing] - first[crossing] + 1
    token_idx = np.repeat(crossing, n_intervals)
    interval_idx = concat_ranges(first[crossing], n_intervals)
    overlap = np.minimum(ends[token_idx], boundaries[interval_idx + 1]) - np.maximum(
        starts[token_idx], boundaries[interval_idx]
    )
    if rule == "proportional":
        weights = overlap / (ends[token_idx] - starts[token_idx])
    else:
        sort_key = {"first": interval_idx, "last": -interval_idx, "majority": -overlap}[
            rule
        ]
        weights = np.zeros(len(token_idx))
        weights[np.lexsort((sort_key, token_idx))[find_run_starts(token_idx)]] = 1
    contained_counts = np.bincount(
        first[first == last], minlength=len(boundaries) - 1
    ).astype(float)
    return (
        contained_counts + np.bincount(interval_idx, weights, len(contained_counts)),
        crossing,
    )
