"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join.

A corpus has far fewer distinct words than total words, so each distinct word is encoded only once:

1. Documents are split into words, in blocks of several megabytes. Each block is dictionary-encoded
   as its distinct words plus a dictionary index for each word position.
2. The lookup table is sharded by word hash. Each block requests its words from their shards, so
   even the most frequent word is shuffled once per block. A shard encodes each of its words once.
3. The responses are joined back to their block, and token ids are reassembled by position.

Positions, words and token ids are transferred as compressed arrays. One row per word would shuffle
several times the size of the corpus.
"""

import os
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from flowcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_batches_by_size,
    get_bytes_and_offsets,
    coalesce_batches,
    buffer_batches,
    concat_ranges,
    release_memory,
    find_run_starts,
    align_batches_to_groups,
)
from flowcast.llm.documents import doc_id, sanitize_text
from flowcast.llm.joins import get_shuffle_partitions
from flowcast.workspace import materialize_bucketed

BLOCK_BYTES = 1 << 24
BUCKETS_PER_TASK = 2
BUFFER_BYTES = 1 << 26
IDS_PER_ROW = 8
SHARDS_PER_TASK = 4
WORDS_PER_BATCH = 1 << 16

WordSplitter = Callable[[pa.Array], pa.ListArray]

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
# Lookup table for the last UTF-8 byte of each Unicode whitespace character (all below U+3001).
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_BLOCKS_SCHEMA = """
    block string, doc_ids array<long>, word_counts binary, positions binary, word_shards binary,
    requests array<struct<shard: int, words: binary>>
"""


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer saved in `tokenizers` format, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each document into a row of `doc_id` and `ids`, without adding special tokens.

    Null and empty texts produce no ids, and duplicate rows are encoded separately. The tokenizer
    may drop whitespace (end-of-word marker tokenizers) or attach it to the next word (byte-level
    tokenizers). Tokenizers whose output depends on neighbouring words are rejected. The lookup
    table has four shards per shuffle partition, and a task keeps one in memory at a time.
    """
    split_words = _get_word_splitter(tokenizer)
    spark = docs_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())

    def build_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            coalesce_batches(batches, "text", block_bytes), "text", block_bytes
        ):
            yield _block(batch, split_words, num_partitions * SHARDS_PER_TASK)
            release_memory()

    def encode_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        requests = chain.from_iterable(batch.to_pylist() for batch in batches)
        local_tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        for _, shard_requests in groupby(
            requests, key=lambda request: request["shard"]
        ):
            yield from _lookup_token_ids(shard_requests, local_tokenizer)
        del local_tokenizer
        release_memory()

    # Bucket the blocks by join key to avoid shuffling them in the final join.
    texts = docs_df.select(doc_id(), sanitize_text())
    num_buckets = num_partitions * BUCKETS_PER_TASK
    blocks_df = materialize_bucketed(
        texts.mapInArrow(build_blocks, _BLOCKS_SCHEMA), "block", num_buckets
    )
    responses_df = (
        blocks_df.select("block", inline("requests"))
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            encode_shards, "block string, shard int, lengths binary, ids binary"
        )
        .repartition(num_buckets, "block")
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("shard", "lengths", "ids"))).alias("answers")
        )
    )
    joined_df = blocks_df.drop("requests").join(responses_df.hint("merge"), "block")
    return joined_df.mapInArrow(_assemble_documents, "doc_id long, ids array<int>")


def decode(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    """Decode each row's `ids`, returning `passthrough_cols` and the decoded `text`.

    Special tokens are preserved, null and unknown ids are skipped, and rows without ids produce
    an empty string. The vocabulary is broadcast, so each document's tokens stay contiguous and in
    order without a shuffle.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    vocabulary_df = encoded_df.sparkSession.createDataFrame(
        pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
        )
    )
    decoder = tokenizer.decoder
    separator = " " if decoder is None else "\0"

    def find_doc_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["carried"].is_valid())

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = find_doc_starts(batch)
        has_pieces = pc.not_equal(batch["run"], "")
        offsets = lengths_to_offsets(np.asarray(has_pieces))[
            np.append(starts, len(batch))
        ]
        texts = pc.binary_join(
            to_list_array(offsets, batch["run"].filter(has_pieces)), separator
        )
        if decoder is not None:
            texts = pa.array(
                decoder.decode(text.split(separator)) for text in texts.to_pylist()
            )
        return pa.record_batch(
            {"carried": batch["carried"].take(starts), "text": texts}
        )

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return buffer_batches(
            map(decode_batch, align_batches_to_groups(batches, find_doc_starts)),
            BUFFER_BYTES,
        )

    # Explode ids into small chunks, with one join per position, to reduce the rows to regroup.
    # Only the first row of each document contains the passthrough columns.
    positions = range(IDS_PER_ROW)
    docs_df = encoded_df.select(
        struct(*passthrough_cols).alias("carried"),
        coalesce(col("ids").cast("array<int>"), array()).alias("ids"),
    )
    chunk_starts = sequence(lit(0), greatest(size("ids") - 1, lit(0)), lit(IDS_PER_ROW))
    chunks_df = docs_df.withColumn("first", explode(chunk_starts)).select(
        when(col("first") == 0, col("carried")).alias("carried"),
        *[get("ids", col("first") + pos).alias(f"id_{pos}") for pos in positions],
    )
    for pos in positions:
        lookup_df = broadcast(vocabulary_df.toDF(f"id_{pos}", f"piece_{pos}"))
        chunks_df = chunks_df.join(lookup_df, f"id_{pos}", "left")
    chunk_text = concat_ws(separator, *[f"piece_{pos}" for pos in positions])
    chunks_df = chunks_df.select("carried", chunk_text.alias("run"))
    schema = chunks_df.withColumnRenamed("run", "text").schema
    return chunks_df.mapInArrow(decode_partition, schema).select("carried.*", "text")


def _get_word_splitter(tokenizer: Tokenizer) -> WordSplitter:
    """Select a splitter for which word-by-word encoding matches full-text encoding."""

    def tokenize(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample_text = "One of the words,  then\tanother.\n\n 12 more "
    for splitter in (_split_on_whitespace, _split_keeping_whitespace):
        (words,) = splitter(pa.array([sample_text])).to_pylist()
        if tokenize(sample_text) == [
            token for word in words for token in tokenize(word)
        ]:
            return splitter
    raise ValueError(
        "This tokenizer looks across white space, so words cannot be encoded alone"
    )


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(texts)


def _split_keeping_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that starts a run of whitespace, preserving all bytes."""
    data, text_offsets = get_bytes_and_offsets(texts)
    split_points = (
        np.flatnonzero((data[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[data[:-1]])
        + 1
    )
    word_offsets = np.sort(np.concatenate([text_offsets, split_points]))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
    )
    return to_list_array(
        np.searchsorted(split_points, text_offsets) + np.arange(len(text_offsets)),
        words,
    )


def _block(
    batch: pa.RecordBatch, split_words: WordSplitter, num_shards: int
) -> pa.RecordBatch:
    """Dictionary-encode the documents in `batch` into a single `_BLOCKS_SCHEMA` row."""
    words = split_words(batch["text"])
    word_counts = words.value_lengths().to_numpy()
    words = words.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_shards = np.fromiter(map(zlib.crc32, distinct_words), np.int64) % num_shards
    order = np.argsort(word_shards, kind="stable")
    requests = [
        (
            word_shards[indices[0]],
            zstandard.compress(_WORD_SEPARATOR.join(distinct_words[indices])),
        )
        for indices in np.split(order, find_run_starts(word_shards[order])[1:])
    ]
    requests_type = pa.list_(pa.struct([("shard", pa.int32()), ("words", pa.binary())]))
    return pa.record_batch(
        {
            "block": [uuid.uuid4().hex],
            "doc_ids": to_list_array(np.array([0, len(batch)]), batch["doc_id"]),
            "word_counts": [_pack(word_counts)],
            "positions": [_pack(words.indices.to_numpy())],
            "word_shards": [_pack(word_shards)],
            "requests": pa.array([requests], requests_type),
        }
    )


def _lookup_token_ids(
    requests: Iterator[dict], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield token ids for one shard's requests, caching the encoding of each distinct word."""
    cache: dict[bytes, bytes] = {}
    for request in requests:
        words = zstandard.decompress(request["words"]).split(_WORD_SEPARATOR)
        uncached = [word for word in words if word not in cache]
        texts = [word.decode() for word in uncached]
        for word, encoding in zip(
            uncached, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ):
            cache[word] = np.array(encoding.ids, np.int32).tobytes()
        ids = [cache[word] for word in words]
        yield pa.record_batch(
            {
                "block": [request["block"]],
                "shard": pa.array([request["shard"]], pa.int32()),
                "lengths": [_pack(np.fromiter(map(len, ids), np.int32) // 4)],
                "ids": [_pack(np.frombuffer(b"".join(ids), np.int32))],
            }
        )


def _assemble_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Reassemble each block's per-word token ids into documents, yielding small batches."""
    for block in (
        b.slice(row, 1).to_pylist()[0] for b in batches for row in range(len(b))
    ):
        release_memory()
        lengths = np.concatenate(
            [_unpack(response["lengths"]) for response in block["answers"]]
        )
        ids = np.concatenate(
            [_unpack(response["ids"]) for response in block["answers"]]
        )
        inverse_order = np.argsort(
            np.argsort(_unpack(block["word_shards"]), kind="stable")
        )
        starts = lengths_to_offsets(lengths)[inverse_order]
        lengths = lengths[inverse_order]
        word_indices = _unpack(block["positions"])
        doc_offsets = lengths_to_offsets(_unpack(block["word_counts"]))
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        for start, end in pairwise(
            [*find_run_starts(doc_offsets[:-1] // WORDS_PER_BATCH), len(doc_ids)]
        ):
            words = word_indices[doc_offsets[start] : doc_offsets[end]]
            offsets = lengths_to_offsets(lengths[words])[
                doc_offsets[start : end + 1] - doc_offsets[start]
            ]
            tokens = to_list_array(
                offsets, ids[concat_ranges(starts[words], lengths[words])]
            )
            yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": tokens})


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers grouped by byte plane, since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).reshape(-1).view("<i4")
