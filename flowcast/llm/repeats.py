"""Find long repeated byte strings in a corpus using a distributed suffix array.

The suffix array is partitioned into buckets by content. Every window of `min_length` bytes has an
anchor, and consecutive windows that share an anchor form a *segment*. Equal windows have equal
anchors, so all occurrences of a repeat land in one bucket, and singleton buckets need no sorting.
Text is fetched only for the remaining buckets, once per distinct segment regardless of its
duplicate count. Within a bucket, segments with the same 64-bit digest are treated as duplicates.

A bucket with too many distinct segments for one task is split again with longer anchors. The last
pass uses the whole window as the anchor, so each bucket is a single string and none is truncated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    least,
    lit,
    reverse,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from flowcast.llm.batches import (
    Batches,
    split_batches_by_size,
    get_bytes_and_offsets,
    find_run_starts,
    align_batches_to_groups,
)
from flowcast.llm.documents import document_key, text_bytes
from flowcast.llm.joins import (
    salted_join,
    get_shuffle_partitions,
    split_by_bloom_filter,
)
from flowcast.llm.suffix_array import (
    Repeat,
    Segment,
    split_at_anchors,
    find_maximal_repeats,
)
from flowcast.workspace import materialize

CONTEXT_GROWTH_FACTOR = 8
SLICE_BYTES = 1 << 22
SPANS_TYPE = "array<struct<start: int, end: int>>"

_SEGMENT_KEYS = ["anchor", "digest"]
# A fragment is the part of a repeat found within one bucket.
_FRAGMENT_KEYS = ["anchor", "repeat"]
# (distinct segment, repeat index within the bucket, repeat offset, repeat length)
SegmentMatch = tuple[Segment, int, int, int]


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for the repeat search. `min_length` is the minimum repeat length in bytes.

    `bucket_suffixes` is the maximum number of suffixes across a bucket's distinct segments. It
    bounds the work per task and does not affect which bytes are reported as repeated.
    """

    min_length: int = 400
    bucket_suffixes: int = 1 << 18

    def anchor_lengths(self) -> list[int]:
        """Return ascending anchor lengths. Longer ones give more segments but smaller buckets."""
        window = self.min_length
        return sorted(
            {max(1, window // 6), window - window // 12, window - window // 100, window}
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeats, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes per document.

    All occurrences are removed, including the first. They may overlap or fall within one document,
    but never cross document boundaries. `removed` lists the merged spans as byte offsets. `kept` is
    binary because a span may end inside a multi-byte character. Nothing is removed from null or
    short texts, and duplicate rows count as ordinary repeats.
    """
    texts = _select_texts(docs)
    covered_ranges = _find_occurrences(texts, settings, _covered_ranges)
    spans = materialize(
        covered_ranges.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
    )
    candidates, unchanged = split_by_bloom_filter(texts, spans, "doc")
    cleaned = (
        candidates.join(spans, "doc", "left")
        .select("doc.doc_id", "content", "spans")
        .mapInArrow(
            _remove_spans,
            f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
        )
    )
    n_bytes = F.length("content").cast("long")
    return cleaned.union(
        unchanged.select("doc.doc_id", n_bytes, array().cast(SPANS_TYPE), "content")
    )


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Find maximal repeats and return one row per occurrence.

    The columns are `group_id`, `length`, `occurrences`, `doc_id` and `start`. No group can be
    extended by a byte on either side, and a group may contain a more frequent one. A repeat that is
    only a chain of more frequent repeats, overlapping by at least `min_length - 1` bytes, may be
    represented by those alone. The groups cover exactly the bytes that `remove_repeats` removes.
    """
    texts = _select_texts(docs)
    fragments = materialize(_find_occurrences(texts, settings, _members))
    chains = materialize(_chain_fragments(fragments, settings.min_length))
    occurrences = salted_join(
        fragments, chains.drop("origin", "layout"), _FRAGMENT_KEYS, "occurrences"
    )
    extended = chains.join(
        _common_context_lengths(texts, occurrences, settings.min_length), _FRAGMENT_KEYS
    )
    # Deduplicate, since chains on either side of a more frequent repeat extend to the same group.
    length = (col("before") + col("length") + col("after")).alias("length")
    groups = materialize(
        extended.groupBy("origin.doc", "layout", col("origin.start") - col("before"))
        .agg(
            F.min(struct(*_FRAGMENT_KEYS, "occurrences", "before", length)).alias(
                "group"
            )
        )
        .select("group.*")
    )
    return salted_join(fragments, groups, _FRAGMENT_KEYS, "occurrences").select(
        format_string("%016x-%d", *_FRAGMENT_KEYS).alias("group_id"),
        "length",
        "occurrences",
        "doc.doc_id",
        (col("start") - col("before")).alias("start"),
    )


def _chain_fragments(fragments: DataFrame, min_length: int) -> DataFrame:
    """Chain fragments that overlap in all occurrences, returning each chain's head and `length`.

    `origin` is the first occurrence, and `layout` is a hash of the other positions relative to it.
    """
    origin = F.min(struct("doc", "start", "end")).alias("origin")
    origins = materialize(
        fragments.groupBy(*_FRAGMENT_KEYS).agg(origin, count("*").alias("occurrences"))
    )
    with_origins = salted_join(fragments, origins, _FRAGMENT_KEYS, "occurrences")

    position_hash = xxhash64("doc", col("start") - col("origin.start")).cast(
        "decimal(20)"
    )
    layouts = with_origins.groupBy(*_FRAGMENT_KEYS, "origin", "occurrences").agg(
        F.sum(position_hash).alias("layout")
    )
    layout_window = Window.partitionBy("origin.doc", "layout").orderBy("origin.start")
    prev_max_end = F.max("origin.end").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_chain = prev_max_end - col("origin.start") >= min_length - 1
    chain_start = F.max(when(~continues_chain.eqNullSafe(True), col("origin.start")))
    chained = layouts.withColumn("reached", prev_max_end).withColumn(
        "head", chain_start.over(layout_window)
    )
    chain_end = F.max("origin.end").over(
        Window.partitionBy("origin.doc", "layout", "head")
    )
    return (
        chained.withColumn("length", chain_end - col("head"))
        .filter(col("head") == col("origin.start"))
        .select(*_FRAGMENT_KEYS, "origin", "layout", "length", "occurrences")
    )


def _common_context_lengths(
    texts: DataFrame, occurrences: DataFrame, width: int
) -> DataFrame:
    """Count the bytes `before` and `after` each fragment that match across all its `occurrences`.

    Context is read outwards from the fragment. The common prefix of all contexts equals that of
    their min and max, which allows partial aggregation over any number of occurrences. Contexts
    that match in full are fetched again with a larger width.
    """

    @arrow_udf("int")
    def count_common_bytes(min_hex: pa.Array, max_hex: pa.Array) -> pa.Array:
        hex_pairs = zip(min_hex.to_pylist(), max_hex.to_pylist())
        return pa.array(
            [len(commonprefix(pair)) // 2 for pair in hex_pairs], pa.int32()
        )

    context_keys = [*_FRAGMENT_KEYS, "is_left"]
    is_left = col("is_left")
    start = col("start")
    context_hex = when(is_left, reverse(F.hex("content"))).otherwise(F.hex("content"))
    results = []
    contexts = occurrences.withColumn("is_left", explode(lit([True, False])))
    while True:
        contexts = materialize(contexts)
        context_length = when(is_left, least(start, lit(width))).otherwise(width)
        context_start = when(is_left, start - context_length).otherwise(
            start + col("length")
        )
        context_spans = contexts.drop("end").withColumns(
            {"start": context_start, "length": context_length}
        )
        match_lengths = materialize(
            _fetch_content(texts, context_spans)
            .groupBy(*context_keys, "occurrences")
            .agg(F.min(context_hex).alias("first"), F.max(context_hex).alias("last"))
            .select(
                *context_keys,
                "occurrences",
                count_common_bytes("first", "last").alias("margin"),
            )
        )
        results.append(match_lengths.filter(col("margin") < width))
        full_matches = match_lengths.filter(col("margin") == width).drop("margin")
        if full_matches.isEmpty():
            break
        contexts = salted_join(
            contexts.drop("occurrences"), full_matches, context_keys, "occurrences"
        )
        width = min(width * CONTEXT_GROWTH_FACTOR, 2**31 - 1)
    sides = {"before": is_left, "after": ~is_left}
    side_aggs = [
        F.max(when(side, col("margin"))).alias(name) for name, side in sides.items()
    ]
    return reduce(DataFrame.union, results).groupBy(*_FRAGMENT_KEYS).agg(*side_aggs)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_bytes().alias("content"))


def _find_occurrences(
    texts: DataFrame,
    settings: RepeatSettings,
    extract_matches: Callable[[Iterator[Repeat]], Iterator[SegmentMatch]],
) -> DataFrame:
    """Apply `extract_matches` to each bucket's repeats and join the results to all segment copies."""
    column_names = ["anchor", "digest", "copies", "repeat", "offset", "size"]

    def find_bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(batch["anchor"].to_numpy())

    def scan_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, find_bucket_starts):
            anchors = batch["anchor"].to_pylist()
            rows = list(
                map(Segment, *(batch[name].to_pylist() for name in Segment._fields))
            )
            match_rows = [
                (anchors[bucket_start], segment.digest, segment.copies, *match_fields)
                for bucket_start, bucket_end in pairwise(
                    [*find_bucket_starts(batch).tolist(), len(batch)]
                )
                for segment, *match_fields in extract_matches(
                    find_maximal_repeats(
                        rows[bucket_start:bucket_end], settings.min_length
                    )
                )
            ]
            yield pa.record_batch(
                list(np.array(match_rows, np.int64).reshape(-1, 6).T), column_names
            )

    segments = _find_candidate_segments(texts, settings)
    representative = F.min(struct("doc", "start", "length", "lead")).alias("example")
    distinct_segments = segments.groupBy(*_SEGMENT_KEYS).agg(
        count("*").alias("copies"), representative
    )
    distinct_segments = materialize(
        distinct_segments.select(*_SEGMENT_KEYS, "copies", "example.*")
    )
    matches = materialize(
        _fetch_content(texts, distinct_segments, once=True)
        .select("anchor", *Segment._fields)
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions(*_SEGMENT_KEYS)
        .mapInArrow(scan_buckets, ", ".join(f"{name} long" for name in column_names))
    )
    start = (col("start") + col("offset")).cast("int")
    end = (start + col("size")).cast("int")
    occurrences = salted_join(
        segments.select(*_SEGMENT_KEYS, "doc", "start"),
        matches,
        _SEGMENT_KEYS,
        "copies",
    )
    return occurrences.select(
        "anchor", "repeat", "doc", start.alias("start"), end.alias("end")
    )


def _members(repeats: Iterator[Repeat]) -> Iterator[SegmentMatch]:
    for repeat_index, (anchor_offset, length, members) in enumerate(repeats):
        for segment in dict.fromkeys(members):
            yield segment, repeat_index, segment.lead - anchor_offset, length


def _covered_ranges(repeats: Iterator[Repeat]) -> Iterator[SegmentMatch]:
    """Yield each segment's repeated range, which is contiguous as all repeats contain the anchor."""
    extents: dict[Segment, tuple[int, int]] = {}
    for anchor_offset, length, members in repeats:
        for segment in members:
            before, after = extents.get(segment, (0, 0))
            if anchor_offset > before or length - anchor_offset > after:
                extents[segment] = max(before, anchor_offset), max(
                    after, length - anchor_offset
                )
    for segment, (before, after) in extents.items():
        yield segment, 0, segment.lead - before, before + after


def _find_candidate_segments(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Locate the segments in non-singleton buckets, splitting any oversized buckets."""
    results = []
    pending_spans = texts.withColumn("start", lit(0))
    for anchor_length in settings.anchor_lengths():
        segments = materialize(
            _split_into_segments(pending_spans, settings.min_length, anchor_length)
        )
        max_windows = settings.min_length - anchor_length + 1
        n_suffixes = count_distinct("digest") * max_windows
        is_oversized = (n_suffixes > settings.bucket_suffixes) & lit(max_windows > 1)
        buckets = materialize(
            segments.groupBy("anchor")
            .agg(count("*").alias("members"), is_oversized.alias("crowded"))
            .filter("members > 1")
        )
        candidates = materialize(salted_join(segments, buckets, ["anchor"], "members"))
        results.append(candidates.filter(~col("crowded")))
        if buckets.filter("crowded").isEmpty():
            break
        pending_spans = _fetch_content(
            texts, candidates.filter("crowded").select("doc", "start", "length")
        )
    return reduce(DataFrame.union, results)


def _split_into_segments(
    spans: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split text spans into segments. Each span begins at offset `start` in its `doc`."""
    hash_fn = xxhash.xxh3_64_intdigest

    def segment_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content", SLICE_BYTES):
            data, offsets = get_bytes_and_offsets(batch["content"])
            row, start, end, anchor_pos = split_at_anchors(
                data, offsets, window_size, anchor_length
            )
            raw = data.tobytes()
            anchors = [
                hash_fn(raw[pos : pos + anchor_length]) for pos in anchor_pos.tolist()
            ]
            digests = [hash_fn(raw[a:b]) for a, b in zip(start.tolist(), end.tolist())]
            doc_offset = start - offsets[row] + batch["start"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row),
                    "start": doc_offset.astype(np.int32),
                    "length": (end - start).astype(np.int32),
                    "lead": (anchor_pos - start).astype(np.int32),
                    "anchor": np.array(anchors, np.uint64).view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                }
            )

    schema = spans.select("doc").schema
    for name in ("start", "length", "lead", "anchor", "digest"):
        schema.add(name, "long" if name in _SEGMENT_KEYS else "integer")
    return spans.select("doc", "start", "content").mapInArrow(segment_batches, schema)


def _fetch_content(texts: DataFrame, spans: DataFrame, once: bool = False) -> DataFrame:
    """Add the `content` at each span's `doc`, `start` and `length`. `once` deduplicates by `doc`."""
    fields = [name for name in spans.columns if name != "doc"]
    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct(*fields)).alias("places")
    )
    sources, _ = split_by_bloom_filter(texts, spans, "doc")
    # Slice before exploding to avoid copying a long text once per span.
    spans_with_content = transform(
        "places",
        lambda span: span.withField(
            "content", substring("content", span["start"] + 1, span["length"])
        ),
    )
    fetched = sources.join(spans_by_doc, "doc").select(
        "doc", spans_with_content.alias("places")
    )
    return (fetched.dropDuplicates(["doc"]) if once else fetched).select(
        "doc", inline("places")
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in split_batches_by_size(batches, "content", SLICE_BYTES):
        contents = batch["content"].to_pylist()
        removed = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        cleaned = [
            b"".join(
                content[a:b]
                for (_, a), (b, _) in pairwise([(0, 0), *spans, (None, None)])
            )
            for content, spans in zip(contents, removed)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "removed": pa.array(removed, spans_type),
                "kept": pa.array(cleaned, pa.binary()),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
