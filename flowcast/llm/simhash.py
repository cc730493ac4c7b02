"""SimHash near-duplicate detection using a table of distances to pivot fingerprints.

Hamming distances are computed from each distinct fingerprint to about seventy pivots. By the
triangle inequality, a pair can be pruned if its distances to any pivot differ by more than the
maximum distance. The remaining candidate pairs are verified by exact Hamming distance.

The table also provides the blocking keys. Pivots are grouped into families, and pivots in a family
differ only in that family's subset of the 64 bits. If two fingerprints match on that subset, their
distances to the family's pivots differ by a constant, so they have the same *profile*. Near
duplicates differ in only a few subsets and have the same profiles in all other families. Each
combination of that many families defines a cell, so blocking produces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct, xxhash64

from flowcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_batches_by_size,
    concat_ranges,
)
from flowcast.llm.components import (
    EDGE_SCHEMA,
    compute_star_edges,
    with_component_aggregates,
)
from flowcast.llm.documents import document_key, text_bytes, unpack_rows, pack_row
from flowcast.llm.joins import salted_join, split_by_bloom_filter
from flowcast.llm.tiles import (
    assign_tiles,
    repartition_by_tile,
    read_tiles,
    with_cell_sizes,
)
from flowcast.workspace import materialize

SHINGLE_SEED = 42
SLICE_BYTES = 1 << 20
PIVOTS_PER_FAMILY = 12


@dataclass(frozen=True)
class SimHashSettings:
    """Matching criteria and partitioning settings for the near-duplicate search.

    Only `shingle_words` and `max_distance` affect the result. Increasing `cell_families` gives more
    but smaller cells. By default a fingerprint is assigned to 20 cells, each one of about 2^31.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_families: int = 3
    tile_size: int = 512
    pivot_seed: int = 42


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each document.

    `component_id` is the smallest ID in the connected component, or null if all its IDs are null.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than a
    shingle forms a single shingle. Null, empty and blank texts have fingerprint 0 and are matched
    like any other text. Tied bit votes resolve to 0, and duplicate rows get the same result.
    """
    return _assign_components(docs, settings).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest ID per `find_near_duplicates` component.

    Duplicate rows and ties on ID are resolved deterministically, keeping exactly one row.
    """
    keep_flags = materialize(
        _assign_components(docs, settings)
        .filter("component_size > 1")
        .select("doc", (col("doc") == col("keeper")).alias("kept"))
        .distinct()
    )
    candidates, singletons = split_by_bloom_filter(
        docs.select(document_key(), pack_row()), keep_flags, "doc"
    )
    deduplicated = (
        candidates.groupBy("doc")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
        .join(keep_flags.filter(~col("kept")), "doc", "left_anti")
    )
    return unpack_rows(singletons.select("row").union(deduplicated.select("row")))


def link_fingerprints(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build edges (`node`, `root`) between the distinct `fingerprint` values.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    pivots = _generate_pivots(settings)

    def build_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for cell_keys in _compute_cell_keys(
                _compute_pivot_distances(values, pivots), settings.cell_families
            ):
                yield pa.record_batch([cell_keys, values], ["cell", "fingerprint"])

    def build_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tiles in read_tiles(batches):
            values = batch["fingerprint"].to_numpy()
            distances = _compute_pivot_distances(values, pivots).reshape(
                len(values), -1
            )
            candidate_pairs = [np.empty((0, 2), np.int64)]
            for left, right in tiles:
                lower_bound = np.abs(
                    distances[left, None] - distances[None, right]
                ).max(axis=2)
                pairs = np.argwhere(lower_bound <= settings.max_distance)
                candidate_pairs.append(pairs + (left.start, right.start))
            a, b = values[np.concatenate(candidate_pairs).T]
            is_match = (
                np.bitwise_count((a ^ b).view(np.uint64)) <= settings.max_distance
            )
            yield pa.record_batch(
                list(compute_star_edges(a[is_match], b[is_match])), ["node", "root"]
            )

    postings = fingerprints.select("fingerprint").mapInArrow(
        build_postings, "cell long, fingerprint long"
    )
    tiled = assign_tiles(with_cell_sizes(postings), "fingerprint", settings.tile_size)
    return repartition_by_tile(tiled).mapInArrow(build_edges, EDGE_SCHEMA)


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Label each `doc` with its `fingerprint` and component ID, size and canonical doc (`keeper`)."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content", SLICE_BYTES):
            values = _compute_fingerprints(
                batch["content"].to_pylist(), settings.shingle_words
            )
            yield pa.record_batch([batch["doc"], values], ["doc", "fingerprint"])

    texts = docs.select(document_key(), text_bytes().alias("content"))
    schema = texts.select("doc", lit(None).cast("long").alias("fingerprint")).schema
    fingerprints = materialize(texts.mapInArrow(fingerprint_batches, schema))

    # Exact duplicates share a fingerprint, so each group collapses to one row regardless of size.
    first_doc = F.min(struct(isnull("doc.doc_id").alias("unnamed"), "doc")).alias(
        "first"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc, count("*").alias("copies"))
    )
    labels = with_component_aggregates(
        distinct.withColumn("node", col("fingerprint")),
        link_fingerprints(distinct, settings),
        F.min("first")["doc"].alias("keeper"),
        F.sum("copies").alias("component_size"),
    )
    labels = materialize(labels.drop("node", "first"))
    labelled = salted_join(fingerprints, labels, ["fingerprint"], "copies")
    return labelled.withColumn("component_id", col("keeper.doc_id"))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    # Append a space to every word so that each shingle is a slice of a single buffer.
    words_per_text = [text.lower().split() for text in texts]
    data = b"".join(b" ".join(words) + b" " for words in words_per_text if words)
    word_offsets = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
    )
    n_words = np.array([len(words) for words in words_per_text])
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(width, n_shingles)] - 1

    hash_fn = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [hash_fn(data[start:end], SHINGLE_SEED) for start, end in spans], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = [
        bits[a:b].sum(axis=0, dtype=np.uint32)
        for a, b in pairwise(lengths_to_offsets(n_shingles))
    ]
    return np.packbits(np.array(votes) > n_shingles[:, None] // 2).view("<i8")


def _generate_pivots(settings: SimHashSettings) -> np.ndarray:
    """Generate one row of pivots per family by varying a random fingerprint within its bit mask."""
    n_families = settings.max_distance + settings.cell_families
    bit_masks = [
        [sum(1 << bit for bit in range(f, 64, n_families))] for f in range(n_families)
    ]
    rng = np.random.default_rng(settings.pivot_seed)
    random_bits = rng.integers(
        1 << 64, size=(n_families, PIVOTS_PER_FAMILY + 1), dtype=np.uint64
    )
    return random_bits[:, :1] ^ (random_bits[:, 1:] & np.array(bit_masks, np.uint64))


def _compute_pivot_distances(
    fingerprints: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return Hamming distances indexed by fingerprint, family and pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None, None] ^ pivots).view(
        np.int8
    )


def _compute_cell_keys(
    distances: np.ndarray, cell_families: int
) -> Iterator[np.ndarray]:
    """Yield a hash of every fingerprint's profiles for each combination of families."""
    multipliers = np.random.default_rng(0).integers(1 << 63, size=distances.shape[1:])
    profile_hashes = (
        (distances - distances[:, :, :1] + np.int64(65)) * multipliers
    ).sum(axis=2)
    for families in combinations(range(distances.shape[1]), cell_families):
        yield profile_hashes[:, families].sum(axis=1)
