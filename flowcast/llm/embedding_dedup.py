"""Near-duplicate vector detection using a pivot-permutation index (Tellez et al., 2013).

Each distinct vector gets a signature of its nearest pivots, in order, and is added to the inverted
lists of the first few. Two vectors are candidates if they co-occur in two lists and their
signatures share enough pivots. Only signatures are shuffled to the lists. Embeddings are joined in
for candidates and verified by exact cosine similarity, so false negatives are possible but false
positives are not.

Pivots are seeded random directions with a minimum separation. Pivots sampled from the data would
concentrate in large clusters of duplicates, whose members would then share very few pivots.

Oversized lists are split by a second pivot, and then into tiles. Tasks count links and emit a
spanning forest, so a large cluster of similar vectors is never materialized as pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from flowcast.llm.batches import Batches
from flowcast.llm.components import compute_star_edges, with_component_aggregates
from flowcast.llm.joins import salted_join
from flowcast.llm.tiles import (
    Tile,
    assign_tiles,
    repartition_by_tile,
    read_tiles,
    with_cell_sizes,
)
from flowcast.workspace import materialize

MIN_PIVOTS, MAX_PIVOTS = 256, 16_384
MAX_PIVOT_COSINE = 0.6
MIN_TILE_SIZE = 128
ROWS_PER_CHUNK = 256
# Above this candidate density, one matrix product is cheaper than gathering each pair's vectors.
DENSITY_THRESHOLD = 0.002

# A cell key packs the vector length, a first pivot and an optional second pivot, 16 bits each.
_PIVOT_BITS = 16
_NO_PIVOT = (1 << _PIVOT_BITS) - 1


@dataclass(frozen=True)
class PivotSettings:
    """Index settings. `min_cosine` is the inclusive link threshold; the rest trade time for recall.

    A vector's signature has `described` pivots, and it is indexed under the nearest `listed` of
    them. Candidates share at least `min_shared` pivots. The defaults give over 99% recall at cosine
    0.9; lower thresholds need more lists. `list_size` bounds a task's memory and does not affect
    the result.
    """

    min_cosine: float = 0.9
    described: int = 32
    listed: int = 12
    min_shared: int = 8
    list_size: int = 2048
    seed: int = 42


def find_similar_vectors(
    embeddings: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Group rows of `vec_id` and `embedding` into connected components of similar vectors.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `n_links` counts the
    other directly linked rows, and `component_id` is the smallest id in the component. Vectors that
    are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Duplicate rows link to each other. A row with a null id counts
    as a link, and is kept only if its component has no other id.
    """
    content_hash = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    hashed_df = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        when(_is_valid_embedding(), content_hash).alias("content"),
    )
    valid_df = hashed_df.filter(isnotnull("content"))
    distinct_df = valid_df.groupBy("content").agg(
        first("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    links_df = materialize(_link_similar_vectors(distinct_df, settings))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_component_aggregates(
        distinct_df.drop("embedding").join(degrees_df, "node", "left"),
        links_df.filter("node != root"),
        F.min("first_id").alias("component_id"),
    )
    linked_df = salted_join(
        valid_df.drop("embedding"), materialize(components_df), ["content"], "copies"
    )
    invalid_df = hashed_df.filter(isnull("content")).select("vec_id", lit(0), "vec_id")
    return (
        linked_df.selectExpr(
            "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists("embedding", lambda x: x != 0)


def _link_similar_vectors(distinct_df: DataFrame, settings: PivotSettings) -> DataFrame:
    """Return the `links` count and local component `root` of each linked `node` in each tile."""
    n_vectors = distinct_df.count()
    n_pivots = min(MAX_PIVOTS, max(MIN_PIVOTS, 8 * math.isqrt(n_vectors)))
    # Keep tiles near the average list size so that oversized lists do not cause skew.
    avg_list_size = n_vectors * settings.listed // n_pivots
    tile_size = min(settings.list_size, max(MIN_TILE_SIZE, 3 * avg_list_size // 2))

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        pivots_by_dim: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch["length"].to_numpy()
            for dim in np.unique(dims).tolist():
                if dim not in pivots_by_dim:
                    pivots_by_dim[dim] = _generate_pivots(dim, n_pivots, settings.seed)
                dim_batch = batch.filter(dims == dim)
                nearest = _find_nearest_pivots(
                    _rescale_embeddings(dim_batch),
                    pivots_by_dim[dim],
                    settings.described,
                )
                yield dim_batch.drop_columns("embedding").append_column(
                    "nearest", nearest
                )

    def retrieve_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tiles in read_tiles(batches):
            has_candidate = np.zeros(len(batch), bool)
            for tile in tiles:
                left, right, _ = _find_candidate_pairs(batch, tile, settings)
                has_candidate[left] = has_candidate[right] = True
            yield batch.filter(has_candidate)

    def verify_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tiles in read_tiles(batches):
            copies = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            root_idx = np.arange(len(batch))
            for tile in tiles:
                a, b = _verify_pairs(
                    batch,
                    *_find_candidate_pairs(batch, tile, settings),
                    settings.min_cosine,
                )
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                members, roots = compute_star_edges(a, b)
                root_idx[members] = roots
            columns = {
                "node": batch["node"],
                "root": batch["node"].take(root_idx),
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    vectors_df = distinct_df.select(
        "node", size("embedding").alias("length"), "embedding"
    )
    signatures_df = vectors_df.mapInArrow(
        compute_signatures, "node long, length int, nearest array<smallint>"
    )
    index_df = repartition_by_tile(
        _build_inverted_lists(materialize(signatures_df), settings, tile_size)
    )
    candidates_df = index_df.mapInArrow(retrieve_candidates, index_df.schema)
    candidate_vectors_df = candidates_df.join(
        distinct_df.select("node", "copies", "embedding"), "node"
    )
    return repartition_by_tile(candidate_vectors_df).mapInArrow(
        verify_candidates, "node long, root long, links long"
    )


def _build_inverted_lists(
    signatures_df: DataFrame, settings: PivotSettings, tile_size: int
) -> DataFrame:
    """Return each vector's `node` and `nearest` pivots once per inverted-list tile it is in."""
    indexed_pivots = F.slice("nearest", 1, settings.listed)

    def encode_cell(second_pivot: Column) -> Column:
        prefix = shiftleft(col("length").cast("long"), _PIVOT_BITS) + col("pivot")
        return shiftleft(prefix, _PIVOT_BITS) + second_pivot

    postings_df = signatures_df.withColumn("pivot", explode(indexed_pivots))
    postings_df = with_cell_sizes(
        postings_df.withColumn("cell", encode_cell(lit(_NO_PIVOT)))
    )
    is_oversized = col("members") > settings.list_size
    split_df = (
        postings_df.filter(is_oversized)
        .withColumn("second", explode(indexed_pivots))
        .filter("second > pivot")
        .select("node", "nearest", encode_cell(col("second")).alias("cell"))
    )
    unsplit_df = postings_df.filter(~is_oversized).drop("length", "pivot")
    index_df = unsplit_df.unionByName(with_cell_sizes(materialize(split_df)))
    return assign_tiles(index_df, "node", tile_size)


def _generate_pivots(dim: int, count: int, seed: int) -> np.ndarray:
    """Generate up to `count` random unit vectors, dropping any too close to an earlier one."""
    samples = np.random.default_rng(seed).standard_normal((count, dim), np.float32)
    samples /= np.linalg.norm(samples, axis=1, keepdims=True)
    is_separated = [
        np.tril(
            samples[start : start + ROWS_PER_CHUNK]
            @ samples[: start + ROWS_PER_CHUNK].T,
            start - 1,
        ).max(axis=1)
        <= MAX_PIVOT_COSINE
        for start in range(0, count, ROWS_PER_CHUNK)
    ]
    return samples[np.concatenate(is_separated)].astype(float)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_embeddings(batch: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as float64, scaled by powers of two to avoid overflow when squared."""
    vectors = _to_matrix(batch["embedding"]).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> pa.Array:
    """Return the indices of the `k` nearest pivots for each vector, nearest first."""
    k, ranked = min(k, len(pivots)), []
    for start in range(0, len(vectors), ROWS_PER_CHUNK):
        distances = -vectors[start : start + ROWS_PER_CHUNK] @ pivots.T
        top_k = np.argpartition(distances, k - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, axis=1))
        ranked.append(np.take_along_axis(top_k, order, axis=1).astype(np.int16).ravel())
    signatures = pa.FixedSizeListArray.from_arrays(np.concatenate(ranked), k)
    return signatures.cast(pa.list_(pa.int16()))


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, max_pivot: int = MAX_PIVOTS
) -> np.ndarray:
    """Count the pivots with index at most `max_pivot` shared by each left-right pair of rows."""
    membership = np.zeros(
        (max(left.max(initial=0), right.max(initial=0)) + 1, len(right)), np.uint8
    )
    membership[right, np.arange(len(right))[:, None]] = right <= max_pivot
    counts = np.zeros((len(left), len(right)), np.uint8)
    for pivots in left.T:
        counts += membership[pivots]
    return counts


def _find_candidate_pairs(
    batch: pa.RecordBatch, tile: Tile, settings: PivotSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices with a candidate in this tile, and their pair mask.

    A pair is assigned only to the list of its lowest shared pivots, so it is counted once.
    """
    left_pivots, right_pivots = (_to_matrix(batch["nearest"][side]) for side in tile)
    left, right = (np.arange(side.start, side.stop) for side in tile)
    pair_mask = _count_shared_pivots(left_pivots, right_pivots) >= min(
        settings.min_shared, left_pivots.shape[1]
    )
    pair_mask &= left[:, None] < right
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    pair_mask = pair_mask[row_mask][:, col_mask]
    if pair_mask.size:
        left_pivots = left_pivots[row_mask, : settings.listed]
        right_pivots = right_pivots[col_mask, : settings.listed]
        cell = batch["cell"][tile[0].start].as_py()
        cell_pivots = {cell >> _PIVOT_BITS & _NO_PIVOT, cell & _NO_PIVOT} - {_NO_PIVOT}
        pair_mask &= (_count_shared_pivots(left_pivots, right_pivots) >= 2) & (
            _count_shared_pivots(left_pivots, right_pivots, max(cell_pivots))
            == len(cell_pivots)
        )
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    return left[row_mask], right[col_mask], pair_mask[row_mask][:, col_mask]


def _verify_pairs(
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs with cosine similarity of at least `min_cosine`."""
    i, j = np.nonzero(pair_mask)
    if not len(i):
        return i, j
    left_vectors = _rescale_embeddings(batch.take(left))
    right_vectors = _rescale_embeddings(batch.take(right))
    if len(i) > DENSITY_THRESHOLD * pair_mask.size:
        dot_products = (left_vectors @ right_vectors.T)[i, j]
    else:
        dot_products = np.einsum("ij,ij->i", left_vectors[i], right_vectors[j])
    norms = (
        np.linalg.norm(left_vectors, axis=1)[i]
        * np.linalg.norm(right_vectors, axis=1)[j]
    )
    is_similar = dot_products / norms >= min_cosine
    return left[i[is_similar]], right[j[is_similar]]
