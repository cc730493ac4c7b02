"""Random forests that are too large for MLlib, which tracks every row's node in every tree.

Here each row takes one byte per feature, and its bootstrap weight for each tree is recomputed from
its hash. Training has two phases:

1. The *top tree* (`crown`), made up of the nodes with many rows, grows one level per pass. Tasks
   build histograms over their own rows, and the histograms are aggregated by tree.
2. The rows in the remaining leaves are shuffled by tree and *leaf partition* (`part`). Each group
   is bounded in size and grows its *subtrees* (`branches`) to completion.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, monotonically_increasing_id

from flowcast.functions.packing import pack, unpack
from flowcast.ml import trees
from flowcast.ml.binning import Binning, unpack_feature_matrix, pack_row_batches
from flowcast.operators.frames import create_small_table
from flowcast.sources import files
from flowcast.workspace import cached, materialize

# Use MLlib if the forest's maximum leaf count or total bootstrap row count is within these limits.
MLLIB_LEAVES = 2**13
MLLIB_RESAMPLED_ROWS = 2_000_000
# Above this total bootstrap row count, a forest is too large for MLlib regardless of leaf count.
MLLIB_MOST_RESAMPLED_ROWS = 10_000_000

# Leaves above this row count stay in the top tree. A leaf partition has at most twice as many rows.
PART_ROWS = 150_000
# Maximum nodes per level of the top tree, exceeded only if its leaves would otherwise be too large.
CROWN_WIDTH = 4_096
# Shuffling one node's histogram costs about as much as shuffling this many rows.
ROWS_PER_HISTOGRAM = 256
TASK_ROWS = 1_000_000
BLOCK_ROWS = 65_536
# Forests above this node count (16 bytes per node) are neither collected nor broadcast.
BROADCAST_NODES = 2_000_000

_ROOT = np.zeros(1, np.intp)
_BRANCHES = "tree long, part long, nodes binary, size long, gains array<double>"
# Lookup table from a 16-bit hash to a row's bootstrap count, which is Poisson with a mean of 1.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

Batches = Iterator[pa.RecordBatch]
TopTrees = dict[int, np.ndarray]


def outgrows_mllib(candidate: Estimator, row_count: int) -> bool:
    """Return whether `candidate` is a forest too large for MLlib and supported by `fit_forest`."""
    return (
        type(candidate) is RandomForestRegressor
        and candidate.getNumTrees() * row_count > _mllib_resampled_row_limit(candidate)
        and candidate.getFeatureSubsetStrategy() == "all"
        and candidate.getBootstrap()
        and candidate.getSubsamplingRate() == 1
        and candidate.getMinInfoGain() == candidate.getMinWeightFractionPerNode() == 0
        and candidate.getMaxBins() <= trees.LEAF
        and not candidate.isSet("weightCol")
    )


def _mllib_resampled_row_limit(settings: RandomForestRegressor) -> int:
    max_leaves = settings.getNumTrees() * 2 ** settings.getMaxDepth()
    return (
        MLLIB_RESAMPLED_ROWS if max_leaves > MLLIB_LEAVES else MLLIB_MOST_RESAMPLED_ROWS
    )


@dataclass(frozen=True, eq=False)
class LargeForest:
    """A fitted forest: top trees by tree ID (`crowns`) and a DataFrame of subtrees (`branches`).

    `gains` holds the total reduction in squared error from the splits on each feature.
    """

    binning: Binning
    crowns: TopTrees
    branches: DataFrame
    node_count: int
    gains: list[float]

    def __str__(self) -> str:
        return (
            f"LargeForest: numTrees={len(self.crowns)}, numFeatures={len(self.gains)}"
        )

    def transform(self, df: DataFrame, features: Column) -> DataFrame:
        """Add `prediction`, the mean over all trees. `features` must have no missing values."""
        if self.node_count <= BROADCAST_NODES:
            return df.withColumn("prediction", self._broadcast_scorer(features))
        binned_df = materialize(df.withColumn("_bins", self.binning.encode(features)))
        predictions_df = self._score_at_branches(binned_df.select("_bins").distinct())
        return binned_df.join(materialize(predictions_df), "_bins").drop("_bins")

    def save(self, path: str) -> None:
        """Save the forest to a new directory."""
        spark = self.branches.sparkSession
        records = [
            (tree_id, pack(top_tree)) for tree_id, top_tree in self.crowns.items()
        ]
        create_small_table(spark, records, "tree long, crown binary").write.parquet(
            f"{path}/crowns"
        )
        self.branches.write.parquet(f"{path}/branches")
        summary = {"thresholds": self.binning.thresholds, "nodes": self.node_count}
        files.write_json(spark, f"{path}/summary.json", summary | {"gains": self.gains})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LargeForest":
        """Load a forest written by `save`."""
        summary = files.read_json(spark, f"{path}/summary.json")
        return cls(
            Binning(summary["thresholds"]),
            _collect_top_trees(spark.read.parquet(f"{path}/crowns")),
            spark.read.schema(_BRANCHES).parquet(f"{path}/branches"),
            summary["nodes"],
            summary["gains"],
        )

    @cached_property
    def _broadcast_scorer(self) -> Callable[[Column], Column]:
        full_trees = {
            tree_id: trees.finish(top_tree) for tree_id, top_tree in self.crowns.items()
        }
        for tree_id, part_id, nodes in self.branches.select(
            "tree", "part", "nodes"
        ).collect():
            roots = _parts(self.crowns[tree_id])[part_id]
            full_trees[tree_id] = trees.attach_subtrees(
                full_trees[tree_id], roots, unpack(nodes, trees.FINISHED)
            )
        forest_bc = self.branches.sparkSession.sparkContext.broadcast(
            list(full_trees.values())
        )
        binning = self.binning

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            bins = binning.bins(features)
            rows = np.arange(len(features))
            forest = forest_bc.value
            total = sum(
                tree["value"][trees.route_to_leaves(tree, bins, rows, _ROOT)]
                for tree in forest
            )
            return pa.array(total / len(forest))

        return predict

    def _score_at_branches(self, distinct_df: DataFrame) -> DataFrame:
        """Score each `_bins` value by shuffling blocks of rows to every tree's leaf partitions."""
        binning = self.binning
        top_trees_bc = distinct_df.sparkSession.sparkContext.broadcast(self.crowns)

        def pack_blocks(batches: Batches) -> Batches:
            for block in _coalesce_into_blocks(batches):
                yield pa.record_batch({"bins": [pack(binning.decode(block["_bins"]))]})

        def route_rows(batches: Batches) -> Batches:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                bins, block_id = _stack_bins(block, binning), block["block"][0].as_py()
                for tree_id, top_tree in top_trees_bc.value.items():
                    all_rows = np.arange(bins.shape[1])
                    yield from _to_record_batches(
                        {
                            "tree": tree_id,
                            **record,
                            "block": block_id,
                            "steps": pack(_delta_encode(rows)),
                        }
                        for rows, record in _partition_rows(top_tree, bins, all_rows)
                    )

        def score_subtrees(pieces: pa.Table, subtrees: pa.Table) -> pa.Table:
            nodes = unpack(subtrees["nodes"][0].as_py(), trees.FINISHED)
            values = []
            for record in pieces.select(["bins", "roots"]).to_pylist():
                roots = unpack(record["roots"], np.int32)
                bins = unpack(record["bins"], binning.dtype).reshape(-1, len(roots))
                leaf_ids = trees.route_to_leaves(
                    nodes, bins, np.arange(len(roots)), roots
                )
                values.append(pack(nodes["value"][leaf_ids]))
            scores = pieces.select(["block", "tree", "steps"])
            return scores.append_column("values", pa.array(values, pa.binary()))

        def average_scores(block: pa.Table, scores: pa.Table) -> pa.Table:
            bins = _stack_bins(block, binning)
            all_rows = np.arange(bins.shape[1])
            total = np.zeros(bins.shape[1])
            for top_tree in top_trees_bc.value.values():
                leaf_values = np.where(
                    top_tree["spare"] > 0, 0, top_tree["total"] / top_tree["rows"]
                )
                total += leaf_values[
                    trees.route_to_leaves(top_tree, bins, all_rows, _ROOT)
                ]
            for record in scores.sort_by("tree").to_pylist():
                rows = unpack(record["steps"], np.int32).cumsum()
                total[rows] += unpack(record["values"], float)
            join_keys = [row.tobytes() for row in bins.T]
            return pa.table(
                {"_bins": join_keys, "prediction": total / len(top_trees_bc.value)}
            )

        packed_df = distinct_df.sortWithinPartitions("_bins").mapInArrow(
            pack_blocks, "bins binary"
        )
        blocks_df = materialize(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        routed_schema = (
            "tree long, part long, bins binary, roots binary, block long, steps binary"
        )
        scores_df = (
            blocks_df.mapInArrow(route_rows, routed_schema)
            .groupBy("tree", "part")
            .cogroup(
                self.branches.select("tree", "part", "nodes").groupBy("tree", "part")
            )
            .applyInArrow(
                score_subtrees, "block long, tree long, steps binary, values binary"
            )
        )
        by_block = blocks_df.groupBy("block").cogroup(scores_df.groupBy("block"))
        return by_block.applyInArrow(average_scores, "_bins binary, prediction double")


def fit_forest(
    rows: DataFrame, row_count: int, settings: RandomForestRegressor
) -> LargeForest:
    """Fit a forest with `settings` on the `features`, `label` and `draw` (row hash) columns.

    `rows` is scanned once. The result does not depend on row order or partitioning.
    """
    with binned_blocks(rows, row_count, settings.getMaxBins()) as (
        binning,
        blocks_df,
    ), cached(blocks_df):
        top_trees = _grow_top_trees(blocks_df, binning, settings)
        subtrees_df = materialize(
            _grow_subtrees(blocks_df, binning, settings, top_trees)
        )
    num_features = len(binning.thresholds)
    agg_exprs = [F.sum("size"), *[F.sum(col("gains")[i]) for i in range(num_features)]]
    size, *gains = (total or 0 for total in subtrees_df.agg(*agg_exprs).first())
    nodes = np.concatenate(list(top_trees.values()))
    gains = np.bincount(nodes["feature"], nodes["gain"], num_features) + gains
    return LargeForest(
        binning, top_trees, subtrees_df, len(nodes) + size, gains.tolist()
    )


@contextmanager
def binned_blocks(
    rows: DataFrame, row_count: int, max_bins: int
) -> Iterator[tuple[Binning, DataFrame]]:
    """Scan `rows` once and yield the fitted binning and binned blocks in bounded-size partitions.

    Each block packs the `bins`, `label` and `draw` of about `BLOCK_ROWS` rows, so that training
    passes avoid row-by-row conversion.
    """

    def pack_block(*arrays: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [[pack(array)] for array in arrays], ["bins", "label", "draw"]
        )

    def bin_features(batches: Batches) -> Batches:
        for record in (record for batch in batches for record in batch.to_pylist()):
            bins = pack(binning.bins_of_lines(unpack_feature_matrix(record)))
            yield from _to_record_batches(
                [{"bins": bins, "label": record["label"], "draw": record["draw"]}]
            )

    def merge_blocks(batches: Batches) -> Batches:
        buffer = []
        for block in labelled_blocks(batches, binning):
            buffer.append(block)
            if sum(len(label) for _, label, _ in buffer) >= BLOCK_ROWS:
                yield pack_block(*map(np.hstack, zip(*buffer)))
                buffer = []
        if buffer:
            yield pack_block(*map(np.hstack, zip(*buffer)))

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(row_count / (num_cores * TASK_ROWS))
    schema = "bins binary, label binary, draw binary"
    typed_df = rows.select("features", col("label").cast("double"), "draw")
    with cached(pack_row_batches(typed_df)) as packed_df:
        binning = Binning.fit_packed(packed_df, max_bins)
        yield binning, packed_df.mapInArrow(bin_features, schema).repartition(
            num_partitions
        ).mapInArrow(merge_blocks, schema)


def labelled_blocks(
    batches: Batches, binning: Binning
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bin indices, labels and row hashes of each block from `binned_blocks`."""
    for batch in batches:
        for block in batch.to_pylist():
            yield unpack_block(block, binning)


def unpack_block(block: dict | Row, binning: Binning) -> tuple[np.ndarray, ...]:
    """Unpack a block from `binned_blocks` into bin indices, labels and row hashes."""
    bins = unpack(block["bins"], binning.dtype).reshape(len(binning.thresholds), -1)
    return bins, unpack(block["label"], float), unpack(block["draw"], np.int64)


def bootstrap_counts(row_hashes: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return how many times each row occurs in a tree's bootstrap sample, given its 64-bit hash."""
    multiplier = np.random.SeedSequence([seed % 2**64, tree]).generate_state(
        1, np.uint64
    )
    mixed_hashes = row_hashes.view(np.uint64) * (multiplier | np.uint64(1))
    return _TIMES_DRAWN.take((mixed_hashes >> np.uint64(48)).view(np.int64))


def _grow_top_trees(
    blocks_df: DataFrame, binning: Binning, settings: RandomForestRegressor
) -> TopTrees:
    frontier = dict.fromkeys(range(settings.getNumTrees()), (None, _ROOT))
    level_df = None
    top_trees = {}
    while frontier:
        level_df = materialize(
            _grow_level(blocks_df, binning, settings, frontier, level_df)
        )
        frontier = {}
        for tree_id, packed_tree, next_nodes in level_df.select(
            "tree", "crown", "counted"
        ).collect():
            top_trees[tree_id] = unpack(packed_tree, trees.GROWING)
            if next_nodes:
                frontier[tree_id] = top_trees[tree_id], np.array(next_nodes)
    return dict(sorted(top_trees.items()))


def _grow_level(
    blocks_df: DataFrame,
    binning: Binning,
    settings: RandomForestRegressor,
    frontier: dict[int, tuple[np.ndarray | None, np.ndarray]],
    above: DataFrame | None,
) -> DataFrame:
    """Grow each top tree in `frontier` by one level.

    `frontier` maps a tree ID to its top tree and the nodes to build histograms for. Only the
    smaller sibling's histogram is built. The other is derived by subtraction from the parent's,
    which is stored in `above`, the previous level's output.
    """
    frontier_bc = blocks_df.sparkSession.sparkContext.broadcast(frontier)
    seed = settings.getSeed()
    max_depth = settings.getMaxDepth()
    min_rows = settings.getMinInstancesPerNode()
    num_features = len(binning.thresholds)
    num_bins = binning.width

    def build_partial_histograms(batches: Batches) -> Batches:
        blocks = list(labelled_blocks(batches, binning))
        for tree_id, (top_tree, nodes) in frontier_bc.value.items():
            hists = np.zeros((num_features, 2, len(nodes), num_bins))
            for bins, label, row_hashes in blocks:
                weight = bootstrap_counts(row_hashes, seed, tree_id)
                rows = np.flatnonzero(weight > 0)
                if top_tree is None:
                    slots = np.zeros_like(rows)
                else:
                    slots = trees.map_nodes_to_slots(top_tree, nodes).take(
                        trees.route_to_leaves(top_tree, bins, rows, _ROOT)
                    )
                    active_indices = np.flatnonzero(slots >= 0)
                    rows = rows.take(active_indices)
                    slots = slots.take(active_indices)
                block_hists = trees.build_histograms(
                    bins, rows, slots, weight, label, hists.shape[2:]
                )
                for acc, (weight_sums, label_sums) in zip(
                    hists, block_hists, strict=True
                ):
                    acc[0] += weight_sums
                    acc[1] += label_sums
            if top_tree is not None or hists.any():
                yield pa.record_batch(
                    {"tree": [tree_id], "sums": [pack(hists)], "parent": [False]}
                )

    def split_nodes(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        top_tree, nodes = frontier_bc.value[tree_id]
        hists, parent_hists = np.zeros((2, num_features, 2, len(nodes), num_bins))
        for packed, is_parent in zip(
            group["sums"], group["parent"].to_pylist(), strict=True
        ):
            acc = parent_hists if is_parent else hists
            acc += unpack(packed.as_py(), float).reshape(hists.shape)
        if top_tree is None:
            top_tree = trees.create_leaves(0, *hists[0].sum(axis=2), max_depth)
        else:
            nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
            hists = np.concatenate([hists, parent_hists - hists], axis=2)
        top_tree = trees.split(top_tree, nodes, hists, min_rows)
        expand_indices, next_nodes = _select_nodes_to_expand(top_tree, nodes)
        result = {
            "tree": [tree_id],
            "crown": [pack(top_tree)],
            "sums": [pack(hists[:, :, expand_indices])],
        }
        return pa.table(
            result | {"counted": pa.array([next_nodes], pa.list_(pa.int64()))}
        )

    hists_df = blocks_df.mapInArrow(
        build_partial_histograms, "tree long, sums binary, parent boolean"
    )
    if above is not None:
        hists_df = hists_df.union(
            above.filter("size(counted) > 0").select("tree", "sums", lit(True))
        )
    level_schema = "tree long, crown binary, sums binary, counted array<long>"
    return hists_df.groupBy("tree").applyInArrow(split_nodes, level_schema)


def _select_nodes_to_expand(
    crown: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the nodes whose children continue to be split in the top tree.

    Returns their indices in `nodes` and the node ID of each one's smaller child.
    """
    split_indices = np.flatnonzero(crown["cut"][nodes] < trees.LEAF)
    left_ids = crown["left"][nodes[split_indices]].astype(np.int64)
    left, right = crown[left_ids], crown[left_ids + 1]
    row_threshold = np.maximum(
        ROWS_PER_HISTOGRAM * 2.0 ** left["spare"], crown["rows"][0] / CROWN_WIDTH
    )
    max_child_rows = np.maximum(left["rows"], right["rows"])
    should_expand = (left["spare"] > 0) & (
        max_child_rows > np.minimum(row_threshold, PART_ROWS)
    )
    return (
        split_indices[should_expand],
        (left_ids + (right["rows"] < left["rows"]))[should_expand],
    )


def _grow_subtrees(
    blocks_df: DataFrame,
    binning: Binning,
    settings: RandomForestRegressor,
    top_trees: TopTrees,
) -> DataFrame:
    top_trees_bc = blocks_df.sparkSession.sparkContext.broadcast(top_trees)
    seed = settings.getSeed()
    min_rows = settings.getMinInstancesPerNode()

    def route_rows(batches: Batches) -> Batches:
        for bins, label, row_hashes in labelled_blocks(batches, binning):
            for tree_id, top_tree in top_trees_bc.value.items():
                weight = bootstrap_counts(row_hashes, seed, tree_id)
                yield from _to_record_batches(
                    dict(
                        tree=tree_id,
                        **record,
                        weight=pack(weight[rows]),
                        label=pack(label[rows]),
                    )
                    for rows, record in _partition_rows(
                        top_tree, bins, np.flatnonzero(weight > 0)
                    )
                )

    def fit_subtrees(pieces: pa.Table) -> pa.Table:
        tree_id = pieces["tree"][0].as_py()
        part_id = pieces["part"][0].as_py()
        top_tree = top_trees_bc.value[tree_id]
        bins = _stack_bins(pieces, binning)
        roots, weight, label = (
            np.concatenate(
                [unpack(packed, dtype) for packed in pieces[name].to_pylist()]
            )
            for name, dtype in (
                ("roots", np.int32),
                ("weight", np.uint8),
                ("label", float),
            )
        )
        nodes = trees.grow_subtrees(
            top_tree[_parts(top_tree)[part_id]], bins, roots, weight, label, min_rows
        )
        result = {
            "tree": [tree_id],
            "part": [part_id],
            "nodes": [pack(trees.finish(nodes))],
        }
        gains = np.bincount(nodes["feature"], nodes["gain"], len(bins))
        return pa.table(result | {"size": [len(nodes)], "gains": [gains]})

    routed_schema = (
        "tree long, part long, bins binary, roots binary, weight binary, label binary"
    )
    return (
        blocks_df.mapInArrow(route_rows, routed_schema)
        .groupBy("tree", "part")
        .applyInArrow(fit_subtrees, _BRANCHES)
    )


def _parts(crown: np.ndarray) -> list[np.ndarray]:
    """Group a top tree's splittable leaves into partitions of about `PART_ROWS` rows."""
    roots = np.flatnonzero((crown["cut"] == trees.LEAF) & (crown["spare"] > 0))
    row_counts = crown["rows"][roots]
    boundaries = (
        np.flatnonzero(np.diff((row_counts.cumsum() - row_counts) // PART_ROWS)) + 1
    )
    return np.split(roots, boundaries) if len(roots) else []


def _partition_rows(
    crown: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, dict]]:
    """Group `rows` by the leaf partition they are routed to.

    For each non-empty partition, yields its row indices and a record with its ID (`part`), the
    rows' packed `bins` and their subtree `roots` within the partition.
    """
    partitions = _parts(crown)
    node_to_part = np.full(
        len(crown), len(partitions), np.min_scalar_type(len(partitions))
    )
    node_to_root = np.zeros(len(crown), np.int32)
    for part_id, roots in enumerate(partitions):
        node_to_part[roots], node_to_root[roots] = part_id, np.arange(len(roots))
    leaf_ids = trees.route_to_leaves(crown, bins, rows, _ROOT)
    part_ids = node_to_part.take(leaf_ids)
    offsets = np.bincount(part_ids, minlength=len(partitions)).cumsum()
    for part_id, indices in enumerate(
        np.split(part_ids.argsort(kind="stable"), offsets)[: len(partitions)]
    ):
        if len(indices):
            part_bins = bins.take(rows[indices], axis=1)
            roots = node_to_root[leaf_ids[indices]]
            yield rows[indices], {
                "part": part_id,
                "bins": pack(part_bins),
                "roots": pack(roots),
            }


def _coalesce_into_blocks(batches: Batches) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _stack_bins(pieces: pa.Table | pa.RecordBatch, binning: Binning) -> np.ndarray:
    arrays = [unpack(packed, binning.dtype) for packed in pieces["bins"].to_pylist()]
    return np.hstack(
        [flat_bins.reshape(len(binning.thresholds), -1) for flat_bins in arrays]
    )


def _collect_top_trees(df: DataFrame) -> TopTrees:
    return {
        tree_id: unpack(packed, trees.GROWING)
        for tree_id, packed in sorted(df.collect())
    }


def _to_record_batches(records: Iterator[dict]) -> Batches:
    if record_list := list(records):
        yield pa.RecordBatch.from_pylist(record_list)


def _delta_encode(rows: np.ndarray) -> np.ndarray:
    """Delta-encode ascending row indices, since the differences compress much better."""
    return np.diff(rows, prepend=0).astype(np.int32)
