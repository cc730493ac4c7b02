"""Gradient-boosted trees for datasets too large for the hundreds of passes MLlib would need.

Rows are cached in blocks, using one byte per feature. Each pass grows a tree by one level: tasks
build histograms over their own blocks, and only the aggregated histograms reach the driver. As in
MLlib, the first tree is fitted to the labels at full weight, and each later tree to the gradient,
which is twice the residual.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, try_divide

from flowcast.functions.packing import pack, unpack
from flowcast.ml import trees
from flowcast.ml.binning import Binning
from flowcast.ml.forest import Batches, binned_blocks, unpack_block
from flowcast.sources import files

# Up to this row count MLlib is just as fast, because it has less startup overhead per pass.
MLLIB_ROWS = 500_000
# Maximum leaves * bins per tree, which bounds the size of the histograms each task sends.
MAX_CELLS = 2**13
# Rounds between residual cache refreshes. In between, each pass applies the newer trees on the fly.
ROUNDS_PER_CACHE = 10
# Above this task count, histograms are partially aggregated before they reach the driver.
DIRECT_TASKS = 64
# Leaf values are quantized to multiples of this, which keeps residual sums exact in any order.
VALUE_STEP = 2.0**-20

# The bin indices and residuals of a block of rows.
Block = tuple[np.ndarray, np.ndarray]


def exceeds_mllib_limits(candidate: Estimator, row_count: int) -> bool:
    """Return whether `candidate` is a GBT with too many rows for MLlib and supported settings."""
    return (
        type(candidate) is GBTRegressor
        and row_count > MLLIB_ROWS
        and 2 ** candidate.getMaxDepth() * candidate.getMaxBins() <= MAX_CELLS
        and candidate.getLossType() == "squared"
        and candidate.getFeatureSubsetStrategy() == "all"
        and candidate.getSubsamplingRate() == 1
        and candidate.getMinInfoGain() == candidate.getMinWeightFractionPerNode() == 0
        and not candidate.isSet("weightCol")
        and not candidate.isSet("validationIndicatorCol")
    )


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A fitted model with one tree per round. Leaf values already include the learning rate.

    `gains` holds the total reduction in squared error from the splits on each feature.
    """

    binning: Binning
    rounds: list[np.ndarray]
    gains: list[float]

    def __str__(self) -> str:
        return (
            f"BoostedTrees: numTrees={len(self.rounds)}, numFeatures={len(self.gains)}"
        )

    def transform(self, df: DataFrame, features: Column) -> DataFrame:
        """Add `prediction`, the sum over all trees. `features` must have no missing values."""

        @arrow_udf("double")
        def predict(values: pa.Array) -> pa.Array:
            return pa.array(
                trees.sum_leaf_values(self.rounds, self.binning.bins(values))
            )

        return df.withColumn("prediction", predict(features))

    def errors_by_round(self, rows: DataFrame, power: int) -> list[float]:
        """Return the mean of `abs(error) ** power` after each round, for `features` and `label`."""

        def sum_errors(batches: Batches) -> Batches:
            totals, count = np.zeros(len(self.rounds)), 0
            for batch in filter(len, batches):
                bins = self.binning.bins(batch["features"])
                residual = batch["label"].to_numpy()
                count += len(batch)
                for round_id, tree in enumerate(self.rounds):
                    residual = residual - trees.sum_leaf_values([tree], bins)
                    totals[round_id] += (np.abs(residual) ** power).sum()
            round_ids = np.arange(len(totals))
            counts = np.full(len(totals), count)
            yield pa.record_batch(
                {"round": round_ids, "total": totals, "count": counts}
            )

        sums_df = rows.mapInArrow(sum_errors, "round long, total double, count long")
        means_df = sums_df.groupBy("round").agg(
            try_divide(F.sum("total"), F.sum("count"))
        )
        return [mean for _, mean in sorted(means_df.collect())]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        rounds = [tree.tolist() for tree in self.rounds]
        payload = {
            "thresholds": self.binning.thresholds,
            "rounds": rounds,
            "gains": self.gains,
        }
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by `save`."""
        payload = files.read_json(spark, path)
        rounds = [
            np.array(list(map(tuple, nodes)), trees.FINISHED)
            for nodes in payload["rounds"]
        ]
        return cls(Binning(payload["thresholds"]), rounds, payload["gains"])


def fit_boosting(
    rows: DataFrame, row_count: int, settings: GBTRegressor
) -> BoostedTrees:
    """Fit boosted trees with `settings` on the `features`, `label` and `draw` (row hash) columns.

    `rows` is scanned once. Every tree is trained on all rows, regardless of order or partitioning.
    """
    with binned_blocks(rows, row_count, settings.getMaxBins()) as (binning, packed_df):
        # Use an RDD to avoid a DataFrame's query planning and data conversion on every pass.
        blocks = packed_df.rdd.map(lambda block: unpack_block(block, binning)[:2])
        return _boost(blocks, binning, settings)


def _boost(blocks: RDD, binning: Binning, settings: GBTRegressor) -> BoostedTrees:
    label_rdd = residual_rdd = _persist_blocks(blocks)
    rounds = []
    num_applied = 0
    gains = np.zeros(len(binning.thresholds))
    try:
        for round_id in range(settings.getMaxIter()):
            if round_id - num_applied == ROUNDS_PER_CACHE:
                if residual_rdd is not label_rdd:
                    residual_rdd.unpersist()
                residual_rdd, num_applied = (
                    _persist_blocks(
                        label_rdd.map(partial(_update_residuals, tuple(rounds)))
                    ),
                    round_id,
                )
            raw_tree = _grow_tree(residual_rdd, rounds[num_applied:], binning, settings)
            gains += np.bincount(raw_tree["feature"], raw_tree["gain"], len(gains))
            tree, rate = trees.finish(raw_tree), (
                2 * settings.getStepSize() if round_id else 1
            )
            tree["value"] = np.rint(tree["value"] * rate / VALUE_STEP) * VALUE_STEP
            rounds.append(tree)
    finally:
        residual_rdd.unpersist()
        label_rdd.unpersist()
    return BoostedTrees(binning, rounds, gains.tolist())


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _update_residuals(rounds: Sequence[np.ndarray], block: Block) -> Block:
    bins, residual = block
    return bins, residual - trees.sum_leaf_values(rounds, bins)


def _grow_tree(
    blocks: RDD, pending: Sequence[np.ndarray], binning: Binning, settings: GBTRegressor
) -> np.ndarray:
    """Fit a tree to the residuals in `blocks` minus the predictions of the `pending` trees.

    Uses histogram subtraction: only the smaller sibling's histogram is built, and the other is
    derived from the parent's.
    """
    reduce_depth = 1 if blocks.getNumPartitions() <= DIRECT_TASKS else 2

    def aggregate_histograms(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        shape = len(binning.thresholds), 2, len(nodes), binning.width
        partial_hists = blocks.mapPartitions(
            partial(_build_histograms, pending, tree, nodes, shape)
        )
        return partial_hists.treeReduce(np.add, reduce_depth)

    nodes = np.zeros(1, np.intp)
    hists = aggregate_histograms(trees.create_leaves(0, [0], [0], 0), nodes)
    tree = trees.create_leaves(0, *hists[0].sum(axis=2), settings.getMaxDepth())
    while True:
        tree = trees.split(tree, nodes, hists, settings.getMinInstancesPerNode())
        parents = np.flatnonzero(tree["spare"][nodes] > 1)
        if not len(parents):
            return tree
        left_ids = tree["left"][nodes[parents]]
        right_is_smaller = tree["rows"][left_ids + 1] < tree["rows"][left_ids]
        smaller_hists = aggregate_histograms(tree, left_ids + right_is_smaller)
        nodes = np.concatenate(
            [left_ids + right_is_smaller, left_ids + ~right_is_smaller]
        )
        hists = np.concatenate(
            [smaller_hists, hists[:, :, parents] - smaller_hists], axis=2
        )


def _build_histograms(
    pending: Sequence[np.ndarray],
    tree: np.ndarray,
    nodes: np.ndarray,
    shape: tuple[int, ...],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    """Yield one partition's row counts and residual sums by feature and bin for each of `nodes`."""
    hists = np.zeros(shape)
    node_to_slot = trees.map_nodes_to_slots(tree, nodes)
    for bins, residual in blocks:
        slots = node_to_slot.take(trees.reached(tree, bins))
        if len(tree) > 1:
            rows = np.flatnonzero(slots >= 0)
            bins = bins.take(rows, axis=1)
            residual = residual.take(rows)
            slots = slots.take(rows)
        hists += trees.build_unweighted_histograms(
            *_update_residuals(pending, (bins, residual)), slots, shape[2:]
        )
    yield hists
