"""Task-local regression tree operations: row routing, histogram building and leaf splitting.

A tree is an array of nodes. Binned features are passed as `bins`, with shape (features, rows).
A row goes to node `left` if its bin is at most the threshold `cut`, and otherwise to `left + 1`.
Sums of integer labels are exact, so trees do not depend on how the rows are partitioned.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Sentinel `cut` for leaves. No bin exceeds it and `left` points to the leaf, so rows stay there.
LEAF = 2**16 - 1
# Maximum number of cells for which two features are counted in one joint histogram.
PAIRED_CELLS = 2**14
# Up to this many rows per bin, a node's histograms would be sparse, so it is split by sorting.
SORTED_ROWS_PER_BIN = 2
# Small nodes are sorted in batches of about this many rows, to fit in the CPU cache.
ROWS_PER_SORT = 1_024

_LINKS = [("feature", "<u2"), ("cut", "<u2"), ("left", "<i4")]
# `total` is the node's label sum, and `spare` is the remaining depth allowed below it.
GROWING = np.dtype(
    [*_LINKS, ("rows", "<f8"), ("total", "<f8"), ("gain", "<f8"), ("spare", "<i8")]
)
FINISHED = np.dtype([*_LINKS, ("value", "<f8")])


def create_leaves(
    first: int, rows: np.ndarray, total: np.ndarray, remaining_depth: np.ndarray | int
) -> np.ndarray:
    """Create leaf nodes with consecutive indices starting at `first`."""
    nodes = np.zeros(len(rows), GROWING)
    nodes["cut"], nodes["left"] = LEAF, first + np.arange(len(rows))
    nodes["rows"], nodes["total"], nodes["spare"] = rows, total, remaining_depth
    return nodes


def route_to_leaves(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each of `rows`, starting from a per-row or shared `node`."""
    thresholds = tree["cut"].copy()
    left = tree["left"].astype(np.intp)
    feature_offsets = tree["feature"].astype(np.intp) * bins.shape[1]
    flat_bins = bins.ravel()
    while (row_thresholds := thresholds.take(node)).min(initial=LEAF) < LEAF:
        node = left.take(node) + (
            flat_bins.take(feature_offsets.take(node) + rows) > row_thresholds
        )
    return np.broadcast_to(node, rows.shape)


def reached(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for every row.

    When node indices fit in a byte, evaluating each split on all rows is faster than traversal.
    """
    if len(tree) > 256:
        return route_to_leaves(
            tree, bins, np.arange(bins.shape[1]), np.zeros(1, np.intp)
        )
    leaf_ids = {}
    for node, (feature, threshold, left, *_) in reversed(
        list(enumerate(tree.tolist()))
    ):
        if threshold == LEAF:
            leaf_ids[node] = np.uint8(node)
        else:
            goes_right = (bins[feature] > threshold).view(np.uint8)
            leaf_ids[node] = leaf_ids[left] ^ goes_right * (
                leaf_ids[left] ^ leaf_ids[left + 1]
            )
    return np.broadcast_to(leaf_ids[0], bins.shape[1])


def sum_leaf_values(
    finished_trees: Iterable[np.ndarray], bins: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across `finished_trees`."""
    total = np.zeros(bins.shape[1])
    for tree in finished_trees:
        total += tree["value"].take(reached(tree, bins))
    return total


def map_nodes_to_slots(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Map each node of `tree` to its index in `nodes`, or -1 if absent."""
    slots = np.full(len(tree), -1)
    slots[nodes] = np.arange(len(nodes))
    return slots


def build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    weight: np.ndarray,
    label: np.ndarray,
    shape: tuple[int, int],
) -> Iterator[list[np.ndarray]]:
    """For each feature, yield the weight and weighted label sums of `rows` by slot and bin."""
    slot_offsets = slot * shape[1]
    weight = weight.take(rows).astype(float)
    stats = weight, weight * label.take(rows)
    for feature_bins in bins:
        cell = slot_offsets + feature_bins.take(rows)
        yield [
            np.bincount(cell, stat, shape[0] * shape[1]).reshape(shape)
            for stat in stats
        ]


def build_unweighted_histograms(
    bins: np.ndarray, label: np.ndarray, slot: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build unit-weight histograms of all rows, two features per pass if there are few nodes."""
    num_nodes, num_bins = shape
    num_cells = num_nodes * num_bins * num_bins
    if num_cells > PAIRED_CELLS:
        all_rows = np.arange(len(slot))
        return np.array(
            list(
                build_histograms(bins, all_rows, slot, np.ones(len(slot)), label, shape)
            )
        )
    histograms = np.empty((len(bins), 2, *shape))
    slot_offsets = (slot * num_bins).astype(np.uint16)
    for i in range(0, len(bins), 2):
        j = min(i + 1, len(bins) - 1)
        cell = ((slot_offsets + bins[i]) * num_bins + bins[j]).astype(np.intp)
        for stat_idx, stat in enumerate((None, label)):
            joint = np.bincount(cell, stat, num_cells).reshape(
                num_nodes, num_bins, num_bins
            )
            histograms[i, stat_idx], histograms[j, stat_idx] = joint.sum(
                axis=2
            ), joint.sum(axis=1)
    return histograms


def split(
    tree: np.ndarray, nodes: np.ndarray, counted: Iterable, min_rows: int
) -> np.ndarray:
    """Return `tree` with each leaf in `nodes` split to minimize the squared error.

    `counted` holds their histograms from `build_histograms`. Ties go to the first feature. A leaf
    that no split improves has its remaining depth set to 0.
    """
    return _add_child_nodes(
        tree, nodes, _find_splits_by_histogram(tree[nodes], counted, min_rows)
    )


def _find_splits_by_histogram(
    nodes: np.ndarray, counted: Iterable, min_rows: int
) -> np.ndarray:
    """Find each node's best split from the histograms in `counted`.

    Returns one column per node: gain times row count, feature, threshold, left row count and left
    label sum.
    """
    rows = nodes["rows"].copy()
    total = nodes["total"].copy()
    rows_before = rows.cumsum() - rows
    total_before = total.cumsum() - total
    best_gain = np.zeros(len(nodes))
    best_split = np.zeros((4, len(nodes)))
    for feature, (weights, label_sums) in enumerate(counted):
        cells = np.flatnonzero(weights > 0)
        num_bins = weights.shape[1]
        slot = cells // num_bins
        left_rows = weights.take(cells).cumsum() - rows_before.take(slot)
        left_total = label_sums.take(cells).cumsum() - total_before.take(slot)
        node_rows = rows.take(slot)
        right_rows = node_rows - left_rows
        gain = (left_total * node_rows - total.take(slot) * left_rows) ** 2
        gain /= np.maximum(left_rows * right_rows, 1)
        best_idx = np.flatnonzero(gain > best_gain.take(slot))
        best_idx = best_idx[
            np.minimum(left_rows[best_idx], right_rows[best_idx]) >= min_rows
        ]
        np.maximum.at(best_gain, slot[best_idx], gain[best_idx])
        best_idx = best_idx[gain[best_idx] == best_gain[slot[best_idx]]]
        best_idx = best_idx[np.diff(slot[best_idx], prepend=-1) > 0]
        midpoint = (cells[best_idx] + cells[best_idx + 1] - 1) // 2 % num_bins
        best_split[:, slot[best_idx]] = (
            np.full(len(best_idx), feature),
            midpoint,
            left_rows[best_idx],
            left_total[best_idx],
        )
    return np.vstack([best_gain, best_split])


def _find_splits_by_sorting(
    nodes: np.ndarray,
    bins: np.ndarray,
    slot: np.ndarray,
    weight: np.ndarray,
    label: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Find the same splits as `_find_splits_by_histogram` by sorting the rows.

    Requires all rows of `nodes`, ordered by `slot`.
    """
    num_rows = len(slot)
    num_bins = int(bins.max()) + 1
    shift = num_rows.bit_length()
    dtype = np.uint32 if len(nodes) * num_bins << shift <= 2**32 else np.int64
    keys = (bins.astype(dtype) << shift) + (
        (slot * num_bins << shift) + np.arange(num_rows)
    ).astype(dtype)
    keys.sort()
    order = (keys & (1 << shift) - 1).astype(np.intp)
    cells = keys >> shift

    rows = nodes["rows"].take(slot)
    total = nodes["total"].take(slot)
    # Complex numbers give two prefix sums in one pass. The real part is 0 after each node.
    prefix_sums = (weight * (label * rows - total + 1j)).take(order).cumsum(axis=1)
    left_rows = prefix_sums.imag - (nodes["rows"].cumsum() - nodes["rows"]).take(slot)
    size_product = left_rows * (rows - left_rows)
    is_valid = size_product >= min_rows * np.maximum(rows - min_rows, min_rows)
    is_valid[:, :-1] &= cells[:, :-1] != cells[:, 1:]
    gain = prefix_sums.real**2 / np.maximum(size_product, 1) * is_valid

    best_gain = np.maximum.reduceat(
        gain.max(axis=0), slot.searchsorted(np.arange(len(nodes)))
    )
    tied_idx = np.flatnonzero(gain == best_gain.take(slot))
    best_idx = tied_idx[np.unique(slot.take(tied_idx % num_rows), return_index=True)[1]]
    midpoint = (
        (cells.take(best_idx).astype(np.intp) + cells.take(best_idx + 1) - 1)
        // 2
        % num_bins
    )
    best_left_rows = left_rows.take(best_idx)
    left_total = (
        prefix_sums.take(best_idx).real + nodes["total"] * best_left_rows
    ) / nodes["rows"]
    return np.array(
        [best_gain, best_idx // num_rows, midpoint, best_left_rows, left_total]
    )


def _add_child_nodes(
    tree: np.ndarray, nodes: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    rows = tree["rows"][nodes]
    total = tree["total"][nodes]
    best_gain = splits[0]
    can_split = (best_gain > 0) & (tree["spare"][nodes] > 0)
    parents, (feature, threshold, left_rows, left_total) = (
        nodes[can_split],
        splits[1:, can_split],
    )
    children = create_leaves(
        len(tree),
        np.column_stack([left_rows, rows[can_split] - left_rows]).ravel(),
        np.column_stack([left_total, total[can_split] - left_total]).ravel(),
        np.repeat(tree["spare"][parents] - 1, 2),
    )
    tree = np.concatenate([tree, children])
    tree["feature"][parents], tree["cut"][parents] = feature, threshold
    tree["left"][parents], tree["gain"][parents] = (
        children["left"][::2],
        best_gain[can_split] / rows[can_split],
    )
    tree["spare"][nodes[~can_split]] = 0
    return tree


def grow_subtrees(
    roots: np.ndarray,
    bins: np.ndarray,
    node: np.ndarray,
    weight: np.ndarray,
    label: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Grow full subtrees from `roots`, given all their rows and each row's root index in `node`."""
    tree = create_leaves(0, roots["rows"], roots["total"], roots["spare"])
    rows = np.arange(len(node))
    num_bins = int(bins.max()) + 1
    bins_by_row = bins.T.copy()
    while True:
        has_residual = label.take(rows) != (tree["total"] / tree["rows"]).take(node)
        nodes = np.flatnonzero(
            (np.bincount(node, has_residual, len(tree)) > 0) & (tree["spare"] > 0)
        )
        if not len(nodes):
            return tree
        slot = map_nodes_to_slots(tree, nodes).take(node)
        rows, slot = rows[slot >= 0], slot[slot >= 0]
        sizes = np.bincount(slot)
        splits = np.zeros((5, len(nodes)))
        is_large = sizes > SORTED_ROWS_PER_BIN * num_bins
        in_large_node = is_large.take(slot)
        if is_large.any():
            local_slot = (is_large.cumsum() - 1).take(slot[in_large_node])
            shape = (is_large.sum(), num_bins)
            histograms = build_histograms(
                bins, rows[in_large_node], local_slot, weight, label, shape
            )
            splits[:, is_large] = _find_splits_by_histogram(
                tree[nodes[is_large]], histograms, min_rows
            )
        sorted_rows = rows[~in_large_node].take(slot[~in_large_node].argsort())
        for batch, batch_rows in _iter_node_batches(
            np.flatnonzero(~is_large), sizes[~is_large], sorted_rows
        ):
            local_slot = np.repeat(np.arange(len(batch)), sizes[batch])
            batch_args = (
                bins_by_row.take(batch_rows, axis=0).T.copy(),
                local_slot,
                weight.take(batch_rows),
                label.take(batch_rows),
            )
            splits[:, batch] = _find_splits_by_sorting(
                tree.take(nodes[batch]), *batch_args, min_rows
            )
        tree = _add_child_nodes(tree, nodes, splits)
        node = route_to_leaves(tree, bins, rows, nodes.take(slot))


def _iter_node_batches(
    nodes: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return (nodes, rows) batches of about `ROWS_PER_SORT` rows. `rows` must be sorted by node."""
    row_offsets = sizes.cumsum() - sizes
    starts = np.flatnonzero(np.diff(row_offsets // ROWS_PER_SORT, prepend=-1))
    return zip(
        np.split(nodes, starts)[1:],
        np.split(rows, row_offsets[starts])[1:],
        strict=True,
    )


def finish(tree: np.ndarray) -> np.ndarray:
    """Reduce a tree to the fields needed for scoring: splits, child indices and mean labels."""
    nodes = np.empty(len(tree), FINISHED)
    for name, _ in _LINKS:
        nodes[name] = tree[name]
    nodes["value"] = tree["total"] / tree["rows"]
    return nodes


def attach_subtrees(
    tree: np.ndarray, roots: np.ndarray, subtrees: np.ndarray
) -> np.ndarray:
    """Return a finished `tree` with the leaves at `roots` replaced by their `subtrees`."""
    merged = np.concatenate([tree, subtrees])
    merged["left"][len(tree) :] += len(tree)
    merged[roots] = merged[len(tree) : len(tree) + len(roots)]
    return merged
