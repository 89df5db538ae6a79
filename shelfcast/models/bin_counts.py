"""Executor-side code for binned trees: bin rows and aggregate them into per-node histograms.

This module depends only on NumPy and Arrow and is pickled by value, so executors do not need this
package installed.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices are stored in one byte.
MAX_BINS = 256

# Minimum trees per split for batched aggregation to pay off, as it costs a call per split and bin.
_TREES_PER_SPLIT = 10

# Poisson(1) CDF, and a lookup table from 16 random bits to a row's bootstrap count.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(13)])
_DRAWS = np.searchsorted(_AT_MOST, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def bootstrap_counts(row_hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return each row's bootstrap count for the tree with the given random odd ``multiplier``."""
    bits = row_hashes.astype(np.int64, copy=False).view(np.uint64) * multiplier
    return _DRAWS.take((bits >> np.uint64(48)).view(np.int64))


def to_bins(
    batch: pa.Table | pa.RecordBatch, thresholds: Sequence, names: list[str]
) -> pa.RecordBatch:
    """Replace the leading columns with a struct of bin indices and losslessly downcast the rest."""
    columns = [column.to_numpy() for column in batch.columns]
    bins = list(map(_find_bin_indices, columns, thresholds))
    struct = pa.StructArray.from_arrays(
        bins, [str(feature) for feature in range(len(bins))]
    )
    return pa.record_batch([struct, *map(_downcast, columns[len(bins) :])], names)


def _find_bin_indices(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Count the ``thresholds`` below each value using a vectorized binary search."""
    padded = np.full(MAX_BINS, np.inf)
    padded[: len(thresholds)] = thresholds
    bins = np.zeros(len(values), dtype=np.uint8)
    for bit in reversed(range(len(thresholds).bit_length())):
        bins += ~(values <= padded[2**bit - 1 :].take(bins)) * np.uint8(2**bit)
    return bins.clip(max=len(thresholds))


def _downcast(values: np.ndarray) -> np.ndarray:
    for dtype in (np.int8, np.int16, np.int32):
        with np.errstate(invalid="ignore"):
            converted = values.astype(dtype)
        if np.array_equal(converted, values):
            return converted
    return values


def summarize_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the min, max, sum and count of the labels in each batch of binned rows."""
    for batch in batches:
        labels = batch.columns[-2].to_numpy().astype(float)
        summary = [labels.min()], [labels.max()], [labels.sum()], [len(labels)]
        yield pa.record_batch(list(summary), names=["low", "high", "total", "n"])


def count_bins(
    batches: Iterator[pa.RecordBatch],
    trees: Sequence[tuple],
    shape: tuple[int, int, int, int],
    earlier: Sequence[tuple] = (),
) -> Iterator[pa.RecordBatch]:
    """Sum the weights (``n``) and weighted ``labels`` per (tree, feature, split, bin) ``cell``.

    Only the smaller child of each split in a tree's last level is aggregated, or the root if there
    are no levels yet. Each tree is a (multiplier, levels) pair. Each row holds its bin indices, its
    label and its hash, or its weight for trees without a multiplier.

    For boosting, ``earlier`` holds a (leaf contributions, levels) pair per previous tree. Labels
    are then replaced with the negative gradient of the squared error.
    """
    _, n_features, n_splits, n_bins = shape
    # Pack the weight and label sums into one complex number to accumulate both in one operation.
    histograms = np.zeros((len(trees), n_features, n_splits * n_bins), dtype=complex)
    all_levels = [level for _, levels in (*trees, *earlier) for level in levels]
    split_ids = {split_id for level in all_levels for split_id in level[0].tolist()}
    # Group trees with identical splits. With more rows, a forest's trees match to a greater depth.
    tree_groups = defaultdict(list)
    for tree_id, (multiplier, levels) in enumerate(trees):
        structure_key = b"".join(array.tobytes() for level in levels for array in level)
        tree_groups[multiplier is not None, structure_key].append(tree_id)
    for block in batches:
        bins = [column.to_numpy() for column in block.column(0).flatten()]
        labels, hash_or_weight = (column.to_numpy() for column in block.columns[1:])
        traversal = _TreeTraversal(bins, split_ids, n_bins)
        if earlier:
            predictions = np.zeros(len(labels))
            for leaf_values, levels in earlier:
                predictions += leaf_values.take(traversal.through(levels)[0])
            labels = 2 * (labels - predictions)
        unit_stats = 1 + 1j * labels.astype(float)
        for (is_bootstrapped, _), tree_ids in tree_groups.items():
            rows, node_indices = traversal.smaller_sides(trees[tree_ids[0]][1])
            row_hash_or_weight = hash_or_weight.take(rows)
            if is_bootstrapped and len(tree_ids) >= _TREES_PER_SPLIT * n_splits:
                weights = np.array(
                    [
                        bootstrap_counts(row_hash_or_weight, trees[tree_id][0])
                        for tree_id in tree_ids
                    ]
                ).T.copy()
                cell_offsets = node_indices.take(rows).astype(np.intp) * n_bins
                stats = unit_stats.take(rows)
                for feature, feature_bins in enumerate(bins):
                    cells = cell_offsets + feature_bins.take(rows)
                    histograms[tree_ids, feature] += _sum_together(
                        cells, weights, stats, histograms.shape[2]
                    )
                continue
            for tree_id in tree_ids:
                sampled_rows, weights = rows, row_hash_or_weight
                if is_bootstrapped:
                    weights = bootstrap_counts(row_hash_or_weight, trees[tree_id][0])
                    in_bag = np.flatnonzero(weights > 0)
                    sampled_rows = rows.take(in_bag)
                    weights = weights.take(in_bag)
                stats = unit_stats.take(sampled_rows) * weights
                cell_offsets = node_indices.take(sampled_rows).astype(np.intp) * n_bins
                for histogram, feature_bins in zip(histograms[tree_id], bins):
                    np.add.at(
                        histogram, cell_offsets + feature_bins.take(sampled_rows), stats
                    )
    cells = np.flatnonzero(histograms.real)
    cell_sums = histograms.take(cells)
    yield pa.record_batch(
        [cells, cell_sums.real, cell_sums.imag], names=["cell", "n", "labels"]
    )


def _sum_together(
    cells: np.ndarray, n: np.ndarray, once: np.ndarray, n_cells: int
) -> np.ndarray:
    """Sum the row statistics ``once`` per tree and cell, weighted by the bootstrap counts ``n``."""
    order = cells.astype(np.min_scalar_type(n_cells)).argsort(kind="stable")
    n = n.take(order, axis=0)
    stats = once.take(order).view(float).reshape(-1, 2)
    sizes = np.bincount(cells, minlength=n_cells)
    ends = sizes.cumsum()
    sums = np.zeros((n_cells, n.shape[1], 2))
    for cell in np.flatnonzero(sizes):
        cell_rows = slice(ends[cell] - sizes[cell], ends[cell])
        sums[cell] = n[cell_rows].astype(float).T @ stats[cell_rows]
    return sums.view(complex)[..., 0].T


class _TreeTraversal:
    """Routes a block of rows through trees, using bitmasks to process 64 rows per operation.

    For each node, a level stores the split id (feature * n_bins + last bin on the left, or -1 to
    route all rows left) and whether the left child is the smaller one. The next level lists all
    left children first, followed by all right children.
    """

    def __init__(self, bins: Sequence[np.ndarray], split_ids: set[int], n_bins: int):
        self._n_rows = len(bins[0])
        self._mask_of = np.zeros(len(bins) * n_bins + 1, dtype=np.intp)
        self._masks = np.zeros(
            (len(split_ids) + 1, math.ceil(self._n_rows / 64)), dtype=np.uint64
        )
        for mask_index, split_id in enumerate(split_ids - {-1}, start=1):
            goes_right = np.packbits(bins[split_id // n_bins] > split_id % n_bins)
            self._masks[mask_index].view(np.uint8)[: len(goes_right)] = goes_right
            self._mask_of[split_id] = mask_index

    def through(self, levels: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Traverse ``levels`` and return each row's final node index and each node's row mask."""
        node_indices = np.zeros(
            self._n_rows, dtype=np.min_scalar_type(2 ** len(levels) - 1)
        )
        node_masks = np.empty((2 ** len(levels), self._masks.shape[1]), dtype=np.uint64)
        node_masks[0] = ~np.uint64(0)
        for split_ids, _ in levels:
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            np.bitwise_and(
                left, self._masks.take(self._mask_of[split_ids], axis=0), out=right
            )
            left ^= right
            node_indices += self._in_any(right) * node_indices.dtype.type(
                len(split_ids)
            )
        return node_indices, node_masks

    def smaller_sides(self, levels: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in each last-level split's smaller child, and every row's split node."""
        node_indices, node_masks = self.through(levels[:-1])
        if not levels:
            return np.arange(self._n_rows), node_indices
        split_ids, left_is_smaller = levels[-1]
        child_masks = self._masks.take(self._mask_of[split_ids], axis=0)
        child_masks[left_is_smaller] = ~child_masks[left_is_smaller]
        child_masks &= node_masks
        return np.flatnonzero(self._in_any(child_masks).view(bool)), node_indices

    def _in_any(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(masks).view(np.uint8), count=self._n_rows
        )
