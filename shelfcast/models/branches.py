"""Task-local training and prediction for one subtree of an exact tree.

``exact_tree`` bounds the size of each subtree. This module depends only on NumPy and Arrow and is
pickled by value, so executors do not need this package installed.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A split must reduce the sum of squared errors by more than MIN_IMPURITY_DECREASE. Splits within a
# relative TIE_TOLERANCE of the best are tied; ties go to the lowest feature index, then threshold.
MIN_IMPURITY_DECREASE = 1e-6
TIE_TOLERANCE = 1e-9

LEAF_WEIGHT = "_leaf_weight"

NODE_SCHEMA = pa.schema(
    [
        ("node_path", pa.string()),
        ("feature", pa.int32()),
        ("threshold", pa.float64()),
        ("fall", pa.float64()),
        ("n_rows", pa.int64()),
        ("mean", pa.float64()),
        ("branch", pa.string()),
    ]
)


class Splits:
    """An array-backed node table for tree traversal. Both children of each split must be present."""

    def __init__(self, nodes: pa.Table):
        self.paths = nodes["node_path"].cast(pa.string()).combine_chunks()
        self._is_split = nodes["feature"].is_valid().to_numpy()
        self._feature = nodes["feature"].fill_null(0).to_numpy().astype(np.intp)
        self._threshold = nodes["threshold"].fill_null(0).to_numpy()
        child_paths = [
            pc.binary_join_element_wise(self.paths, side, "") for side in "RL"
        ]
        self._children = self._numbers(pa.concat_arrays(child_paths))

    def descend(self, node_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``values``, starting from ``node_indices``."""
        node_indices, active_rows = node_indices.copy(), np.flatnonzero(
            self._is_split.take(node_indices)
        )
        node = node_indices.take(active_rows)
        while len(active_rows):
            value = values.take(
                active_rows * values.shape[1] + self._feature.take(node)
            )
            goes_left = value <= self._threshold.take(node)
            node = self._children.take(node + goes_left * len(self.paths))
            if not (is_internal := self._is_split.take(node)).all():
                node_indices[active_rows] = node
                active_rows = active_rows[is_internal]
                node = node[is_internal]
        return node_indices

    def route(self, batch: pa.RecordBatch, features: list[str]) -> pa.RecordBatch:
        """Advance each row's ``node_path`` to its leaf, leaving unknown paths unchanged."""
        node_indices = self._numbers(batch["node_path"])
        is_known = node_indices >= 0
        values = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in features]
        )
        node_indices[is_known] = self.descend(node_indices[is_known], values[is_known])
        columns = dict(zip(batch.schema.names, batch.columns))
        leaf_paths = self.paths.take(pa.array(node_indices, mask=~is_known))
        columns["node_path"] = pc.coalesce(leaf_paths, batch["node_path"])
        return pa.RecordBatch.from_pydict(columns)

    def _numbers(self, paths: pa.Array) -> np.ndarray:
        return pc.index_in(paths, self.paths).fill_null(-1).to_numpy().astype(np.intp)


def grow_branch(
    examples: pa.Table, features: list[str], min_leaf: int, leaf_size_metric: str = "n"
) -> pa.Table:
    """Grow the subtree rooted at the examples' current node level by level, and return its nodes.

    Each feature has an index array that sorts the examples by node and then by feature value.
    Splitting preserves this order, so each feature is sorted only once. ``leaf_size_metric`` sets
    whether ``min_leaf`` applies to total weight (``n``) or to the number of examples (``size``).
    """
    root_path = examples["node_path"][0].as_py()
    values = np.stack([examples[name].to_numpy() for name in features])
    counts = examples["n"].to_numpy()
    labels = examples["labels"].to_numpy()
    if np.abs(labels).sum() >= 2**53:
        # Cumulative sums span nodes, so one huge label could cause precision loss in other nodes.
        labels = labels.astype(np.longdouble)

    levels = []
    sort_orders = list(np.argsort(values, axis=1))
    paths, sizes = np.array([root_path], dtype=object), np.array([len(examples)])
    while len(paths):
        if len(levels) % 4 == 3:
            # Make each node's examples contiguous again for CPU cache locality.
            active_rows, new_indices = sort_orders[0], np.empty(len(counts), dtype=int)
            new_indices[active_rows] = np.arange(len(active_rows))
            values = values.take(active_rows, axis=1)
            counts = counts[active_rows]
            labels = labels[active_rows]
            sort_orders = [new_indices.take(order) for order in sort_orders]
        level = _split_level(
            values, counts, labels, sort_orders, sizes, min_leaf, leaf_size_metric
        )
        columns = level | {"node_path": paths, "branch": [root_path] * len(paths)}
        levels.append(
            pa.table({k: pa.array(v, from_pandas=True) for k, v in columns.items()})
        )

        # A leaf's threshold is NaN, so its examples fail both comparisons and are dropped.
        node, active_rows = np.repeat(np.arange(len(paths)), sizes), sort_orders[0]
        value = values[np.nan_to_num(level["feature"]).astype(int)[node], active_rows]
        left, right = (
            value <= level["threshold"][node],
            value > level["threshold"][node],
        )
        side = np.zeros(len(counts), dtype=np.int8)
        side[active_rows[left]], side[active_rows[right]] = -1, 1
        sort_orders = [
            _partition_by_side(order, side.take(order)) for order in sort_orders
        ]
        sizes = np.hstack(
            [np.bincount(node[mask], minlength=len(paths)) for mask in (left, right)]
        )
        paths, sizes = (
            np.hstack([paths + "L", paths + "R"])[sizes > 0],
            sizes[sizes > 0],
        )
    return pa.concat_tables(levels).select(NODE_SCHEMA.names).cast(NODE_SCHEMA)


def _partition_by_side(order: np.ndarray, side: np.ndarray) -> np.ndarray:
    return np.hstack([order.compress(side < 0), order.compress(side > 0)])


def _split_level(
    values: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    sort_orders: list[np.ndarray],
    sizes: np.ndarray,
    min_leaf: int,
    leaf_size_metric: str,
) -> dict[str, np.ndarray]:
    """Return each node's row count, mean label and best split (NaN if it has no valid split)."""
    node_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    n_rows, label_sums = (
        np.add.reduceat(column[sort_orders[0]], offsets) for column in (counts, labels)
    )
    # Pack counts and labels into complex numbers to gather and sum both in one operation.
    packed = counts + 1j * labels
    node_totals = n_rows + 1j * label_sums
    preceding_totals = np.cumsum(node_totals) - node_totals

    # The position after a node's last example is never a split candidate.
    min_examples = min_leaf if leaf_size_metric == "size" else 1
    size_left = np.arange(1, len(node_indices) + 1) - offsets[node_indices]
    can_split = np.minimum(size_left, sizes[node_indices] - size_left) >= min_examples
    if leaf_size_metric == "n":
        can_split &= (n_rows >= 2 * min_leaf).repeat(sizes)

    best_gain, candidates = np.zeros(len(sizes)), []
    for feature, order in enumerate(sort_orders):
        value = values[feature].take(order)
        split_pos = np.flatnonzero((value[:-1] < value[1:]) & can_split[:-1])
        node = node_indices.take(split_pos)
        prefix_sums = packed.take(order)
        left = prefix_sums.cumsum(out=prefix_sums).take(
            split_pos
        ) - preceding_totals.take(node)
        right = node_totals.take(node) - left
        n_left = left.real.astype(float)
        n_right = right.real.astype(float)
        mean_diff = (left.imag / n_left - right.imag / n_right).astype(
            float, copy=False
        )
        gain = mean_diff * mean_diff * n_left * n_right / (n_left + n_right)
        if leaf_size_metric == "n":
            gain = np.where(np.minimum(n_left, n_right) >= min_leaf, gain, 0)

        np.maximum.at(best_gain, node, gain)
        min_gain = np.maximum(best_gain * (1 - TIE_TOLERANCE), MIN_IMPURITY_DECREASE)
        near_best = np.flatnonzero(gain >= min_gain.take(node))
        split_pos = split_pos[near_best]
        node = node[near_best]
        gain = gain[near_best]
        midpoint = (value[split_pos] + value[split_pos + 1]) / 2
        threshold = np.where(
            midpoint < value[split_pos + 1], midpoint, value[split_pos]
        )
        candidates.append((node, np.full(len(node), feature), threshold, gain))

    # Candidates are ordered by feature and then by value, so taking each node's first breaks ties.
    node, feature, threshold, gain = map(np.hstack, zip(*candidates))
    ties = np.flatnonzero(
        (gain > MIN_IMPURITY_DECREASE) & (gain >= best_gain[node] * (1 - TIE_TOLERANCE))
    )
    split_nodes, first = np.unique(node[ties], return_index=True)
    level = {"n_rows": n_rows, "mean": (label_sums / n_rows).astype(float)}
    for name, column in {
        "feature": feature,
        "threshold": threshold,
        "fall": gain,
    }.items():
        level[name] = np.full(len(sizes), np.nan)
        level[name][split_nodes] = column[ties[first]]
    return level


def predict_branch(rows: pa.Table, nodes: pa.Table, features: list[str]) -> pa.Table:
    """Replace the feature columns with the mean and weight of each row's leaf in ``nodes``.

    Both are null if ``nodes`` is empty, e.g. for a tree with an empty bootstrap sample.
    """
    leaf_indices = (
        _find_leaf_indices(rows, nodes, features)
        if len(nodes)
        else pa.nulls(len(rows), pa.int64())
    )
    scored = rows.drop_columns(features).append_column(
        "prediction", nodes["mean"].take(leaf_indices)
    )
    return scored.append_column(LEAF_WEIGHT, nodes["n_rows"].take(leaf_indices))


def _find_leaf_indices(
    rows: pa.Table, nodes: pa.Table, features: list[str]
) -> np.ndarray:
    root_index = pc.binary_length(nodes["node_path"]).to_numpy().argmin()
    values = np.column_stack([rows[name].to_numpy() for name in features])
    return Splits(nodes).descend(np.full(len(rows), root_index), values)
