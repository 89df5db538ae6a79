"""Test that trees with identical splits so far share aggregation without changing their histograms."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.models import bin_counts
from shelfcast.models.binned_forest import tree_multipliers


@pytest.mark.parametrize("cuts", [[], [[-1]], [[3]], [[3], [12, -1]]])
def test_shared_aggregation_matches_per_tree_histograms(cuts):
    rng = np.random.default_rng(0)
    columns = [*rng.random((2, 900)), rng.poisson(5, 900) - 2.0]
    raw_batch = pa.record_batch(
        [*columns, rng.integers(0, 2**63, 900)], ["x", "y", "label", "hash"]
    )
    binned_batch = bin_counts.to_bins(
        raw_batch, [np.arange(1, 8) / 8] * 2, ["bins", "label", "hash"]
    )
    levels = [
        (np.array(level_splits), np.array(level_splits) == 3) for level_splits in cuts
    ]
    trees = [(multiplier, levels) for multiplier in tree_multipliers(20, 0)]

    def compute_histograms(tree_group):
        shape = (len(tree_group), 2, max(len(cuts), 1), 8)
        (counts,) = bin_counts.count_bins(iter([binned_batch]), tree_group, shape)
        cells, row_counts, label_sums = map(np.array, counts.columns)
        histograms = np.zeros(shape, dtype=complex)
        histograms.put(cells, row_counts + 1j * label_sums)
        return histograms

    with mock.patch.object(
        bin_counts, "_sum_together", wraps=bin_counts._sum_together
    ) as shared_sum_spy:
        np.testing.assert_array_equal(
            compute_histograms(trees),
            np.vstack([compute_histograms([tree]) for tree in trees]),
        )
    assert shared_sum_spy.call_count == 2


@pytest.mark.parametrize("n_thresholds", [0, 1, 2, 63, 64, 200, 255])
def test_bin_index_equals_number_of_thresholds_below_value(n_thresholds):
    thresholds = np.arange(n_thresholds, dtype=float)
    values = np.append(np.arange(-2, 260, 0.5), [-np.inf, np.inf, np.nan])
    binned = bin_counts.to_bins(pa.table({"x": values}), [thresholds], ["bins"])
    np.testing.assert_array_equal(
        binned["bins"].field(0), np.searchsorted(thresholds, values)
    )
