"""Test bootstrap sampling, training and parameter studies for uncached random forests."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from shelfcast.functions.statistics import MEDIAN_STATISTICS
from shelfcast.models.bin_counts import bootstrap_counts
from shelfcast.models.binned_forest import tree_multipliers
from shelfcast.models.forecaster import Recipe
from shelfcast.models.learners import Forest
from shelfcast.plans import studies
from shelfcast.settings import CACHED_FIT_ROWS
from shelfcast.sources.tables import read_history
from tests.support import assert_same_rows, configured, collect_sorted_rows

RECIPE = Recipe(MEDIAN_STATISTICS, Forest(n_trees=3))


@pytest.fixture(scope="module", autouse=True)
def uncached(spark):
    forbid_mllib_fit = mock.patch.object(
        RandomForestRegressor, "fit", side_effect=AssertionError
    )
    with configured(spark, {CACHED_FIT_ROWS.key: 0}), forbid_mllib_fit:
        yield


@pytest.fixture(scope="module")
def forest(spark, small_dir, uncached):
    return RECIPE.fit(read_history(spark, small_dir).repartition(3))


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    hashes = np.random.PCG64(1).random_raw(200_000)
    counts = np.array(
        [
            bootstrap_counts(hashes, multiplier)
            for multiplier in tree_multipliers(50, 0)
        ],
        dtype=float,
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose((counts == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(50), atol=0.02)


def test_fits_single_training_row(tiny_history, tiny_requests):
    forecaster = Recipe(MEDIAN_STATISTICS, Forest(max_depth=2)).fit(
        tiny_history.filter("row_id = 3")
    )
    assert collect_sorted_rows(forecaster.forecast(tiny_requests)) == [
        (i, 10) for i in range(5)
    ]


def test_noise_search_runs_without_caching(spark, medium_dir):
    rows = studies.search_noise(read_history(spark, medium_dir), (0, 30)).collect()
    assert len({row.mae for row in rows}) == 2
    assert all(row.mae <= 0.7 * row.baseline_mae for row in rows)


def test_size_curve_averages_tree_predictions_once_per_forest_size(tiny_history):
    with mock.patch.object(
        studies, "Forest", lambda n_trees: Forest(n_trees, max_depth=1)
    ):
        curve = studies.forest_size_curve(tiny_history, (1, 3))
    assert [row[:2] for row in collect_sorted_rows(curve)] == [(1, 4), (3, 4)]
    plan = curve._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == plan.count("slice(") == 2
