"""Test that uncached boosting matches MLlib, even when split thresholds come from a sample."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from shelfcast.models.learners import LABEL, PREDICTION, WEIGHT, BoostedTrees
from shelfcast.scratch import materialize
from shelfcast.settings import CACHED_FIT_ROWS
from tests.support import configured


def collect_predictions(model, examples):
    return model.transform(examples).select(PREDICTION).toArrow()[PREDICTION].to_numpy()


@pytest.mark.parametrize(("n_examples", "n_trees"), [(40_000, 3), (2, 2)])
def test_uncached_boosting_matches_mllib(spark, tmp_path, n_examples, n_trees):
    def generate_uniform(seed):
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.col("id") % 30_000), F.lit(10**6)) / 10**6
        )

    features = {
        "x": generate_uniform(0) - 0.5,
        "y": F.floor(4 * generate_uniform(1)) * 1.0,
        "z": generate_uniform(2),
    }
    label = (
        F.sin(9 * features["x"]) * features["y"] + features["z"] + generate_uniform(3)
    )
    columns = {**features, WEIGHT: F.floor(1 + 5 * generate_uniform(4)), LABEL: label}
    examples = materialize(
        spark.range(n_examples).withColumns(columns).drop("id"), "examples"
    )
    fit_args = examples, list(features), examples.agg(F.sum(WEIGHT)).first()[0]
    learner = BoostedTrees(n_trees=n_trees, max_depth=3, seed=7)

    forbid_mllib_fit = mock.patch.object(
        GBTRegressor, "fit", side_effect=AssertionError
    )
    with configured(spark, {CACHED_FIT_ROWS.key: 0}), forbid_mllib_fit:
        learner.fit(*fit_args).save(f"{tmp_path}/model")
    uncached_model = PipelineModel.load(f"{tmp_path}/model")
    cached_model = learner.fit(*fit_args)
    assert uncached_model.stages[1].treeWeights == cached_model.stages[1].treeWeights
    expected = collect_predictions(cached_model, examples)
    np.testing.assert_allclose(
        collect_predictions(uncached_model, examples), expected, rtol=0, atol=1e-9
    )
