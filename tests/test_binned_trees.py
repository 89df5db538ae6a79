"""Test that uncached trees match MLlib's when neither samples its split thresholds."""

from unittest import mock

import pytest
from pyspark.ml.wrapper import JavaEstimator

from shelfcast.functions.statistics import SPREAD_STATISTICS
from shelfcast.models.learners import PREDICTION, Tree, build_weighted_examples
from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.scratch import materialize
from shelfcast.settings import CACHED_FIT_ROWS
from shelfcast.sources.tables import read_history
from tests.support import assert_same_rows, configured, executed_plans, find_plan_nodes


@pytest.fixture(scope="module")
def training(spark, small_dir):
    history = read_history(spark, small_dir)
    encoder_model = QuantileTargetEncoder(statistics=SPREAD_STATISTICS).fit(history)
    examples = materialize(build_weighted_examples(history, encoder_model), "examples")
    return examples, encoder_model.getOutputCols(), encoder_model.n_rows


def predict_training_rows(model, training):
    return model.transform(training[0]).select("row_hash", PREDICTION)


def test_uncached_tree_matches_mllib(spark, training):
    forbid_mllib_fit = mock.patch.object(
        JavaEstimator, "_fit", side_effect=AssertionError
    )
    with configured(spark, {CACHED_FIT_ROWS.key: 0}), forbid_mllib_fit:
        uncached_model = Tree().fit(*training)
    assert_same_rows(
        predict_training_rows(uncached_model, training),
        predict_training_rows(Tree().fit(*training), training),
    )


def test_leaf_sizes_share_one_pass_per_level(spark, training):
    with executed_plans(spark) as plans:
        models = Tree(max_depth=3).fit_leaf_sizes(*training, [400, 20])
    assert len(find_plan_nodes(plans, r"MapInArrow .*\[cell#")) == 3
    for leaf_size, model in models.items():
        standalone_model = Tree(leaf_size, max_depth=3).fit(*training)
        assert_same_rows(
            predict_training_rows(model, training),
            predict_training_rows(standalone_model, training),
        )
