"""Test that above the cache threshold, each forest level scans blocks in a bounded number of tasks."""

import pytest
from shelfcast.models.forecaster import FOREST
from shelfcast.queries import forecasts
from shelfcast.settings import CACHED_FIT_ROWS
from tests.support import configured, executed_plans, find_plan_nodes

QUERIES = [
    forecasts.saved_model_batch_predict,
    forecasts.random_forest_fit,
]


@pytest.mark.parametrize("query", QUERIES)
def test_scans_blocks_once_per_tree_level(spark, small_dir, query):
    with configured(spark, {CACHED_FIT_ROWS.key: 0}), executed_plans(spark) as plans:
        result_df = query(spark, small_dir)
    level_plans = [
        plan
        for plan in plans
        if find_plan_nodes([plan], r"MapInArrow .*\(block#.*\[cell#")
    ]
    assert len(level_plans) == FOREST.learner.max_depth
    assert all("Coalesce" in plan for plan in level_plans)
    assert not result_df.isEmpty()
