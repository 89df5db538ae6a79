"""Test the prefilter that identifies rows that cannot match a large lookup, without a shuffle."""

import pytest

from shelfcast.operators.lookup import Lookup, drop_matching, keep_matching
from shelfcast.settings import BROADCAST_BYTES
from tests.support import configured, get_executed_plan


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_above_broadcast_threshold_uses_prefilter_and_stays_exact(
    spark, nulls_match
):
    df = spark.range(-5000, 5000).selectExpr("id", "nullif(id, 0) * 1000003 AS key")
    lookup = Lookup.measure(
        df.filter("id % 10 = 0").select("key"), ["key"], nulls_match
    )
    matching_ids = {i for i in range(-5000, 5000, 10) if i or nulls_match}
    expected = {
        keep_matching: matching_ids,
        drop_matching: set(range(-5000, 5000)) - matching_ids,
    }
    with configured(spark, {BROADCAST_BYTES.key: 2000}):
        for operator, expected_ids in expected.items():
            result_df = operator(df, lookup, unique=True)
            assert sorted(row.id for row in result_df.collect()) == sorted(expected_ids)
            plan = get_executed_plan(result_df)
            assert "BroadcastHashJoin [_page" in plan and "SortMergeJoin" in plan
