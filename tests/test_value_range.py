"""approx_count_distinct runs only when the target's range cannot rule out high cardinality."""

import pytest

from shelfcast.operators.histograms import has_high_cardinality
from shelfcast.settings import VALUES_PER_TASK
from tests.support import configured, executed_plans


@pytest.mark.parametrize(
    ("value", "is_many", "is_sketched"),
    [
        ("id % 100 - 50", False, False),
        ("if(id < 0, id, NULL)", False, False),
        ("xxhash64(id % 5)", False, True),
        ("id", True, True),
        ("id / 1000", True, True),
    ],
)
def test_narrow_integer_range_skips_approx_count_distinct(
    spark, value, is_many, is_sketched
):
    df = spark.range(1000).selectExpr(f"{value} AS value")
    with configured(spark, {VALUES_PER_TASK.key: 100}), executed_plans(spark) as plans:
        assert has_high_cardinality(df, "value") == is_many
    assert any("approx_count_distinct" in plan for plan in plans) == is_sketched
