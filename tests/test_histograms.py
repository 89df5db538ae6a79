import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.statistics import percent_of
from shelfcast.operators.histograms import (
    category_statistics,
    has_high_cardinality,
    filter_labelled,
)
from shelfcast.schema import DEMAND, ID_COLUMNS
from shelfcast.settings import VALUES_PER_TASK
from shelfcast.sources.tables import read_history
from tests.odd_tables import MAX_LONG, MIN_LONG
from tests.support import configured, get_executed_plan, collect_sorted_rows

STATISTICS = ("5pct", "25pct", "median", "75pct", "95pct", "range")


def collect_by_category(stats_df):
    return {(row[0], row[1]): row[3:] for row in stats_df.collect()}


def test_statistics_match_hand_computed_values(tiny_history):
    actual = collect_by_category(
        category_statistics(tiny_history, ID_COLUMNS, DEMAND, STATISTICS, overall=True)
    )
    assert len(actual) == 14
    assert actual["agencia_id", 1] == pytest.approx((0.3, 1.5, 2.5, 12.25, 34.45, 40))
    assert actual["canal_id", 1] == pytest.approx((0.4, 2, 3, 4, 4.8, 5))
    assert actual["ruta_sak", 10] == pytest.approx((0.3, 1.5, 3, 4.25, 4.85, 5))
    assert actual["cliente_id", 103] == (40, 40, 40, 40, 40, 0)
    assert actual["overall", None] == pytest.approx((0.7, 2.75, 4.5, 7.75, 29.5, 40))


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    groups=st.lists(
        st.lists(st.integers(-20, 20), min_size=1), min_size=20, max_size=40
    ),
    values_per_task=st.sampled_from([0, 1000]),
)
def test_quantiles_match_numpy(spark, groups, values_per_task):
    df = spark.createDataFrame(
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, y int",
    )
    percentiles = (0, 1, 5, 33, 50, 95, 100)
    with configured(spark, {VALUES_PER_TASK.key: values_per_task}):
        actual = collect_by_category(
            category_statistics(df, ["key"], "y", [f"{p}pct" for p in percentiles])
        )
    for key, values in enumerate(groups):
        assert actual["key", key] == pytest.approx(np.percentile(values, percentiles))


@pytest.mark.parametrize(
    "spread", [1e-6, 1.0, 1e6], ids=["one band", "few bands", "many bands"]
)
def test_continuous_target_statistics_are_exact_for_large_groups(spark, spread):
    rng = np.random.default_rng(0)
    keys = np.minimum(rng.geometric(0.4, 20_000), 12)
    values = 2 + spread * rng.standard_normal(len(keys))
    df = spark.createDataFrame(pa.table({"key": keys, "y": values}))
    with configured(spark, {VALUES_PER_TASK.key: 1000}):
        actual = collect_by_category(
            category_statistics(df, ["key"], "y", STATISTICS, overall=True)
        )
    assert len(actual) == 13
    for (_, key), statistics in actual.items():
        group_values = values if key is None else values[keys == key]
        expected = [
            *np.percentile(group_values, [5, 25, 50, 75, 95]),
            np.ptp(group_values),
        ]
        assert statistics == pytest.approx(expected, rel=1e-13, abs=0)


def test_extreme_values_do_not_overflow_or_lose_range_precision(spark):
    rows = [(1, MIN_LONG), (1, MAX_LONG), (2, MAX_LONG - 3), (2, MAX_LONG)]
    stats_df = category_statistics(
        spark.createDataFrame(rows, "key int, y bigint"),
        ["key"],
        "y",
        ["median", "range"],
    )
    assert collect_by_category(stats_df) == {
        ("key", 1): (0.0, 2.0**64),
        ("key", 2): (2.0**63, 3.0),
    }


def test_filter_labelled_keeps_only_finite_targets(spark):
    df = spark.createDataFrame(
        [(y,) for y in (1.5, None, math.nan, math.inf, -math.inf)], ["y"]
    )
    assert collect_sorted_rows(filter_labelled(df, "y")) == [(1.5,)]


@pytest.mark.parametrize("name", ["mean", "101pct", "2.5pct", "pct", ""])
def test_rejects_unknown_statistics(name):
    with pytest.raises(ValueError, match="Unknown statistic"):
        percent_of(name)


def test_high_cardinality_check_uses_distinct_count_not_row_count(spark):
    df = spark.range(5000).withColumn("few", F.col("id") % 10)
    with configured(spark, {VALUES_PER_TASK.key: 1000}):
        assert not has_high_cardinality(df, "few")
        assert has_high_cardinality(df, "few", "id")


def test_all_ids_share_one_pruned_scan_and_two_shuffles(spark, small_dir):
    history_df = read_history(spark, small_dir)
    plan = get_executed_plan(
        category_statistics(history_df, ID_COLUMNS, DEMAND, STATISTICS, overall=True)
    )
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(demanda_uni_equil)]" in plan
    assert "venta_uni_hoy" not in plan
    assert "ObjectHashAggregate" not in plan
