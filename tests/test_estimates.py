"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest

from shelfcast.plans.estimates import WeeklySketchStore
from shelfcast.queries import sql_parts, statistics
from tests.support import collect_sorted_rows, run_sql

QUANTILE_LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_values(folder, sql):
    """Run ``sql`` and return a dict of its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def assert_within_rank_error(estimates, quantile_levels, values):
    values, last_index = sorted(values), len(values) - 1
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, quantile_levels, strict=True):
        min_rank = math.floor((level - 0.01) * last_index)
        max_rank = math.ceil((level + 0.01) * last_index)
        assert values[min_rank] <= estimate <= values[max_rank]


def test_approx_cardinality_is_within_tolerance(spark, folder):
    rows = statistics.approx_category_cardinality(spark, folder).collect()
    assert len(rows) == 10
    for table, feature, n_values, n_distinct in rows:
        sql = f"SELECT [count({feature}), count(DISTINCT {feature})] FROM {table}"
        exact_n_values, exact_n_distinct = query_exact_values(folder, sql)[()]
        assert n_values == exact_n_values
        assert n_distinct == pytest.approx(exact_n_distinct, rel=0.05, abs=2)


def test_demand_quantiles_are_within_rank_error(spark, folder):
    values_by_category = query_exact_values(
        folder,
        f"""SELECT feature, category, list(demanda_uni_equil)
            FROM {sql_parts.unpivot_sql(sql_parts.LABELLED_HISTORY)} WHERE category IS NOT NULL GROUP BY ALL""",
    )
    rows = statistics.approx_category_quantiles(spark, folder).collect()
    for feature, category, n, *quantiles in rows:
        values = values_by_category.pop((feature, category))
        assert n == len(values)
        assert_within_rank_error(quantiles, QUANTILE_LEVELS, values)
    assert not values_by_category


def test_continuous_target_quantiles_are_within_rank_error(spark, folder):
    values_by_category = query_exact_values(
        folder,
        """WITH items AS (
               SELECT l_returnflag, l_linestatus, l_suppkey::TEXT AS l_suppkey, l_extendedprice AS y
               FROM lineitem WHERE isfinite(y))
           SELECT feature, category, list(y)
           FROM items UNPIVOT (category FOR feature IN (l_returnflag, l_linestatus, l_suppkey))
           GROUP BY ALL UNION ALL SELECT 'overall', NULL, list(y) FROM items""",
    )
    rows = statistics.approx_continuous_target_quantiles(spark, folder).collect()
    for feature, category, n, value_range, *quantiles in rows:
        values = values_by_category.pop((feature, category))
        assert (n, value_range) == (len(values), max(values) - min(values))
        assert_within_rank_error(quantiles, QUANTILE_LEVELS, values)
    assert not values_by_category


def test_cumulative_weekly_estimates_are_within_tolerance(spark, folder):
    rows = collect_sorted_rows(statistics.approx_weekly_summary_merge(spark, folder))
    weeks = query_exact_values(
        folder, "SELECT list(DISTINCT semana) FROM demand_history WHERE semana NOTNULL"
    )
    assert [row[0] for row in rows] == sorted(weeks[()])
    for week, n_labelled, n_clients, *quantiles in rows:
        sql = f"""
            SELECT count(DISTINCT cliente_id),
                   list(demanda_uni_equil) FILTER (demanda_uni_equil IS NOT NULL)
            FROM demand_history WHERE semana <= {week}"""
        (((exact_n_clients,), demand),) = query_exact_values(folder, sql).items()
        assert n_labelled == len(demand)
        assert n_clients == pytest.approx(exact_n_clients, rel=0.05, abs=2)
        assert_within_rank_error(quantiles, (0.5, 0.95), demand)


def test_estimates_handle_empty_tables(spark, empty_dir):
    cardinality_df = statistics.approx_category_cardinality(spark, empty_dir)
    assert (
        collect_sorted_rows(cardinality_df.select("n_values", "approx_categories"))
        == [(0, 0)] * 10
    )
    assert statistics.approx_category_quantiles(spark, empty_dir).collect() == []
    assert (
        statistics.approx_continuous_target_quantiles(spark, empty_dir).collect() == []
    )
    assert statistics.approx_weekly_summary_merge(spark, empty_dir).collect() == []


def test_sketch_store_merges_late_data_and_handles_unlabelled_weeks(spark, tmp_path):
    schema = "semana int, cliente_id bigint, demanda_uni_equil bigint"
    sketch_store = WeeklySketchStore(spark, str(tmp_path))
    sketch_store.add_rows(
        0, spark.createDataFrame([(1, None, None), (2, 7, 4)], schema)
    )
    sketch_store.add_rows(1, spark.createDataFrame([(2, 7, 4), (2, 8, 4)], schema))
    assert collect_sorted_rows(sketch_store.to_date()) == [
        (1, 0, 0, None, None),
        (2, 3, 2, 4, 4),
    ]
