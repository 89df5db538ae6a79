"""Holdout studies use the correct split, and the models beat the median baseline on it."""

from unittest import mock

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shelfcast.models.forecaster import FOREST, TREE
from shelfcast.plans import studies
from shelfcast.queries import evaluations, sql_parts
from shelfcast.queries.catalog import all_queries
from shelfcast.schema import DEMAND, ID_COLUMNS, WEEK
from shelfcast.sources.tables import read_history
from tests.support import assert_same_rows, collect_sorted_rows, run_queries, run_sql

BASELINES_SQL = f"""
    WITH past AS (
        SELECT w.semana, count(*) AS n_train, median({DEMAND}) AS median, avg({DEMAND}) AS mean
        FROM (SELECT DISTINCT semana FROM {sql_parts.DATED_HISTORY}) w
        JOIN {sql_parts.DATED_HISTORY} h ON h.semana < w.semana GROUP BY 1
    )
    SELECT semana, n_train, count(*) AS n_holdout, avg(abs({DEMAND} - median)) AS baseline_mae,
           sqrt(avg(({DEMAND} - mean) ** 2)) AS mean_rmse
    FROM {sql_parts.DATED_HISTORY} JOIN past USING (semana) GROUP BY ALL ORDER BY semana"""


@pytest.fixture(scope="module")
def latest(medium_dir):
    return run_sql(medium_dir, BASELINES_SQL).to_pylist()[-1]


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    queries = [
        query
        for query in all_queries().values()
        if query.__module__ == evaluations.__name__
    ]
    return run_queries(spark, medium_dir, queries)


def collect_by_variant(report, baseline):
    rows = {row[report.column_names[0]]: Row(**row) for row in report.to_pylist()}
    for row in rows.values():
        assert row.n_holdout == baseline["n_holdout"]
        assert row.mae <= row.rmse
        if "baseline_mae" in row:
            assert row.baseline_mae == pytest.approx(baseline["baseline_mae"])
    return rows


def mean_absolute_error(forecast):
    return np.abs(
        forecast["actual"].to_numpy() - forecast["predicted"].to_numpy()
    ).mean()


def assert_only_the_best_is_marked(rows):
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.rmse)]


@pytest.mark.parametrize(
    "query", [evaluations.tree_holdout_forecast, evaluations.forest_holdout_forecast]
)
def test_holdout_forecast_predicts_each_row_of_latest_week(
    results, medium_dir, latest, query
):
    result = results[query].result()
    holdout_sql = f"SELECT row_id, {DEMAND} AS actual FROM {sql_parts.LATEST_WEEK}"
    assert_same_rows(result.drop_columns("predicted"), run_sql(medium_dir, holdout_sql))
    assert mean_absolute_error(result) <= 0.7 * latest["baseline_mae"]


@pytest.mark.parametrize("recipe", [TREE, FOREST], ids=["tree", "forest"])
def test_holdout_forecast_has_no_target_leakage(spark, small_dir, recipe):
    history_df = read_history(spark, small_dir)
    perturbed_df = history_df.withColumn(
        DEMAND, F.expr(f"{DEMAND} + if({WEEK} = 9, 1000, 0)")
    )
    assert_same_rows(
        *(
            studies.holdout_forecast(df, recipe).drop("actual")
            for df in (history_df, perturbed_df)
        )
    )


def test_model_comparison(results, latest):
    rows = collect_by_variant(results[evaluations.model_comparison].result(), latest)
    assert_only_the_best_is_marked(rows.values())
    assert rows.pop("mean").rmse == pytest.approx(latest["mean_rmse"])
    assert rows.pop("median").mae == pytest.approx(latest["baseline_mae"])
    assert set(rows) == {"tree", "quantile_tree", "forest"}
    assert all(row.mae <= 0.7 * latest["baseline_mae"] for row in rows.values())


def test_tree_comparison(results, latest):
    rows = collect_by_variant(
        results[evaluations.exact_tree_comparison].result(), latest
    )
    binned_forecast = results[evaluations.tree_holdout_forecast].result()
    assert rows["binned"].mae == pytest.approx(mean_absolute_error(binned_forecast))
    assert rows["binned"].mae != rows["exact"].mae <= 0.7 * latest["baseline_mae"]


def test_fallback_comparison_uses_only_rows_with_missing_encodings(results, medium_dir):
    no_fallback_sql = sql_parts.target_encoding_sql(
        sql_parts.LATEST_WEEK,
        "row_id",
        ["median"],
        training=sql_parts.EARLIER_WEEKS,
        fallbacks={"median": None},
    )
    holdout = run_sql(medium_dir, no_fallback_sql)
    rows = results[evaluations.fallback_comparison].result().to_pylist()
    assert {row["fallback"] for row in rows} == {"matched", "low_tail"}
    assert {row["n_holdout"] for row in rows} == {
        len(holdout) - len(holdout.drop_null())
    }
    assert rows[0]["mae"] != rows[1]["mae"]


def test_rolling_backtest(results, medium_dir):
    result = results[evaluations.rolling_week_backtest].result()
    baselines = run_sql(medium_dir, BASELINES_SQL).drop_columns("mean_rmse")
    assert_same_rows(result.select(baselines.column_names), baselines)
    assert all(row["mae"] <= 0.7 * row["baseline_mae"] for row in result.to_pylist())


def test_backtest_is_empty_for_single_week(tiny_history):
    result_df = studies.rolling_backtest(tiny_history.filter(f"{WEEK} = 3"))
    assert result_df.count() == 0
    assert result_df.dtypes == studies.rolling_backtest(tiny_history).dtypes


def test_backtest_colocates_training_rows_by_id(tiny_history):
    recipe = mock.Mock(wraps=TREE)
    studies.rolling_backtest(tiny_history.repartitionByRange(8, "row_id"), recipe)
    (train_df,) = recipe.fit.call_args.args
    client_partitions = train_df.select("cliente_id", F.spark_partition_id()).collect()
    assert len(client_partitions) == 4 and len(set(client_partitions)) == 3


def test_backtest_colocates_training_rows_by_id(tiny_history):
    recipe = mock.Mock(wraps=TREE)
    studies.rolling_backtest(tiny_history.repartitionByRange(8, "row_id"), recipe)
    (train_df,) = recipe.fit.call_args.args
    client_partitions = train_df.select("cliente_id", F.spark_partition_id()).collect()
    assert len(client_partitions) == 4 and len(set(client_partitions)) == 3


def test_leaf_size_search(results, latest):
    rows = collect_by_variant(results[evaluations.leaf_size_search].result(), latest)
    assert set(rows) == {5, 10, 20, 50, 100}
    assert_only_the_best_is_marked(rows.values())
    assert len({row.mae for row in rows.values()}) == 5
    assert all(row.mae <= 0.7 * row.baseline_mae for row in rows.values())


def test_leaf_size_search_breaks_ties_by_largest_size(tiny_history):
    result_df = studies.search_leaf_size(tiny_history, [5, 20, 10])
    assert collect_sorted_rows(result_df.select("min_leaf", "is_best")) == [
        (5, False),
        (10, False),
        (20, True),
    ]


def test_jitter_strength_search(results, latest):
    rows = collect_by_variant(
        results[evaluations.jitter_strength_search].result(), latest
    )
    assert set(rows) == {0, 15, 30}
    assert len({row.mae for row in rows.values()}) == 3
    assert all(row.mae <= 0.7 * row.baseline_mae for row in rows.values())


def test_forest_size_curve_ends_at_full_forest(results, latest):
    rows = collect_by_variant(results[evaluations.forest_size_curve].result(), latest)
    assert set(rows) == {1, 5, 10, 25, 50}
    assert all(row.mae <= 0.7 * row.baseline_mae for row in rows.values())
    assert rows[50].rmse < rows[1].rmse
    full_forest_forecast = results[evaluations.forest_holdout_forecast].result()
    assert rows[50].mae == pytest.approx(mean_absolute_error(full_forest_forecast))


def test_ablation(results, latest):
    rows = collect_by_variant(results[evaluations.id_feature_ablation].result(), latest)
    assert set(rows) == {
        "all",
        "with_semana",
        *[f"without_{column}" for column in ID_COLUMNS],
    }
    assert rows["all"].mae <= 0.7 * latest["baseline_mae"]
    assert rows["all"].mae < rows["without_producto_id"].mae


def test_single_partition_holdout_is_repartitioned_evenly_for_scoring(spark, small_dir):
    scored_df = studies.holdout_forecast(
        read_history(spark, small_dir).coalesce(1), TREE
    )
    partition_sizes = [
        n for _, n in scored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert max(partition_sizes) - min(partition_sizes) <= 1
