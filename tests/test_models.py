"""Test that fitted models are consistent with their training data and beat a constant baseline."""

import math
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pytest

from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.statistics import MEDIAN_STATISTICS, SPREAD_STATISTICS
from shelfcast.models.forecaster import RECIPES, TREE
from shelfcast.queries import forecasts, sql_parts
from shelfcast.schema import DEMAND, HISTORY_FIELDS, ID_FIELDS
from shelfcast.sources.tables import read_history, read_requests
from tests.support import (
    assert_same_rows,
    configured,
    predict_with_tree,
    route_rows_to_nodes,
    collect_sorted_rows,
    run_sql,
)

STORED_TABLES = ("demand_history", "demand_requests")
RAW_CSV_SQL = (
    sql_parts.csv_records_sql("history_csv", HISTORY_FIELDS),
    sql_parts.csv_records_sql("request_csv", ID_FIELDS),
)


@contextmanager
def cluster_of(spark, n_cores):
    """Temporarily set default parallelism and shuffle partitions to simulate ``n_cores`` cores."""
    spark_conf = spark._jsc.sc().conf()
    spark_conf.set("spark.default.parallelism", str(n_cores))
    try:
        with configured(spark, {"spark.sql.shuffle.partitions": n_cores}):
            assert spark.sparkContext.defaultParallelism == n_cores
            yield
    finally:
        spark_conf.remove("spark.default.parallelism")


def training_matrix(folder, statistics):
    return run_sql(
        folder,
        sql_parts.target_encoding_sql(sql_parts.LABELLED_HISTORY, DEMAND, statistics),
    )


@pytest.fixture(scope="module")
def tree(spark, small_dir):
    return TREE.fit(read_history(spark, small_dir))


def test_tree_node_statistics_match_training_rows(spark, small_dir):
    nodes = forecasts.decision_tree_fit(spark, small_dir).toArrow().to_pylist()
    training_data = training_matrix(small_dir, SPREAD_STATISTICS)
    labels = training_data[DEMAND].to_numpy()
    rows_by_node = route_rows_to_nodes(nodes, training_data)
    assert sorted(rows_by_node) == sorted(node["node_path"] for node in nodes)
    leaf_sse = 0
    for node in nodes:
        node_labels = labels[rows_by_node[node["node_path"]]]
        assert node["n_rows"] == len(node_labels) >= 10
        assert node["mean_demand"] == pytest.approx(node_labels.mean(), rel=1e-9)
        leaf_sse += (
            node_labels.var() * len(node_labels) if node["split_feature"] is None else 0
        )
    assert min(node["n_rows"] for node in nodes) == 10
    assert leaf_sse <= 0.4 * labels.var() * len(labels)


def test_forest_has_fifty_distinct_bootstrapped_trees(spark, small_dir):
    nodes = (
        forecasts.random_forest_fit(spark, small_dir)
        .toArrow()
        .sort_by("tree_no")
        .to_pylist()
    )
    trees = {
        tree_no: list(tree_nodes)
        for tree_no, tree_nodes in groupby(nodes, key=lambda node: node["tree_no"])
    }
    training_data = training_matrix(small_dir, MEDIAN_STATISTICS)
    labels = training_data[DEMAND].to_numpy()
    assert list(trees) == list(range(50))
    for tree_nodes in trees.values():
        sample_counts = {node["node_path"]: node["n_rows"] for node in tree_nodes}
        assert sample_counts["T"] == pytest.approx(
            len(labels), abs=6 * math.sqrt(len(labels))
        )
        assert min(sample_counts.values()) >= 10
        for path in (node["node_path"] for node in tree_nodes if node["split_feature"]):
            assert (
                sample_counts[path]
                == sample_counts[path + "L"] + sample_counts[path + "R"]
            )
    tree_predictions = np.array(
        [predict_with_tree(tree_nodes, training_data) for tree_nodes in trees.values()]
    )
    assert len(np.unique(tree_predictions.sum(axis=1))) == 50
    assert np.mean((tree_predictions.mean(axis=0) - labels) ** 2) < 0.5 * labels.var()


@pytest.mark.parametrize(
    ("query", "n_features", "share"),
    [
        (forecasts.tree_feature_importances, 20, 0.75),
        (forecasts.forest_feature_importances, 5, 0.7),
    ],
)
def test_client_and_product_dominate_feature_importances(
    spark, medium_dir, query, n_features, share
):
    importances = collect_sorted_rows(query(spark, medium_dir), "importance_rank")
    assert [rank for _, _, rank in importances] == list(range(1, n_features + 1))
    assert importances == sorted(importances, key=lambda row: (-row[1], row[0]))
    assert sum(row[1] for row in importances) == pytest.approx(1)
    assert (
        sum(row[1] for row in importances if row[0].startswith(("cliente", "producto")))
        > share
    )


@pytest.mark.parametrize("name", ["tree", "forest"])
def test_fit_is_independent_of_parallelism_and_partitioning(spark, medium_dir, name):
    history_df = read_history(spark, medium_dir)
    requests_df = read_requests(spark, medium_dir)
    results = []
    for n_cores, training_df in ((2, history_df), (3, history_df.repartition(5))):
        with cluster_of(spark, n_cores):
            results.append(
                RECIPES[name].fit(training_df).forecast(requests_df).toArrow()
            )
    assert_same_rows(*results)


@pytest.mark.parametrize("name", ["tree", "quantile_tree", "boosted"])
def test_predicts_mean_when_too_few_rows_to_split(tiny_history, tiny_requests, name):
    predictions = collect_sorted_rows(
        RECIPES[name].fit(tiny_history).forecast(tiny_requests)
    )
    assert predictions == [(i, pytest.approx(8.875)) for i in range(5)]


@pytest.mark.parametrize("name", ["tree", "forest"])
def test_fit_accepts_single_row_and_rejects_empty_input(
    tiny_history, tiny_requests, name
):
    forecaster = RECIPES[name].fit(tiny_history.filter("row_id = 3"))
    assert collect_sorted_rows(forecaster.forecast(tiny_requests)) == [
        (i, 10) for i in range(5)
    ]
    with pytest.raises(NoTrainingRowsError):
        RECIPES[name].fit(tiny_history.limit(0))
