"""Compare the distributed exact tree with a brute-force reference that uses exact arithmetic."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.functions.statistics import MEDIAN_STATISTICS, SPREAD_STATISTICS
from shelfcast.queries import forecasts, sql_parts
from shelfcast.schema import DEMAND, ID_COLUMNS
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    brute_force_tree,
    predict_with_tree,
    run_queries,
    run_sql,
)


@cache
def expected_nodes(folder, statistics, max_depth=None) -> list[dict]:
    training_data = run_sql(
        folder,
        sql_parts.target_encoding_sql(sql_parts.LABELLED_HISTORY, DEMAND, statistics),
    )
    labels, *features = training_data.columns
    tree = brute_force_tree(
        np.array(features).T, labels.to_pylist(), max_depth=max_depth
    )
    return [
        {
            "node_path": path,
            "split_feature": (
                None
                if feature_index is None
                else training_data.column_names[feature_index + 1]
            ),
            "threshold": threshold,
            "n_rows": n_rows,
            "mean_demand": mean,
            "fall": float(gain),
        }
        for path, (feature_index, threshold, n_rows, mean, gain) in tree.items()
    ]


def expected_segments(folder) -> pa.Table:
    return pa.Table.from_pylist(
        expected_nodes(folder, MEDIAN_STATISTICS, max_depth=5)
    ).drop_columns("fall")


def expected_forecast(folder) -> pa.Table:
    requests = run_sql(
        folder,
        sql_parts.target_encoding_sql("demand_requests", "id", SPREAD_STATISTICS),
    )
    predictions = predict_with_tree(expected_nodes(folder, SPREAD_STATISTICS), requests)
    return pa.table({"id": requests["id"], DEMAND: predictions})


def expected_importances(folder) -> pa.Table:
    gains = {
        f"{key}_{statistic}": 0.0
        for key in ID_COLUMNS
        for statistic in SPREAD_STATISTICS
    }
    for node in expected_nodes(folder, SPREAD_STATISTICS):
        if node["split_feature"]:
            gains[node["split_feature"]] += node["fall"]
    ranked_features = sorted(gains, key=lambda feature: (-gains[feature], feature))
    importances = [gains[feature] / sum(gains.values()) for feature in ranked_features]
    return pa.table(
        {
            "feature": ranked_features,
            "importance": importances,
            "importance_rank": range(1, 21),
        }
    )


EXPECTED_BY_QUERY = {
    forecasts.exact_tree_segments: expected_segments,
    forecasts.full_depth_exact_tree_forecast: expected_forecast,
    forecasts.exact_tree_feature_importances: expected_importances,
}


def check_queries(spark, folder):
    for query, future in run_queries(spark, folder, EXPECTED_BY_QUERY).items():
        assert_same_rows(future.result(), EXPECTED_BY_QUERY[query](folder))


def create_history_df(spark, rows):
    """Build a history DataFrame from (client, demand) pairs, using the client ID in every ID column."""
    history_rows = [
        (i, 3, *[client_id] * 5, 0, 0, demand)
        for i, (client_id, demand) in enumerate(rows)
    ]
    return spark.createDataFrame(
        odd_tables.table(history_rows, odd_tables.HISTORY_SCHEMA)
    )


def test_matches_reference_on_sample_tables(spark, small_dir):
    check_queries(spark, small_dir)


def test_matches_reference_on_edge_cases_with_large_data_plans(
    spark, odd_dir, large_data_plans
):
    check_queries(spark, odd_dir)
