"""Queries that forecast demand for the stored requests and inspect the fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import MEDIAN_STATISTICS
from shelfcast.jobs.stored_tables import train_and_score
from shelfcast.models.exact_tree import EXACT_TREE, SEGMENTS
from shelfcast.models.forecaster import BOOSTED, FOREST, QUANTILE_TREE, TREE
from shelfcast.models.inspection import feature_importances, tree_nodes
from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.plans.baseline import backoff_forecast
from shelfcast.queries import sql_parts as sql
from shelfcast.schema import DEMAND, PRODUCT
from shelfcast.scratch import materialize, scratch_path
from shelfcast.sources.outputs import (
    read_predictions,
    read_predictions_in_order,
    write_predictions,
)
from shelfcast.sources.tables import (
    HISTORY,
    REQUESTS,
    read_history,
    read_requests,
    table_path,
)


def prediction_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each request's product median to prediction files and read them back in file order."""
    encoder = QuantileTargetEncoder(inputCols=[PRODUCT], allowEmpty=True)
    encoded = encoder.fit(read_history(spark, sf_dir)).transform(
        read_requests(spark, sf_dir)
    )
    path = scratch_path(spark, "predictions")
    write_predictions(encoded.withColumn(DEMAND, F.col(f"{PRODUCT}_median")), path)
    return read_predictions_in_order(spark, path)


PREDICTION_CSV_SINK_SQL = f"""
SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, id, producto_id_median AS demanda_uni_equil
FROM ({sql.target_encoding_sql(REQUESTS, "id", MEDIAN_STATISTICS, keys=[PRODUCT])})"""


def median_backoff_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return baseline predictions that use the most specific median available."""
    forecast = backoff_forecast(
        read_history(spark, sf_dir), read_requests(spark, sf_dir)
    )
    forecast = materialize(forecast, "forecast")
    write_predictions(forecast, scratch_path(spark, "predictions"))
    return forecast


MEDIAN_BACKOFF_FORECAST_SQL = f"""
WITH medians AS (
    SELECT grouping(cliente_id, producto_id) AS level, cliente_id, producto_id,
           ['client_product', 'client', 'product', 'overall'][level + 1] AS basis,
           {{'median': {sql.statistic_sql("median")}, 'basis': basis, 'n': count(*)}} AS answer
    FROM {sql.LABELLED_HISTORY} GROUP BY CUBE (cliente_id, producto_id)
)
SELECT id, answer.median AS demanda_uni_equil, answer.basis AS basis, answer.n AS n_support
FROM (
    SELECT id, coalesce(
        pair.answer, product.answer, client.answer, (SELECT answer FROM medians WHERE level = 3)
    ) AS answer
    FROM demand_requests r
    LEFT JOIN medians pair
        ON pair.level = 0 AND pair.cliente_id = r.cliente_id AND pair.producto_id = r.producto_id
    LEFT JOIN medians product ON product.level = 2 AND product.producto_id = r.producto_id
    LEFT JOIN medians client ON client.level = 1 AND client.cliente_id = r.cliente_id
)"""


def quantile_tree_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back predictions from a regression tree on the 25 quantile features."""
    forecaster = QUANTILE_TREE.fit(read_history(spark, sf_dir))
    return _round_trip_predictions(forecaster.forecast(read_requests(spark, sf_dir)))


def boosted_quantile_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back predictions from boosted trees on the 25 quantile features."""
    forecaster = BOOSTED.fit(read_history(spark, sf_dir))
    return _round_trip_predictions(forecaster.forecast(read_requests(spark, sf_dir)))


def saved_model_batch_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a fitted forest with its encoding, then write its batch predictions."""
    input_paths = table_path(sf_dir, HISTORY), table_path(sf_dir, REQUESTS)
    output_paths = scratch_path(spark, "model"), scratch_path(spark, "predictions")
    return train_and_score(spark, FOREST, *input_paths, *output_paths)


def full_depth_exact_tree_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict demand from the 20 features using a tree with exact splits and no depth limit."""
    return EXACT_TREE.fit(read_history(spark, sf_dir)).forecast(
        read_requests(spark, sf_dir)
    )


def decision_tree_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regression tree on the full history and return its nodes."""
    return tree_nodes(TREE.fit(read_history(spark, sf_dir))).drop("tree_no")


def random_forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 50-tree random forest on the full history and return its nodes."""
    return tree_nodes(FOREST.fit(read_history(spark, sf_dir)))


def exact_tree_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 32 interpretable demand segments from a depth-5 exact tree on the five medians."""
    return SEGMENTS.fit(read_history(spark, sf_dir)).nodes()


def tree_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 20 features by importance in the regression tree."""
    return feature_importances(TREE.fit(read_history(spark, sf_dir)))


def forest_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the five median-encoded ids by importance in the forest."""
    return feature_importances(FOREST.fit(read_history(spark, sf_dir)))


def exact_tree_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 20 features by importance in the exact tree with no depth limit."""
    return EXACT_TREE.fit(read_history(spark, sf_dir)).feature_importances()


def _round_trip_predictions(predictions: DataFrame) -> DataFrame:
    path = scratch_path(predictions.sparkSession, "predictions")
    write_predictions(predictions, path)
    return read_predictions(predictions.sparkSession, path)
