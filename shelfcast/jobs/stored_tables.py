"""Jobs on Parquet tables: training, batch scoring, forecast evaluation and merging revisions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.forecaster import Forecaster, Recipe
from shelfcast.plans.accuracy import forecast_accuracy
from shelfcast.scratch import releases_scratch
from shelfcast.sources.outputs import (
    read_predictions,
    require_separate,
    write_predictions,
    write_table,
)
from shelfcast.state.commits import ModelStore
from shelfcast.state.encodings import EncodingStatisticsStore
from shelfcast.state.history import StoredHistory


@releases_scratch
def train(
    spark: SparkSession, recipe: Recipe, history_path: str, model_path: str
) -> None:
    """Fit ``recipe`` and save the encoding, fallbacks, feature order and regressor together."""
    require_separate(spark, model_path, history_path)
    ModelStore(spark, model_path).save(recipe.fit(spark.read.parquet(history_path)))


@releases_scratch
def score(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output_path: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write and return predictions from the latest saved model, without reading the history."""
    require_separate(spark, output_path, model_path, requests_path)
    forecaster = ModelStore(spark, model_path).load(Forecaster)
    predictions = forecaster.forecast(spark.read.parquet(requests_path))
    write_predictions(predictions, output_path, single_file=single_file)
    return read_predictions(spark, output_path)


def train_and_score(
    spark: SparkSession,
    recipe: Recipe,
    history_path: str,
    requests_path: str,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Train if no saved model exists, then score. A run stopped after training resumes scoring."""
    if ModelStore(spark, model_path).is_empty():
        train(spark, recipe, history_path, model_path)
    return score(spark, model_path, requests_path, output_path)


@releases_scratch
def review_forecast(
    spark: SparkSession, predictions_path: str, actuals_path: str, output_path: str
) -> DataFrame:
    """Evaluate a prediction file against actual sales, then write and return the error report."""
    require_separate(spark, output_path, predictions_path, actuals_path)
    predictions = read_predictions(spark, predictions_path)
    report = forecast_accuracy(predictions, spark.read.parquet(actuals_path))
    return write_table(report, output_path)


@releases_scratch
def merge_revisions(
    spark: SparkSession, history_path: str, revisions_path: str, store_path: str
) -> StoredHistory:
    """Merge revisions into the history under ``store_path``, creating it on the first run."""
    history = _open_history(spark, history_path, revisions_path, store_path)
    history.merge(spark.read.parquet(revisions_path))
    history.compact()
    return history


@releases_scratch
def refresh_statistics(
    spark: SparkSession, history_path: str, revisions_path: str, store_path: str
) -> EncodingStatisticsStore:
    """Merge revisions and update the encoding statistics stored alongside the history."""
    statistics_store = EncodingStatisticsStore(spark, f"{store_path}/statistics")
    statistics_store.follow(
        _open_history(spark, history_path, revisions_path, store_path)
    )
    statistics_store.follow(
        merge_revisions(spark, history_path, revisions_path, store_path)
    )
    return statistics_store


def _open_history(
    spark: SparkSession, history_path: str, revisions_path: str, store_path: str
) -> StoredHistory:
    require_separate(spark, store_path, history_path, revisions_path)
    return StoredHistory(spark, f"{store_path}/history").create(
        spark.read.parquet(history_path)
    )
