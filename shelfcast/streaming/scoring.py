"""Streaming sinks that encode or score requests with a previously fitted model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.forecaster import Forecaster, Recipe
from shelfcast.operators.encoding import (
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.state.commits import ModelStore
from shelfcast.state.tables import AppendTable
from shelfcast.streaming.sink import StreamSink


class AppendSink(StreamSink):
    """Applies ``transform`` to each micro-batch and appends the result to a table.

    Lookups run per batch rather than as stream-static joins, so each batch's hot keys get salted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root)
        self._transform = transform
        self._rows = AppendTable(spark, f"{root}/rows")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.append(batch_id, self._transform(batch_df))

    def read(self) -> DataFrame:
        return self._rows.read()


def encoding_sink(
    root: str, encoder: QuantileTargetEncoder, history_df: DataFrame
) -> AppendSink:
    """Create a sink that encodes requests. The encoder is fitted and saved once, then reused."""
    spark = history_df.sparkSession
    store = ModelStore(spark, f"{root}/encoding")
    if store.is_empty():
        store.save(encoder.fit(history_df))
    return AppendSink(spark, root, store.load(QuantileTargetEncoderModel).transform)


def forecast_sink(root: str, recipe: Recipe, history_df: DataFrame) -> AppendSink:
    """Create a sink that scores requests. The forecaster is fitted and saved once, then reused."""
    spark = history_df.sparkSession
    store = ModelStore(spark, f"{root}/model")
    if store.is_empty():
        store.save(recipe.fit(history_df))
    return AppendSink(spark, root, store.load(Forecaster).forecast)
