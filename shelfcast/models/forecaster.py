"""Training recipes that pair an encoder with a learner, and the fitted forecasters they produce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.statistics import (
    MEDIAN_STATISTICS,
    QUANTILE_STATISTICS,
    SPREAD_STATISTICS,
)
from shelfcast.models.learners import PREDICTION, BoostedTrees, Forest, Tree
from shelfcast.operators.encoding import (
    LOW_TAIL_FALLBACK,
    MATCHED_FALLBACK,
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.schema import DEMAND, REQUEST_ID, ROW_ID


class Forecaster:
    """A fitted ``PipelineModel`` consisting of a target encoder, vector assembler and regressor.

    Training noise is not part of the pipeline, so scoring always uses noise-free features.
    """

    def __init__(self, model: PipelineModel):
        self.model = model

    @property
    def encoding(self) -> QuantileTargetEncoderModel:
        return self.model.stages[0]

    @property
    def spark(self) -> SparkSession:
        return self.encoding.table.sparkSession

    @property
    def features(self) -> list[str]:
        return self.model.stages[1].getInputCols()

    @property
    def regressor(self) -> Model:
        return self.model.stages[2]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append a ``prediction`` column to ``df``, without rounding or clipping."""
        return self.model.transform(df).select(*df.columns, PREDICTION)

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Return the id and predicted demand for each request."""
        return (
            self.transform(requests)
            .select(REQUEST_ID, PREDICTION)
            .toDF(REQUEST_ID, DEMAND)
        )

    def save(self, path: str) -> None:
        self.model.save(path)

    @classmethod
    def load(cls, path: str) -> "Forecaster":
        return cls(PipelineModel.load(path))


@dataclass(frozen=True)
class Recipe:
    """Training configuration: encoding statistics, learner and fallback for unseen ids."""

    statistics: Sequence[str]
    learner: Tree | Forest
    fallback: str = MATCHED_FALLBACK

    def encoder(self) -> QuantileTargetEncoder:
        return QuantileTargetEncoder(statistics=self.statistics, fallback=self.fallback)

    def fit(self, history: DataFrame, row_key: Sequence[str] = (ROW_ID,)) -> Forecaster:
        """Fit the encoder and the learner on the labelled rows. ``row_key`` identifies a row."""
        return self.fit_with(self.encoder().fit(history), history, row_key)

    def fit_with(
        self,
        encoding: QuantileTargetEncoderModel,
        history: DataFrame,
        row_key: Sequence[str] = (ROW_ID,),
    ) -> Forecaster:
        """Fit only the learner. ``encoding`` must include all of this recipe's statistics."""
        encoding = encoding.copy(
            {
                encoding.statistics: list(self.statistics),
                encoding.fallback: self.fallback,
            }
        )
        examples = self.learner.examples(history, encoding, row_key)
        learner_model = self.learner.fit(
            examples, encoding.getOutputCols(), encoding.n_rows
        )
        return Forecaster(PipelineModel([encoding, *learner_model.stages]))


TREE = Recipe(SPREAD_STATISTICS, Tree())
FOREST = Recipe(MEDIAN_STATISTICS, Forest())
QUANTILE_TREE = Recipe(QUANTILE_STATISTICS, Tree(), LOW_TAIL_FALLBACK)
BOOSTED = Recipe(QUANTILE_STATISTICS, BoostedTrees())

RECIPES = {
    "tree": TREE,
    "forest": FOREST,
    "quantile_tree": QUANTILE_TREE,
    "boosted": BOOSTED,
}
