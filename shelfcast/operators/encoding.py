"""Target encoding that maps each id to order statistics of its target values."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.statistics import MEDIAN_STATISTICS, percent_of
from shelfcast.operators.histograms import category_statistics
from shelfcast.operators.lookup import CategoryTable
from shelfcast.schema import DEMAND, ID_COLUMNS
from shelfcast.scratch import materialize

# Fallback strategies for null or unseen ids.
# Use the same statistic computed over all training rows.
MATCHED_FALLBACK = "matched"
# As above, but use the overall 5th percentile for every percentile except the median.
LOW_TAIL_FALLBACK = "low_tail"
# Leave the encoded values null.
NO_FALLBACK = "none"

_LOW_TAIL_STATISTIC = "5pct"


class _EncoderParams(HasInputCols, HasLabelCol):
    statistics = Param(
        Params._dummy(),
        "statistics",
        "statistics per id, in output order: median, <percent>pct, min, max or range",
        TypeConverters.toListString,
    )
    fallback = Param(
        Params._dummy(),
        "fallback",
        "what null and unseen ids get: matched, low_tail or none",
        TypeConverters.toString,
    )
    decimals = Param(
        Params._dummy(),
        "decimals",
        "decimal places of the output; unset leaves the values as they are",
        TypeConverters.toInt,
    )
    allowEmpty = Param(
        Params._dummy(),
        "allowEmpty",
        "whether a fit without labelled rows encodes everything as null instead of failing",
        TypeConverters.toBoolean,
    )

    def getStatistics(self) -> list[str]:
        return self.getOrDefault(self.statistics)

    def getFallback(self) -> str:
        return self.getOrDefault(self.fallback)

    def getOutputCols(self) -> list[str]:
        """Return the ``<id>_<statistic>`` column names, ordered by id and then by statistic."""
        return [
            f"{key}_{name}"
            for key in self.getInputCols()
            for name in self.getStatistics()
        ]

    def _check_fallback(self) -> None:
        fallback = self.getFallback()
        if fallback not in (MATCHED_FALLBACK, LOW_TAIL_FALLBACK, NO_FALLBACK):
            raise ValueError(
                f"Unknown fallback {fallback!r}: use matched, low_tail or none."
            )
        if (
            fallback == LOW_TAIL_FALLBACK
            and _LOW_TAIL_STATISTIC not in self.getStatistics()
        ):
            raise ValueError(
                f"The low_tail fallback needs the statistic {_LOW_TAIL_STATISTIC}."
            )


class QuantileTargetEncoder(
    Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator that computes exact ``labelCol`` statistics per category in ``inputCols``.

    Keys may be of any groupable type and the label of any numeric type. Rows whose label is null,
    NaN or infinite are ignored. No smoothing or out-of-fold encoding is applied, so an id seen once
    is encoded as its own label.

    A single pass computes both the per-key statistics and the overall ones used as fallbacks.
    """

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = ID_COLUMNS,
        labelCol: str = DEMAND,
        statistics: Sequence[str] = MEDIAN_STATISTICS,
        fallback: str = MATCHED_FALLBACK,
        decimals: int | None = None,
        allowEmpty: bool = False,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            labelCol=labelCol,
            statistics=list(statistics),
            fallback=fallback,
            allowEmpty=allowEmpty,
        )
        if decimals is not None:
            self._set(decimals=decimals)

    def _fit(self, dataset: DataFrame) -> "QuantileTargetEncoderModel":
        self._check_fallback()
        keys = self.getInputCols()
        label_col = self.getLabelCol()
        stats_df = category_statistics(
            dataset, keys, label_col, self.getStatistics(), overall=True
        )
        return self.from_statistics(stats_df)

    def from_statistics(self, stats_df: DataFrame) -> "QuantileTargetEncoderModel":
        """Build a model from precomputed statistics that match the schema of its ``table``."""
        model = QuantileTargetEncoderModel(
            materialize(stats_df, "encoding"), self.getInputCols()
        )
        if model.n_rows == 0 and not self.getOrDefault(self.allowEmpty):
            raise NoTrainingRowsError(self.getLabelCol())
        return self._copyValues(model)


class QuantileTargetEncoderModel(Model, _EncoderParams, MLReadable, MLWritable):
    """A fitted encoder. ``transform`` keeps all rows and columns and appends the output columns.

    The statistics are kept in a DataFrame because the number of clients grows with the data.
    """

    def __init__(self, stats_df: DataFrame, keys: Sequence[str]):
        super().__init__()
        self._categories = CategoryTable(stats_df, keys)
        overall_rows = stats_df.filter(F.col("category").isNull()).collect()
        self._overall = overall_rows[0].asDict() if overall_rows else {}

    @property
    def table(self) -> DataFrame:
        """``n_rows`` and statistics by ``feature`` and ``category`` (null for the overall row)."""
        return self._categories.table

    @property
    def n_rows(self) -> int:
        """The number of labelled rows that the encoder was fitted on."""
        return self._overall.get("n_rows", 0)

    def overall(self, statistic: str) -> float | None:
        """Return the fitted value of ``statistic`` over all labelled rows."""
        return self._overall.get(statistic)

    def fallback_value(self, statistic: str) -> float | None:
        """Return the value of ``statistic`` to use for null and unseen ids."""
        if self.getFallback() == NO_FALLBACK:
            return None
        if self.getFallback() == LOW_TAIL_FALLBACK and percent_of(statistic) not in (
            None,
            50,
        ):
            return self.overall(_LOW_TAIL_STATISTIC)
        return self.overall(statistic)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_fallback()
        statistics = self.getStatistics()
        stat_cols = {name: F.col(name).cast("double") for name in statistics}
        fallbacks = {name: self.fallback_value(name) for name in statistics}
        fallbacks = {
            name: float(value) for name, value in fallbacks.items() if value is not None
        }
        if self.isDefined(self.decimals):
            # Rounding the lookup table is much cheaper than rounding every encoded row.
            decimals = self.getOrDefault(self.decimals)
            stat_cols = {
                name: F.round(column, decimals) for name, column in stat_cols.items()
            }
            fallbacks = {
                name: round(value, decimals) for name, value in fallbacks.items()
            }
        return self._categories.attach(dataset, stat_cols).fillna(
            {
                f"{key}_{name}": value
                for key in self.getInputCols()
                for name, value in fallbacks.items()
            }
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    """Writes the params as ML metadata, and the statistics and fallbacks as Parquet."""

    def __init__(self, model: QuantileTargetEncoderModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        # Metadata is read first, so write it last to prevent loading a partially written model.
        self._model.table.write.parquet(f"{path}/statistics")
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> QuantileTargetEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stats_df = self.sparkSession.read.parquet(f"{path}/statistics")
        model = QuantileTargetEncoderModel(stats_df, metadata["paramMap"]["inputCols"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def preview(
    encoding: QuantileTargetEncoderModel,
    df: DataFrame,
    sort_cols: Sequence[str],
    n_rows: int = 10,
) -> DataFrame:
    """Encode the first ``n_rows`` rows by ``sort_cols``, applying the limit before the lookup."""
    first_rows = df.orderBy(*sort_cols).limit(n_rows)
    return encoding.transform(first_rows).orderBy(*sort_cols)
