"""Accuracy metrics comparing delivered predictions with actual demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import DuplicatePredictionError
from shelfcast.operators.histograms import (
    OVERALL,
    aggregate_categories,
    filter_labelled,
)
from shelfcast.schema import DEMAND, ID_COLUMNS, REQUEST_ID, ROW_ID
from shelfcast.scratch import materialize


def forecast_accuracy(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error metrics per value of each id column (including null) and ``overall``.

    Predictions are joined to actuals on ``id`` = ``row_id``. ``n_actual`` counts the labelled rows
    and ``n_matched`` those that also have a prediction. ``bias`` (prediction minus demand), ``mae``
    and ``rmse`` cover the matched rows. Duplicate ids raise ``DuplicatePredictionError``.
    """
    predictions_by_id = predictions.groupBy(F.col(REQUEST_ID).alias(ROW_ID)).agg(
        F.max(DEMAND).alias("predicted"), F.count(REQUEST_ID).alias("n_predictions")
    )
    predictions_by_id = materialize(predictions_by_id, "predictions")
    (duplicate_id,) = (
        predictions_by_id.filter("n_predictions > 1").agg(F.min(ROW_ID)).first()
    )
    if duplicate_id is not None:
        raise DuplicatePredictionError(duplicate_id)

    error = F.col("predicted") - F.col(DEMAND)
    sums = {
        "n_actual": F.count("*"),
        "n_matched": F.count(error),
        "signed": F.sum(error),
        "absolute": F.sum(F.abs(error)),
        "squared": F.sum(error * error),
    }
    df = filter_labelled(actuals, DEMAND).select(ROW_ID, *ID_COLUMNS, DEMAND)
    df = df.join(predictions_by_id, ROW_ID, "left")
    aggregates = [expr.alias(name) for name, expr in sums.items()]
    totals = materialize(
        aggregate_categories(df, ID_COLUMNS, aggregates, keep_null=True), "errors"
    )
    overall = totals.filter(F.col("feature") == ID_COLUMNS[0]).agg(
        F.lit(OVERALL), F.lit(None), *[F.zeroifnull(F.sum(name)) for name in sums]
    )
    return totals.union(overall).selectExpr(
        "feature",
        "category",
        "n_actual",
        "n_matched",
        "try_divide(signed, n_matched) AS bias",
        "try_divide(absolute, n_matched) AS mae",
        "sqrt(try_divide(squared, n_matched)) AS rmse",
    )
