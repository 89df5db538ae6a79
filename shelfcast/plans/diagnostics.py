"""Diagnostics for how well an encoding fitted on earlier weeks generalizes to the latest week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.encoding import NO_FALLBACK, QuantileTargetEncoder
from shelfcast.operators.histograms import has_high_cardinality
from shelfcast.operators.reshape import aggregate_to_rows
from shelfcast.operators.weeks import (
    HELD_OUT,
    mark_latest_week,
    period_medians,
    split_latest_week,
)
from shelfcast.schema import DEMAND, ID_COLUMNS

BANDS = {"p5_p95": ("5pct", "95pct"), "p25_p75": ("25pct", "75pct")}

# Round the bounds so floating-point error cannot put a demand equal to a bound outside the band.
_BOUND_DECIMALS = 6


def encoding_errors(history: DataFrame) -> DataFrame:
    """Compute the training and holdout (latest week) error of each id column's median encoding.

    A large gap between the two indicates that the encoding overfits the training data.
    """
    df = mark_latest_week(history)
    is_holdout = F.col(HELD_OUT)
    encoder = QuantileTargetEncoder(fallback=NO_FALLBACK, allowEmpty=True)
    model = encoder.fit(df.filter(~is_holdout))

    def build_error_metrics(feature: str) -> dict:
        median = F.col(f"{feature}_median")
        error = F.col(DEMAND) - F.coalesce(median, F.lit(model.overall("median")))
        return {
            "feature": feature,
            "n_holdout": F.count_if(is_holdout),
            "n_fallback": F.count_if(is_holdout & F.isnull(median)),
            "train_mae": F.avg(F.when(~is_holdout, F.abs(error))),
            "holdout_mae": F.avg(F.when(is_holdout, F.abs(error))),
            "holdout_rmse": F.sqrt(F.avg(F.when(is_holdout, error * error))),
        }

    return aggregate_to_rows(model.transform(df), map(build_error_metrics, ID_COLUMNS))


def band_coverage(history: DataFrame) -> DataFrame:
    """Count latest-week rows with demand below, inside or above each band, per id column."""
    training, holdout = split_latest_week(history)
    bounds = [bound for band in BANDS.values() for bound in band]
    encoder = QuantileTargetEncoder(
        statistics=bounds, decimals=_BOUND_DECIMALS, allowEmpty=True
    )
    encoded = encoder.fit(training).transform(holdout)

    def build_band_counts(feature: str, band: str) -> dict:
        lower, upper = (F.col(f"{feature}_{bound}") for bound in BANDS[band])
        return {
            "feature": feature,
            "band": band,
            "n_below": F.count_if(F.col(DEMAND) < lower),
            "n_inside": F.count_if(F.col(DEMAND).between(lower, upper)),
            "n_above": F.count_if(F.col(DEMAND) > upper),
        }

    specs = [
        build_band_counts(feature, band) for feature in ID_COLUMNS for band in BANDS
    ]
    coverage = F.expr("try_divide(n_inside, n_below + n_inside + n_above)")
    return aggregate_to_rows(encoded, specs).withColumn("coverage", coverage)


def median_drift(history: DataFrame) -> DataFrame:
    """Compute the change in median demand for ids present both in and before the latest week."""
    df = mark_latest_week(history)
    periods = {"earlier": ~F.col(HELD_OUT), "latest": F.col(HELD_OUT)}
    return (
        period_medians(
            df, ID_COLUMNS, periods, many_values=has_high_cardinality(df, DEMAND)
        )
        .withColumn("median_shift", F.col("median_latest") - F.col("median_earlier"))
        .filter("n_earlier > 0 AND n_latest > 0")
    )
