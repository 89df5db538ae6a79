"""Median backoff forecast, used as the baseline for the tree models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.statistics import MEDIAN_STATISTICS
from shelfcast.operators.histograms import (
    OVERALL,
    has_high_cardinality,
    filter_labelled,
    order_statistics,
)
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.schema import CLIENT, DEMAND, PRODUCT, REQUEST_ID
from shelfcast.scratch import materialize

# Grouping levels in fallback order, from most to least specific.
BACKOFF_LEVELS = {
    "client_product": (CLIENT, PRODUCT),
    "product": (PRODUCT,),
    "client": (CLIENT,),
}


def backoff_forecast(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict each request using the most specific median demand available.

    ``basis`` names the backoff level used, and ``n_support`` is the matched group's row count.
    """
    medians = materialize(_backoff_medians(history), "backoff")
    overall = _filter_to_level(medians, ()).first()
    if overall is None:
        raise NoTrainingRowsError(DEMAND)

    lookups, candidates = [], []
    for basis, keys in BACKOFF_LEVELS.items():
        median = f"{basis}_median"
        n_rows = f"{basis}_rows"
        lookups.append(
            Lookup.measure(
                _filter_to_level(medians, keys).toDF(*keys, median, n_rows), keys
            )
        )
        candidates.append(
            F.when(
                F.isnotnull(median),
                _prediction_struct(F.col(median), basis, F.col(n_rows)),
            )
        )
    candidates.append(
        _prediction_struct(F.lit(overall["median"]), OVERALL, F.lit(overall["n_rows"]))
    )
    return (
        attach(requests.select(REQUEST_ID, CLIENT, PRODUCT), lookups)
        .select(REQUEST_ID, F.coalesce(*candidates).alias("answer"))
        .select(REQUEST_ID, "answer.*")
    )


def _filter_to_level(medians: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the medians grouped by exactly ``keys``."""
    for key in (CLIENT, PRODUCT):
        medians = medians.filter(F.isnotnull(key) if key in keys else F.isnull(key))
    return medians.select(*keys, "median", "n_rows")


def _prediction_struct(median: Column, basis: str, n_rows: Column) -> Column:
    return F.struct(
        median.alias(DEMAND), F.lit(basis).alias("basis"), n_rows.alias("n_support")
    )


def _backoff_medians(history: DataFrame) -> DataFrame:
    """Compute medians per backoff level and overall. A null id always marks a rolled-up column."""
    df = filter_labelled(history, DEMAND).withColumnRenamed(DEMAND, "value")
    grouping_sets = [[*keys, "value"] for keys in (*BACKOFF_LEVELS.values(), ())]
    has_valid_keys = F.lit(True)
    for key in (CLIENT, PRODUCT):
        has_valid_keys &= F.isnotnull(key) | (F.grouping(key) == 1)
    counts = (
        df.groupingSets(grouping_sets, CLIENT, PRODUCT, "value")
        .agg(F.count("*").alias("n"), has_valid_keys.alias("is_real"))
        .filter("is_real")
    )
    many_values = has_high_cardinality(df, "value")
    return order_statistics(
        counts, [CLIENT, PRODUCT], MEDIAN_STATISTICS, many_values=many_values
    )
