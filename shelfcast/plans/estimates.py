"""Sketch-based estimates that use fixed memory per group, regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.statistics import percent_of
from shelfcast.operators.histograms import filter_labelled
from shelfcast.operators.reshape import aggregate_to_rows
from shelfcast.operators.weeks import list_weeks
from shelfcast.schema import CLIENT, DEMAND, ID_COLUMNS, WEEK
from shelfcast.state.tables import AppendTable

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14

# The rank error of a KLL sketch of this size stays under 0.3% with 99% confidence.
_KLL_SIZE = 1000


def approximate_cardinality(
    df: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute non-null and approximate distinct counts per feature without shuffling the input."""
    specs = [
        {
            "feature": feature,
            "n_values": F.count(feature),
            "approx_categories": F.hll_sketch_estimate(_distinct_sketch(feature)),
        }
        for feature in features
    ]
    return aggregate_to_rows(df, specs)


def approximate_statistics(
    df: DataFrame, key: str | None, target: str, quantiles: Sequence[str]
) -> DataFrame:
    """Compute exact ``n_rows`` and ``range`` and approximate ``quantiles`` per value of ``key``.

    If ``key`` is None, all rows form one group with a null ``category``. Each estimate is an
    observed value of the group, with a rank error well under one percent.

    Unlike the exact statistics, this processes one key at a time. Sketching many groups makes
    Spark fall back to sort-based aggregation, which a low-cardinality key avoids when run alone.
    """
    df = filter_labelled(df, target)
    value = F.col(target).cast("double")
    grouped = df.groupBy() if key is None else df.filter(F.isnotnull(key)).groupBy(key)
    sketches = grouped.agg(
        F.count("*").alias("n_rows"),
        (F.max(value) - F.min(value)).alias("range"),
        F.kll_sketch_agg_double(value, _KLL_SIZE).alias("sketch"),
    )
    category = F.lit(None) if key is None else F.col(key)
    return sketches.filter("n_rows > 0").select(
        category.alias("category"),
        "n_rows",
        "range",
        *[_estimate_quantile("sketch", name).alias(name) for name in quantiles],
    )


class WeeklySketchStore:
    """Weekly sketches stored in one directory, updated incrementally with new and late rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._summaries = AppendTable(spark, root)

    def add_rows(self, batch_id: int, df: DataFrame) -> None:
        """Append sketches for a history batch. Batch ids must increase; a replay is a no-op."""
        self._summaries.append(batch_id, _build_weekly_sketches(df))

    def to_date(self) -> DataFrame:
        """Return cumulative labelled rows, distinct clients, and median and p95 demand per week."""
        return _merge_cumulative_sketches(self._summaries.read())


def _build_weekly_sketches(history: DataFrame) -> DataFrame:
    """Build each week's labelled row count and client and demand sketches (tens of KB per week)."""
    return (
        history.filter(F.isnotnull(WEEK))
        .groupBy(WEEK)
        .agg(
            F.count(DEMAND).alias("n_labelled"),
            _distinct_sketch(CLIENT).alias("clients"),
            F.kll_sketch_agg_double(F.col(DEMAND).cast("double"), _KLL_SIZE).alias(
                "demand"
            ),
        )
    )


def _merge_cumulative_sketches(summaries: DataFrame) -> DataFrame:
    """Merge the summaries up to each week. A week may have several, e.g. due to late rows."""
    weeks = F.lit(list_weeks(summaries)).cast(
        ArrayType(summaries.schema[WEEK].dataType)
    )
    merged = (
        summaries.withColumn(
            "upto", F.explode(F.filter(weeks, lambda week: week >= F.col(WEEK)))
        )
        .groupBy(F.col("upto").alias(WEEK))
        .agg(
            F.sum("n_labelled").alias("n_labelled"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
            F.kll_merge_agg_double("demand").alias("demand"),
        )
    )
    quantiles = {
        name: F.when(F.col("n_labelled") > 0, _estimate_quantile("demand", quantile))
        for name, quantile in (("median_demand", "median"), ("p95", "95pct"))
    }
    return merged.withColumns(quantiles).drop("demand")


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LOG2_REGISTERS)


def _estimate_quantile(sketch_col: str, quantile: str) -> Column:
    return F.kll_sketch_get_quantile_double(
        sketch_col, F.lit(percent_of(quantile) / 100)
    )
