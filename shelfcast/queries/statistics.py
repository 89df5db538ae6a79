"""Queries for exact and approximate target encoding statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import MEDIAN_STATISTICS
from shelfcast.operators.histograms import OVERALL, category_statistics
from shelfcast.operators.reshape import union_with_label
from shelfcast.plans import estimates
from shelfcast.plans.profiles import overall_statistics
from shelfcast.queries import sql_parts as sql
from shelfcast.queries.columns import (
    ASCENDING_QUANTILES,
    CATEGORY_COLUMNS,
    DECIMALS,
    statistic_columns,
)
from shelfcast.schema import DEMAND, ID_COLUMNS
from shelfcast.scratch import scratch_path
from shelfcast.sources.tables import HISTORY, REQUESTS, read_history, read_table

_SPREAD_AND_EXTREMES = ("median", "25pct", "75pct", "min", "max", "range")
_FALLBACKS = (*ASCENDING_QUANTILES, "range")


def category_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the median demand for each depot, channel, route, client and product."""
    return _compute_category_statistics(read_history(spark, sf_dir), MEDIAN_STATISTICS)


CATEGORY_MEDIANS_SQL = sql.category_statistics_sql(HISTORY, MEDIAN_STATISTICS)


def summary_stats_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the median, quartiles, minimum, maximum and range of demand for each id."""
    return _compute_category_statistics(
        read_history(spark, sf_dir), _SPREAD_AND_EXTREMES
    )


SUMMARY_STATS_SPREAD_SQL = sql.category_statistics_sql(HISTORY, _SPREAD_AND_EXTREMES)


def summary_stats_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the median, quartiles and lower and upper tail quantiles of demand for each id."""
    return _compute_category_statistics(
        read_history(spark, sf_dir), ASCENDING_QUANTILES, DECIMALS
    )


SUMMARY_STATS_QUANTILES_SQL = sql.category_statistics_sql(
    HISTORY, ASCENDING_QUANTILES, DECIMALS
)


def global_demand_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall quantiles and range of demand, used as fallbacks for unseen ids."""
    overall_stats = overall_statistics(read_history(spark, sf_dir), DEMAND, _FALLBACKS)
    return overall_stats.select("n_rows", *statistic_columns(_FALLBACKS, DECIMALS))


GLOBAL_DEMAND_STATS_SQL = (
    f"SELECT {sql.statistic_list_sql(_FALLBACKS, DECIMALS)} FROM {sql.LABELLED_HISTORY}"
)


def approx_category_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each id column in both inputs, as a cheap way to size a run."""
    cardinality_by_table = {
        table: estimates.approximate_cardinality(read_table(spark, sf_dir, table))
        for table in (HISTORY, REQUESTS)
    }
    return union_with_label("table_name", cardinality_by_table)


def approx_category_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate five demand quantiles for each id, with a rank error of at most 1%."""
    history = read_history(spark, sf_dir)
    stats_by_key = {
        key: estimates.approximate_statistics(history, key, DEMAND, ASCENDING_QUANTILES)
        for key in ID_COLUMNS
    }
    columns = statistic_columns(ASCENDING_QUANTILES)
    return union_with_label("feature", stats_by_key).select(*CATEGORY_COLUMNS, *columns)


def approx_continuous_target_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate encoding statistics and fallbacks for a continuous target (line item price)."""
    line_items = read_table(spark, sf_dir, "lineitem")
    quantiles = ("5pct", "25pct", "50pct", "75pct", "95pct")
    stats_by_key = {}
    for key in ("l_returnflag", "l_linestatus", "l_suppkey", None):
        stats_df = estimates.approximate_statistics(
            line_items, key, "l_extendedprice", quantiles
        )
        stats_by_key[key or OVERALL] = stats_df.withColumn(
            "category", F.col("category").cast("string")
        )
    columns = [F.col("range").alias("target_range"), *statistic_columns(quantiles)]
    return union_with_label("feature", stats_by_key).select(*CATEGORY_COLUMNS, *columns)


def approx_weekly_summary_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cumulative client counts and demand quantiles by week from stored sketches only."""
    sketch_store = estimates.WeeklySketchStore(spark, scratch_path(spark, "summaries"))
    sketch_store.add_rows(0, read_history(spark, sf_dir))
    return sketch_store.to_date()


def _compute_category_statistics(
    history: DataFrame, statistics: Sequence[str], decimals: int | None = None
) -> DataFrame:
    stats_df = category_statistics(history, ID_COLUMNS, DEMAND, statistics)
    return stats_df.select(*CATEGORY_COLUMNS, *statistic_columns(statistics, decimals))
