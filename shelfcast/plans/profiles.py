"""Sales history profiling: grouped medians and column statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.statistics import (
    MEDIAN_STATISTICS,
    deviation_from_median,
    order_statistic,
)
from shelfcast.operators.histograms import (
    CATEGORY_KEYS,
    OVERALL,
    aggregate_ranked,
    category_counts,
    category_statistics,
    has_high_cardinality,
    order_statistics,
)
from shelfcast.operators.reshape import aggregate_to_rows, pad_groups
from shelfcast.schema import CHANNEL, DEMAND, ID_COLUMNS, MEASURES, MEDIAN_NAMES, WEEK
from shelfcast.scratch import materialize

CHART_DIMENSIONS = (WEEK, CHANNEL)

# Indexed by grouping_id() over (week, channel).
_GRAINS = ("week_channel", "week", "channel", "all")


def compute_measure_medians(
    counts: DataFrame, keys: Sequence[str], *, many_values: bool
) -> DataFrame:
    """Compute ``n_rows`` and each measure's median per group from counts by keys and measures."""
    medians = [
        order_statistic("median", name).alias(MEDIAN_NAMES[name]) for name in MEASURES
    ]
    return _aggregate_measures(
        counts, keys, [F.sum("n").alias("n_rows"), *medians], many_values
    )


def category_profile(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count and median sales, returns and demand per category, including null."""
    counts = category_counts(history, features, MEASURES, keep_null=True)
    many_values = has_high_cardinality(history, *MEASURES)
    medians = compute_measure_medians(counts, CATEGORY_KEYS, many_values=many_values)
    return medians.select("feature", "category", "n_rows", *MEDIAN_NAMES.values())


def median_series(history: DataFrame, dimension: str, measure: str) -> DataFrame:
    """Return the median of ``measure`` grouped by ``dimension``, as a bar chart series."""
    counts = history.groupBy(dimension, F.col(measure).alias("value")).agg(
        F.count("*").alias("n")
    )
    many_values = has_high_cardinality(history, measure)
    medians = order_statistics(
        counts, [dimension], MEDIAN_STATISTICS, many_values=many_values
    )
    return medians.select(dimension, F.col("median").alias(MEDIAN_NAMES[measure]))


def sales_profile(history: DataFrame) -> DataFrame:
    """Compute medians in one pass: sales and returns by week; sales, returns and demand by channel."""
    # Materialize the counts: the history may be raw text, which should be parsed only once.
    counts = category_counts(history, CHART_DIMENSIONS, MEASURES, keep_null=True)
    counts = materialize(counts, "profile-counts")
    medians = compute_measure_medians(
        counts, CATEGORY_KEYS, many_values=has_high_cardinality(counts, *MEASURES)
    )
    return (
        medians.withColumnRenamed("feature", "dimension")
        .unpivot(
            ["dimension", "category"],
            list(MEDIAN_NAMES.values()),
            "measure",
            "median_units",
        )
        .filter(
            (F.col("dimension") != WEEK) | (F.col("measure") != MEDIAN_NAMES[DEMAND])
        )
    )


def week_channel_medians(history: DataFrame) -> DataFrame:
    """Compute medians over the (week, channel) cube; ``grain`` identifies the grouping set."""
    base_counts = history.groupBy(WEEK, CHANNEL, *MEASURES).agg(F.count("*").alias("n"))
    grouping_sets = [
        [*keys, *MEASURES] for keys in ([WEEK, CHANNEL], [WEEK], [CHANNEL], [])
    ]
    grain = F.lit(list(_GRAINS))[F.grouping(WEEK) * 2 + F.grouping(CHANNEL)]
    counts = base_counts.groupingSets(grouping_sets, WEEK, CHANNEL, *MEASURES).agg(
        grain.alias("grain"), F.sum("n").alias("n")
    )
    many_values = has_high_cardinality(history, *MEASURES)
    return compute_measure_medians(
        counts, ["grain", WEEK, CHANNEL], many_values=many_values
    )


def overall_statistics(
    df: DataFrame, target: str, statistics: Sequence[str]
) -> DataFrame:
    """Return exactly one row with the labelled row count and the statistics of ``target``."""
    overall = category_statistics(df, [], target, statistics, overall=True)
    return overall.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[F.max(name).alias(name) for name in statistics],
    )


def feature_informativeness(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare the MAE of the group medians and the overall median, per feature and measure.

    An ``error_ratio`` near 1 means the feature has no predictive value for the measure.
    """
    counts = category_counts(history, features, MEASURES, keep_null=True, overall=True)
    measure_stats = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.sum(measure).alias("n"),
            deviation_from_median(measure).alias("deviation"),
        )
        for measure in MEASURES
    ]
    aggregates = [F.array(*measure_stats).alias("measures")]
    group_stats = (
        _aggregate_measures(
            counts, CATEGORY_KEYS, aggregates, has_high_cardinality(history, *MEASURES)
        )
        .select("feature", F.inline("measures"))
        .filter("n > 0")
    )
    metrics = (
        pad_groups(group_stats, feature=features, measure=MEASURES)
        .groupBy("feature", "measure")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_rows"),
            F.count("n").alias("n_groups"),
            (F.sum("deviation").cast("double") / F.sum("n")).alias("group_mae"),
        )
    )
    is_overall = F.col("feature") == OVERALL
    overall_mae = F.max(F.when(is_overall, F.col("group_mae"))).over(
        Window.partitionBy("measure")
    )
    return (
        metrics.withColumn("overall_mae", overall_mae)
        .withColumn("error_ratio", F.try_divide("group_mae", "overall_mae"))
        .filter(~is_overall)
    )


def category_cardinality(
    df: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return each feature's distinct, singleton and null counts and its most frequent value."""
    counts = pad_groups(category_counts(df, features, keep_null=True), feature=features)
    is_not_null = F.isnotnull("category")
    most_frequent = F.min(F.when(is_not_null, F.struct(-F.col("n"), "category")))
    return counts.groupBy("feature").agg(
        F.count("category").alias("n_categories"),
        F.count_if(is_not_null & (F.col("n") == 1)).alias("n_singletons"),
        F.zeroifnull(F.sum(F.when(~is_not_null, F.col("n")))).alias("n_null_rows"),
        most_frequent["category"].alias("top_category"),
        F.zeroifnull(F.max(F.when(is_not_null, F.col("n")))).alias("top_rows"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, zero and negative counts and the min and max of each integer column."""
    profiles = [
        {
            "column_name": name,
            "n_rows": F.count("*"),
            "n_null": F.count("*") - F.count(name),
            "n_zero": F.count_if(F.col(name) == 0),
            "n_negative": F.count_if(F.col(name) < 0),
            "min_value": F.min(name).cast("bigint"),
            "max_value": F.max(name).cast("bigint"),
        }
        for name in columns
    ]
    return aggregate_to_rows(df, profiles)


def _aggregate_measures(
    counts: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    many_values: bool,
) -> DataFrame:
    """Aggregate over one histogram with a count column per measure, named after the measure.

    ``counts`` is grouped by all measures. They are correlated, so there are few rows to unpivot.
    """
    if not many_values:
        # Each group's joint counts fit in one task, so all later steps can reuse a single shuffle.
        counts = counts.repartition(*keys)
    measure_counts = [
        F.expr(f"sum(if(measure = {i} AND value IS NOT NULL, n, 0)) AS {measure}")
        for i, measure in enumerate(MEASURES)
    ]
    histogram = (
        counts.select(
            *keys, "n", F.posexplode(F.array(*MEASURES)).alias("measure", "value")
        )
        .groupBy(*keys, "value")
        .agg(F.expr("sum(if(measure = 0, n, 0)) AS n"), *measure_counts)
    )
    return aggregate_ranked(
        histogram, keys, aggregates, MEASURES, many_values=many_values
    )
