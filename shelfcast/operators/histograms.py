"""Exact medians and quantiles for any number of groups, computed from value counts.

Rows are first counted per group and value. The counts are combined map-side and shuffled by group
*and* value, so even a heavily skewed group is reduced to its distinct values before it reaches a
task. Unit counts have low cardinality. Continuous measures have high cardinality, so their
histograms are condensed first and ranked across multiple tasks if they are still large. No
aggregate buffers a group's values.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructType,
)

from shelfcast.functions.statistics import is_required_for_statistics, order_statistic
from shelfcast.operators.lookup import Lookup, attach
from shelfcast.operators.ordering import running_totals
from shelfcast.scratch import materialize
from shelfcast.settings import VALUES_PER_TASK

OVERALL = "overall"

# The category comes first because Spark sorts fastest when the leading column has high cardinality.
CATEGORY_KEYS = ("category", "feature")
_STACKED_KEYS = ("_category", "_feature")

# Each log-scale bucket (band) is 0.6% wide. Fewer than 230,000 buckets cover all finite doubles.
_BANDS_PER_LOG_UNIT = 160


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    """Drop rows whose ``target`` is null, NaN or infinite."""
    if isinstance(df.select(target).schema[0].dataType, (FloatType, DoubleType)):
        return df.filter(F.abs(target) < float("inf"))
    return df.filter(F.isnotnull(target))


def aggregate_categories(
    df: DataFrame,
    features: Sequence[str],
    aggregates: Sequence[Column],
    group_cols: Sequence[str | Column] = (),
    *,
    keep_null: bool = False,
    overall: bool = False,
) -> DataFrame:
    """Aggregate by each feature separately, in one scan and one shuffle.

    All ``features`` must have the same type. Returns ``feature`` (the column name), ``category``
    (its value), ``group_cols`` and the aggregates. ``keep_null`` treats null as a category.
    ``overall`` adds a group of all rows, with feature ``OVERALL`` and a null category.
    """
    unpivoted = _unpivot_features(df, features, keep_null, overall)
    return _restore_feature_names(
        unpivoted.groupBy(*_STACKED_KEYS, *group_cols).agg(*aggregates), features
    )


def category_counts(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str | Column] = (),
    *,
    keep_null: bool = False,
    overall: bool = False,
) -> DataFrame:
    """Count rows as ``n`` by feature, category and ``group_cols``. See ``aggregate_categories``."""
    count = F.count("*").alias("n")
    return aggregate_categories(
        df, features, [count], group_cols, keep_null=keep_null, overall=overall
    )


def has_high_cardinality(df: DataFrame, *columns: str) -> bool:
    """Return whether ``columns`` have too many distinct combinations to rank in one task."""
    limit = VALUES_PER_TASK.of(df.sparkSession)
    if len(columns) == 1 and isinstance(
        df.select(*columns).schema[0].dataType, IntegralType
    ):
        # A narrow integer range bounds the cardinality, and min/max is much cheaper than a sketch.
        min_value, max_value = df.agg(F.min(*columns), F.max(*columns)).first()
        if min_value is None or max_value - min_value < limit:
            return False
    key = F.xxhash64(*columns) if len(columns) > 1 else columns[0]
    (n_distinct,) = df.agg(F.approx_count_distinct(key)).first()
    return n_distinct > limit


def aggregate_ranked(
    histogram: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    count_cols: Sequence[str] = ("n",),
    *,
    many_values: bool,
) -> DataFrame:
    """Rank a histogram by ``value``, then apply aggregates from ``functions.statistics``.

    Multiple ``count_cols`` represent histograms over the same values and share a single sort.
    Set ``many_values`` if a group's histogram may be too large for one task.
    """
    ranked = running_totals(
        histogram, keys, "value", count_cols, large_groups=many_values
    )
    return ranked.groupBy(*keys).agg(*aggregates)


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    *,
    many_values: bool,
) -> DataFrame:
    """Compute ``n_rows`` and ``statistics`` per group from counts ``n`` by ``value``.

    Null values count towards ``n_rows`` but are excluded from the statistics.
    """
    histogram = histogram.withColumns(
        {"n_rows": F.col("n"), "n": F.expr("nvl2(value, n, 0)")}
    )
    aggregates = [F.sum("n_rows").alias("n_rows")]
    aggregates += [order_statistic(name).alias(name) for name in statistics]
    return aggregate_ranked(histogram, keys, aggregates, many_values=many_values)


def category_statistics(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    statistics: Sequence[str],
    *,
    overall: bool = False,
) -> DataFrame:
    """Compute ``n_rows`` and ``target`` statistics per feature and non-null category.

    Only labelled rows are used. Features of the same type share a pass. With mixed types, the
    category is a struct that holds its value in the field named after the feature.
    """
    df = filter_labelled(df, target)
    is_high_cardinality = has_high_cardinality(df, target)

    def compute_statistics(
        feature_group: Sequence[str], with_overall: bool
    ) -> DataFrame:
        if is_high_cardinality and (
            with_overall or _any_over_limit(category_counts(df, feature_group))
        ):
            histogram = _condensed_histogram(
                df, feature_group, target, statistics, with_overall
            )
            histogram_sizes = histogram.groupBy(*CATEGORY_KEYS).agg(
                F.count("*").alias("n")
            )
            is_large = _any_over_limit(histogram_sizes)
        else:
            value = F.col(target).alias("value")
            histogram = category_counts(
                df, feature_group, [value], overall=with_overall
            )
            is_large = False
        stats_df = order_statistics(
            histogram, CATEGORY_KEYS, statistics, many_values=is_large
        )
        return stats_df.select("feature", "category", "n_rows", *statistics)

    features_by_type = _group_features_by_type(df, features)
    if len(features_by_type) <= 1 and not any(
        isinstance(dtype, StructType) for dtype in features_by_type
    ):
        return compute_statistics(features, overall)
    stats_dfs = []
    for feature_group in features_by_type.values():
        category_struct = F.struct(
            *[F.col("category").alias(feature) for feature in feature_group]
        )
        stats_df = compute_statistics(feature_group, overall and not stats_dfs)
        stats_dfs.append(
            stats_df.withColumn(
                "category", F.when(F.isnotnull("category"), category_struct)
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), stats_dfs
    )


def _group_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> dict[DataType, list[str]]:
    """Group features by data type, treating all integral types as ``LongType``."""
    features_by_type = defaultdict(list)
    for feature, field in zip(features, df.select(*features).schema):
        is_integral = isinstance(field.dataType, IntegralType)
        features_by_type[LongType() if is_integral else field.dataType].append(feature)
    return features_by_type


def _unpivot_features(
    df: DataFrame, features: Sequence[str], keep_null: bool, overall: bool
) -> DataFrame:
    """Unpivot to one row per input row and feature, using feature indices until aggregated."""
    categories = list(features)
    if overall:
        categories.append(F.lit(None) if features else F.lit(None).cast("bigint"))
    unpivoted = df.select(
        "*", F.posexplode(F.array(*categories)).alias("_feature", "_category")
    )
    if keep_null:
        return unpivoted
    return unpivoted.filter(f"_category IS NOT NULL OR _feature = {len(features)}")


def _restore_feature_names(grouped: DataFrame, features: Sequence[str]) -> DataFrame:
    return grouped.select(
        F.lit([*features, OVERALL])[F.col("_feature")].alias("feature"),
        F.col("_category").alias("category"),
        *[name for name in grouped.columns if name not in _STACKED_KEYS],
    )


def _condensed_histogram(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    statistics: Sequence[str],
    overall: bool,
) -> DataFrame:
    """Build a compact histogram of a continuous target that preserves ``statistics`` exactly.

    The first pass counts values in narrow buckets to find the few that contain the required ranks.
    The second pass collapses each remaining bucket into a single value, which preserves the ranks
    and avoids sorting a large group.
    """
    bucket = F.expr(
        f"int(signum(value) * log1p(abs(double(value))) * {_BANDS_PER_LOG_UNIT})"
    )
    bucketed = (
        _unpivot_features(df, features, False, overall)
        .select(*_STACKED_KEYS, F.col(target).alias("value"))
        .withColumn("band", bucket)
    )
    bucket_keys = [*_STACKED_KEYS, "band"]
    buckets = bucketed.groupBy(*bucket_keys).agg(
        F.count("*").alias("n"), F.min("value").alias("least")
    )
    collapsible_buckets = (
        running_totals(buckets, _STACKED_KEYS, "band", ["n"], large_groups=False)
        .filter(
            (F.col("n_total") > VALUES_PER_TASK.of(df.sparkSession))
            & ~is_required_for_statistics(statistics)
        )
        .select(*bucket_keys, "least")
    )
    counts = (
        attach(
            bucketed, [Lookup.store(collapsible_buckets, bucket_keys, nulls_match=True)]
        )
        .groupBy(*_STACKED_KEYS, F.coalesce("least", "value").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return materialize(_restore_feature_names(counts, features), "histogram")


def _any_over_limit(counts: DataFrame) -> bool:
    return not counts.filter(
        F.col("n") > VALUES_PER_TASK.of(counts.sparkSession)
    ).isEmpty()
