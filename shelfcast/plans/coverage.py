"""Encoding coverage reports: unseen categories, fallback rates and new categories per week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.histograms import (
    CATEGORY_KEYS,
    aggregate_categories,
    category_counts,
    filter_labelled,
)
from shelfcast.operators.lookup import CategoryTable
from shelfcast.schema import DEMAND, ID_COLUMNS, REQUEST_ID, WEEK
from shelfcast.scratch import materialize


def known_categories(
    history: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the distinct ``feature`` and ``category`` pairs in the labelled history."""
    return category_counts(filter_labelled(history, DEMAND), features).drop("n")


def unseen_categories(
    history: DataFrame, requests: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return requested ids absent from the labelled history, with row count and first request."""
    aggregates = [F.count("*").alias("n_rows"), F.min(REQUEST_ID).alias("first_id")]
    # Both sides are aggregated to one row per id, so the join cannot be skewed.
    requested = aggregate_categories(requests, features, aggregates)
    return requested.join(
        known_categories(history, features), ["feature", "category"], "left_anti"
    )


def fallback_coverage(
    history: DataFrame, requests: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the count and share of requests for each combination of null or unseen ids."""
    # There are far fewer unseen ids than known ones, so they make a cheaper lookup table.
    unseen = unseen_categories(history, requests, features).select(
        "feature", "category"
    )
    lookups = CategoryTable(materialize(unseen, "unseen"), features)
    flagged = lookups.attach(requests, {"unseen": F.lit(True)})
    fallback_flags = [
        (F.isnull(name) | F.isnotnull(f"{name}_unseen")).alias(f"{name}_fallback")
        for name in features
    ]
    return flagged.groupBy(*fallback_flags).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") / requests.count()).alias("row_share"),
    )


def new_categories_by_week(
    history: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Count distinct ids, new ids, rows with new ids and cumulative ids per week and feature."""
    counts = category_counts(
        history.filter(F.isnotnull(WEEK)), features, [WEEK], keep_null=True
    )
    first_week = F.min(WEEK).over(Window.partitionBy(*CATEGORY_KEYS))
    weekly_counts = (
        counts.withColumn(
            "is_new", F.isnotnull("category") & (F.col(WEEK) == first_week)
        )
        .groupBy(WEEK, "feature")
        .agg(
            F.count("category").alias("n_categories"),
            F.count_if("is_new").alias("n_new"),
            F.sum(F.expr("if(is_new, n, 0)")).alias("n_new_rows"),
        )
    )
    running_window = Window.partitionBy("feature").orderBy(WEEK)
    return weekly_counts.withColumn("n_to_date", F.sum("n_new").over(running_window))
