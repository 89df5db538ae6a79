"""Queries that profile the stored tables: grouped medians, cardinalities and unseen ids."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.reshape import union_with_label
from shelfcast.plans import coverage, profiles
from shelfcast.queries import sql_parts as sql
from shelfcast.schema import (
    CHANNEL,
    CLIENT,
    DEMAND,
    DEPOT,
    HISTORY_COLUMNS,
    ID_COLUMNS,
    PRODUCT,
    RETURNS,
    ROUTE,
    SALES,
    WEEK,
)
from shelfcast.sources.tables import (
    HISTORY,
    REQUESTS,
    read_history,
    read_requests,
    read_table,
)

_NUMEROUS_IDS = (DEPOT, ROUTE, CLIENT, PRODUCT)
_CANDIDATE_FEATURES = (WEEK, *ID_COLUMNS)
_PROFILED_COLUMNS = {HISTORY: HISTORY_COLUMNS, REQUESTS: (WEEK, *ID_COLUMNS)}


def median_sales_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median units sold by week."""
    return profiles.median_series(read_history(spark, sf_dir), WEEK, SALES)


MEDIAN_SALES_BY_WEEK_SQL = """
SELECT semana, median(venta_uni_hoy::DOUBLE) AS median_sales FROM demand_history GROUP BY 1"""


def median_returns_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median units returned by week."""
    return profiles.median_series(read_history(spark, sf_dir), WEEK, RETURNS)


MEDIAN_RETURNS_BY_WEEK_SQL = """
SELECT semana, median(dev_uni_proxima::DOUBLE) AS median_return FROM demand_history GROUP BY 1"""


def median_sales_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median units sold by channel."""
    return profiles.median_series(read_history(spark, sf_dir), CHANNEL, SALES)


MEDIAN_SALES_BY_CHANNEL_SQL = """
SELECT canal_id, median(venta_uni_hoy::DOUBLE) AS median_sales FROM demand_history GROUP BY 1"""


def median_returns_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median units returned by channel."""
    return profiles.median_series(read_history(spark, sf_dir), CHANNEL, RETURNS)


MEDIAN_RETURNS_BY_CHANNEL_SQL = """
SELECT canal_id, median(dev_uni_proxima::DOUBLE) AS median_return FROM demand_history GROUP BY 1"""


def median_demand_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median demand by channel."""
    return profiles.median_series(read_history(spark, sf_dir), CHANNEL, DEMAND)


MEDIAN_DEMAND_BY_CHANNEL_SQL = """
SELECT canal_id, median(demanda_uni_equil::DOUBLE) AS median_demand
FROM demand_history GROUP BY 1"""


def week_channel_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median sales, returns and demand by week, by channel, by both and overall."""
    return profiles.week_channel_medians(read_history(spark, sf_dir))


WEEK_CHANNEL_MEDIANS_SQL = f"""
SELECT ['week_channel', 'week', 'channel', 'all'][grouping(semana, canal_id) + 1] AS grain,
       semana, canal_id, {sql.MEASURE_MEDIANS}
FROM demand_history GROUP BY CUBE (semana, canal_id) HAVING count(*) > 0"""


def id_median_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median sales, returns and demand for ids whose cardinality is too high to chart."""
    return profiles.category_profile(read_history(spark, sf_dir), _NUMEROUS_IDS)


ID_MEDIAN_PROFILE_SQL = f"""
SELECT feature, category, {sql.MEASURE_MEDIANS}
FROM {sql.unpivot_sql(HISTORY, _NUMEROUS_IDS)} GROUP BY 1, 2"""


def feature_informativeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how well the week and each id explain each measure, for feature selection."""
    return profiles.feature_informativeness(
        read_history(spark, sf_dir), _CANDIDATE_FEATURES
    )


FEATURE_INFORMATIVENESS_SQL = f"""
WITH errors AS (
    SELECT feature, measure, category,
           abs(value - median(value::DOUBLE) OVER (PARTITION BY feature, measure, category)) AS own,
           abs(value - median(value::DOUBLE) OVER (PARTITION BY feature, measure)) AS overall
    FROM {sql.unpivot_sql(HISTORY, _CANDIDATE_FEATURES)}
    UNPIVOT (value FOR measure IN (venta_uni_hoy, dev_uni_proxima, demanda_uni_equil))
), pairs AS (
    SELECT feature, unnest(['venta_uni_hoy', 'dev_uni_proxima', 'demanda_uni_equil']) AS measure
    FROM (SELECT unnest({list(_CANDIDATE_FEATURES)}) AS feature)
)
SELECT feature, measure, count(own) AS n_rows,
       count(DISTINCT [category]) FILTER (own IS NOT NULL) AS n_groups,
       avg(own) AS group_mae, avg(overall) AS overall_mae,
       avg(own) / nullif(avg(overall), 0) AS error_ratio
FROM pairs LEFT JOIN errors USING (feature, measure) GROUP BY 1, 2"""


def category_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each id column's cardinality, singleton count and most frequent value."""
    return profiles.category_cardinality(read_history(spark, sf_dir))


CATEGORY_CARDINALITY_SQL = f"""
WITH counts AS (SELECT feature, category, count(*) AS n FROM {sql.unpivot_sql(HISTORY)} GROUP BY 1, 2)
SELECT feature, count(category) AS n_categories, count(category) FILTER (n = 1) AS n_singletons,
       coalesce(max(n) FILTER (category IS NULL), 0) AS n_null_rows,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category,
       coalesce(max(n) FILTER (category IS NOT NULL), 0) AS top_rows
FROM (SELECT unnest({list(ID_COLUMNS)}) AS feature) LEFT JOIN counts USING (feature) GROUP BY 1"""


def input_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null, zero and negative counts and the min and max of each input column."""
    table_profiles = {
        table: profiles.column_profile(read_table(spark, sf_dir, table), columns)
        for table, columns in _PROFILED_COLUMNS.items()
    }
    return union_with_label("table_name", table_profiles)


INPUT_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(*) FILTER ({name} = 0) AS n_zero,
           count(*) FILTER ({name} < 0) AS n_negative,
           min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value
    FROM {table}""" for table, columns in _PROFILED_COLUMNS.items() for name in columns)


def unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids that appear in the requests but have no labelled row in the history."""
    return coverage.unseen_categories(
        read_history(spark, sf_dir), read_requests(spark, sf_dir)
    )


UNSEEN_CATEGORIES_SQL = f"""
SELECT feature, category, count(*) AS n_rows, min(id) AS first_id
FROM {sql.unpivot_sql(REQUESTS)} ANTI JOIN {sql.unpivot_sql(sql.LABELLED_HISTORY)} USING (feature, category)
WHERE category IS NOT NULL GROUP BY 1, 2"""


def unseen_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of requests that need fallback values, by combination of id columns."""
    return coverage.fallback_coverage(
        read_history(spark, sf_dir), read_requests(spark, sf_dir)
    )


_FALLBACK_FLAGS = ", ".join(
    f"({key} IN (SELECT {key} FROM {sql.LABELLED_HISTORY})) IS NOT TRUE AS {key}_fallback"
    for key in ID_COLUMNS
)
UNSEEN_COVERAGE_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER () AS row_share
FROM (SELECT *, count(*) AS n_rows FROM (SELECT {_FALLBACK_FLAGS} FROM {REQUESTS}) GROUP BY ALL)"""


def new_categories_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new ids per week to show how quickly an encoding becomes stale."""
    return coverage.new_categories_by_week(read_history(spark, sf_dir))


NEW_CATEGORIES_BY_WEEK_SQL = f"""
SELECT *, (sum(n_new) OVER (PARTITION BY feature ORDER BY semana))::BIGINT AS n_to_date
FROM (
    SELECT semana, feature, count(DISTINCT category) AS n_categories,
           count(DISTINCT category) FILTER (semana = first_week) AS n_new,
           count(category) FILTER (semana = first_week) AS n_new_rows
    FROM (
        SELECT *, min(semana) OVER (PARTITION BY feature, category) AS first_week
        FROM {sql.unpivot_sql(HISTORY)} WHERE semana IS NOT NULL
    ) GROUP BY 1, 2
)"""
