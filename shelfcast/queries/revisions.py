"""Queries that upsert late-arriving and corrected rows and refresh tables derived from history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.statistics import MEDIAN_STATISTICS, SPREAD_STATISTICS
from shelfcast.jobs.stored_tables import merge_revisions, refresh_statistics
from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.queries import sql_parts as sql
from shelfcast.queries.columns import CATEGORY_COLUMNS, statistic_columns
from shelfcast.schema import ID_COLUMNS
from shelfcast.scratch import scratch_path
from shelfcast.sources.tables import (
    HISTORY,
    REQUESTS,
    REVISIONS,
    read_history,
    read_requests,
    read_revisions,
    table_path,
)
from shelfcast.state.encodings import StoredFeatures, EncodingStatisticsStore
from shelfcast.state.history import IS_NEW, compute_revision_changelog


def history_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the revisions into the stored history and return the updated table."""
    return (
        merge_revisions(spark, *_get_revision_paths(spark, sf_dir)).read().drop(IS_NEW)
    )


HISTORY_UPSERT_SQL = f"FROM {sql.REVISED_HISTORY}"


def encoder_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored encoding statistics after applying revisions without refitting."""
    statistics = refresh_statistics(spark, *_get_revision_paths(spark, sf_dir)).read()
    return statistics.select(*CATEGORY_COLUMNS, *statistic_columns(SPREAD_STATISTICS))


ENCODER_INCREMENTAL_REFRESH_SQL = sql.category_statistics_sql(
    sql.REVISED_HISTORY, SPREAD_STATISTICS, overall=True
)


def encoded_requests_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored requests whose features change after revisions, so only those are rescored."""
    history = read_history(spark, sf_dir)
    encoder = QuantileTargetEncoder(allowEmpty=True)
    feature_store = StoredFeatures(spark, scratch_path(spark, "features"))
    stats_store = EncodingStatisticsStore(spark, scratch_path(spark, "statistics"))
    stats_store.add_rows(0, history)
    feature_store.create(
        read_requests(spark, sf_dir), encoder.from_statistics(stats_store.read())
    )
    stats_store.add_changes(
        1, compute_revision_changelog(history, read_revisions(spark, sf_dir))
    )
    return feature_store.refresh(encoder.from_statistics(stats_store.read()))


_N_CHANGED = " + ".join(
    f"(old.{key}_median IS DISTINCT FROM new.{key}_median)::INT" for key in ID_COLUMNS
)
ENCODED_REQUESTS_REFRESH_SQL = f"""
SELECT new.*, {_N_CHANGED} AS n_changed
FROM ({sql.target_encoding_sql(REQUESTS, "id", MEDIAN_STATISTICS, training=sql.REVISED_HISTORY)}) new
JOIN ({sql.target_encoding_sql(REQUESTS, "id", MEDIAN_STATISTICS)}) old USING (id)
WHERE n_changed > 0"""


def _get_revision_paths(spark: SparkSession, sf_dir: str) -> tuple[str, str, str]:
    return (
        table_path(sf_dir, HISTORY),
        table_path(sf_dir, REVISIONS),
        scratch_path(spark, "store"),
    )
