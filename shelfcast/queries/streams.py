"""Streaming queries that process a whole table from the beginning and return the sink's output."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.statistics import MEDIAN_STATISTICS, SPREAD_STATISTICS
from shelfcast.models.forecaster import TREE
from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.queries import sql_parts as sql
from shelfcast.queries.columns import CATEGORY_COLUMNS, statistic_columns
from shelfcast.queries.raw_files import CSV_HISTORY_INGEST_SQL
from shelfcast.schema import (
    HISTORY_COLUMNS,
    ID_COLUMNS,
    MEDIAN_NAMES,
    REVISION_ID,
    ROW_ID,
)
from shelfcast.scratch import scratch_path
from shelfcast.sources.csv_lines import LINE_NO
from shelfcast.sources.tables import (
    HISTORY,
    HISTORY_LINES,
    REQUESTS,
    REVISIONS,
    read_history,
    table_path,
)
from shelfcast.state.history import IS_NEW, StoredHistory
from shelfcast.streaming.feeds import read_csv_stream, read_parquet_stream
from shelfcast.streaming.ingest import CsvIngestSink, RevisionSink
from shelfcast.streaming.reports import (
    CategoryStatisticsSink,
    DailyRevisionSink,
    SalesProfileSink,
    UnseenCategorySink,
)
from shelfcast.streaming.scoring import encoding_sink, forecast_sink


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append incoming training files to the typed history, ingesting each line exactly once."""
    stream = read_csv_stream(spark, table_path(sf_dir, HISTORY_LINES))
    return CsvIngestSink(spark, _root(spark)).catch_up(stream).drop(LINE_NO)


STREAM_CSV_INGEST_SQL = f"SELECT * EXCLUDE (line_no) FROM ({CSV_HISTORY_INGEST_SQL})"


def stream_sales_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the medians by week and by channel as history rows arrive."""
    report = SalesProfileSink(spark, _root(spark)).catch_up(
        _read_table_stream(spark, sf_dir, HISTORY)
    )
    report = report.select(*CATEGORY_COLUMNS, *MEDIAN_NAMES.values())
    return report.withColumnRenamed("feature", "dimension")


STREAM_SALES_PROFILE_SQL = f"""
SELECT feature AS dimension, category, {sql.MEASURE_MEDIANS}
FROM {sql.unpivot_sql(HISTORY, ["semana", "canal_id"])} GROUP BY 1, 2"""


def stream_category_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the per-id demand statistics and their fallbacks as rows arrive."""
    report = CategoryStatisticsSink(spark, _root(spark)).catch_up(
        _read_table_stream(spark, sf_dir, HISTORY)
    )
    return report.select(*CATEGORY_COLUMNS, *statistic_columns(SPREAD_STATISTICS))


STREAM_CATEGORY_STATS_SQL = sql.category_statistics_sql(
    HISTORY, SPREAD_STATISTICS, overall=True
)


def stream_encode_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode incoming requests using medians fitted before the stream starts."""
    encoder = QuantileTargetEncoder(allowEmpty=True)
    sink = encoding_sink(_root(spark), encoder, read_history(spark, sf_dir))
    return sink.catch_up(_read_table_stream(spark, sf_dir, REQUESTS)).drop(*ID_COLUMNS)


STREAM_ENCODE_REQUESTS_SQL = sql.target_encoding_sql(
    REQUESTS, "id, semana", MEDIAN_STATISTICS
)


def stream_forecast_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming requests using a saved encoder and tree model."""
    sink = forecast_sink(_root(spark), TREE, read_history(spark, sf_dir))
    return sink.catch_up(_read_table_stream(spark, sf_dir, REQUESTS))


def stream_unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids in incoming requests that have no labelled rows in the history."""
    sink = UnseenCategorySink(spark, _root(spark), read_history(spark, sf_dir))
    return sink.catch_up(_read_table_stream(spark, sf_dir, REQUESTS))


STREAM_UNSEEN_CATEGORIES_SQL = f"""
SELECT feature, category, count(*) AS n_rows, min(semana) AS first_week, max(semana) AS last_week
FROM {sql.unpivot_sql(REQUESTS)} ANTI JOIN {sql.unpivot_sql(sql.LABELLED_HISTORY)} USING (feature, category)
WHERE category IS NOT NULL GROUP BY 1, 2"""


def stream_revision_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert incoming revisions into the stored history and return the updated or inserted rows."""
    history = StoredHistory(spark, scratch_path(spark, "history"))
    sink = RevisionSink(
        spark, _root(spark), history.create(read_history(spark, sf_dir))
    )
    revised_df = sink.catch_up(_read_table_stream(spark, sf_dir, REVISIONS))
    return revised_df.select(ROW_ID, REVISION_ID, IS_NEW, *HISTORY_COLUMNS)


STREAM_REVISION_UPSERT_SQL = f"""
SELECT row_id, revision_id, row_id NOT IN (SELECT row_id FROM demand_history) AS is_new,
       * EXCLUDE (row_id, revision_id)
FROM {sql.LATEST_REVISIONS}"""


def stream_daily_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily revision volume per sales week, to show when a week's data has stabilized."""
    return DailyRevisionSink(spark, _root(spark)).catch_up(
        _read_table_stream(spark, sf_dir, REVISIONS)
    )


STREAM_DAILY_REVISIONS_SQL = """
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, semana, count(*) AS n_revisions,
       count(DISTINCT row_id) AS n_revised_rows, median(dev_uni_proxima::DOUBLE) AS median_return
FROM (SELECT DISTINCT * FROM demand_revisions) GROUP BY 1, 2"""


def _root(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def _read_table_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(sf_dir, table))
