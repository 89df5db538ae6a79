"""Streaming results match batch results across shuffled micro-batches and crash recovery."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.functions.statistics import SPREAD_STATISTICS
from shelfcast.models.forecaster import TREE, Forecaster
from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.queries import revisions, streams
from shelfcast.queries.columns import CATEGORY_COLUMNS, statistic_columns
from shelfcast.schema import HISTORY_FIELDS
from shelfcast.sources.tables import (
    HISTORY,
    REQUESTS,
    REVISIONS,
    read_history,
    read_requests,
)
from shelfcast.state.commits import ModelStore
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
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)

N_BATCHES = 3


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def feed_of(spark, odd_dir, tmp_path):
    """Return a factory that streams a table's shuffled rows, one file per micro-batch."""

    def create_stream(table):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        landing_dir = tmp_path / "landing"
        indices = random.Random(0).sample(range(len(rows)), len(rows))
        landing_dir.mkdir()
        for i in range(N_BATCHES):
            pq.write_table(
                rows.take(indices[i::N_BATCHES]), landing_dir / f"{i}.parquet"
            )
        return read_parquet_stream(spark, str(landing_dir), files_per_batch=1)

    return create_stream


def crash_after_second_batch(sink, stream_df):
    """Fail after the second batch is written but not yet checkpointed, so a restart replays it."""
    original_process = sink.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    with mock.patch.object(sink, "process", process_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            sink.catch_up(stream_df)


def assert_matches_sql(result_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_sales_profile(spark, odd_dir, root, feed_of):
    stream_df = feed_of(HISTORY)
    crash_after_second_batch(SalesProfileSink(spark, root), stream_df)
    report_df = (
        SalesProfileSink(spark, root)
        .catch_up(stream_df)
        .withColumnRenamed("feature", "dimension")
    )
    assert_matches_sql(report_df, odd_dir, streams.STREAM_SALES_PROFILE_SQL)


def test_category_statistics_with_compaction(spark, odd_dir, root, feed_of):
    stream_df = feed_of(HISTORY)
    with stop_before_commit("report", 1), pytest.raises(StreamingQueryException):
        CategoryStatisticsSink(spark, root).catch_up(stream_df)
    report_df = CategoryStatisticsSink(spark, root).catch_up(stream_df)
    stats_df = report_df.select(
        *CATEGORY_COLUMNS, *statistic_columns(SPREAD_STATISTICS)
    )
    assert_matches_sql(stats_df, odd_dir, streams.STREAM_CATEGORY_STATS_SQL)


def test_daily_revisions(spark, odd_dir, root, feed_of):
    stream_df = feed_of(REVISIONS)
    crash_after_second_batch(DailyRevisionSink(spark, root), stream_df)
    report_df = DailyRevisionSink(spark, root).catch_up(stream_df)
    assert_matches_sql(report_df, odd_dir, streams.STREAM_DAILY_REVISIONS_SQL)


def test_unseen_category_detection_uses_initial_history(spark, odd_dir, root, feed_of):
    stream_df = feed_of(REQUESTS)
    history_df = read_history(spark, odd_dir)
    crash_after_second_batch(UnseenCategorySink(spark, root, history_df), stream_df)
    report_df = UnseenCategorySink(spark, root, history_df.limit(0)).catch_up(stream_df)
    assert_matches_sql(report_df, odd_dir, streams.STREAM_UNSEEN_CATEGORIES_SQL)


def test_encoding_resumes_without_refitting(spark, odd_dir, root, feed_of):
    stream_df = feed_of(REQUESTS)
    history_df = read_history(spark, odd_dir)
    encoder = QuantileTargetEncoder()
    crash_after_second_batch(encoding_sink(root, encoder, history_df), stream_df)
    encoded_df = encoding_sink(root, encoder, history_df.limit(0)).catch_up(stream_df)
    assert_matches_sql(encoded_df, odd_dir, streams.STREAM_ENCODE_REQUESTS_SQL)


def test_encoding_supports_stream_static_join(
    spark, odd_dir, root, feed_of, large_data_plans
):
    encoding = QuantileTargetEncoder().fit(read_history(spark, odd_dir))
    writer = encoding.transform(feed_of(REQUESTS)).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{root}/rows", checkpointLocation=f"{root}/checkpoint"
    ).awaitTermination()
    encoded_df = spark.read.parquet(f"{root}/rows")
    assert_matches_sql(encoded_df, odd_dir, streams.STREAM_ENCODE_REQUESTS_SQL)


def test_scoring_resumes_with_the_same_model(spark, odd_dir, root, feed_of):
    stream_df = feed_of(REQUESTS)
    history_df = read_history(spark, odd_dir)
    crash_after_second_batch(forecast_sink(root, TREE, history_df), stream_df)
    predictions_df = forecast_sink(root, TREE, history_df.limit(0)).catch_up(stream_df)
    forecaster = ModelStore(spark, f"{root}/model").load(Forecaster)
    assert_same_rows(predictions_df, forecaster.forecast(read_requests(spark, odd_dir)))


def test_revision_upsert(spark, odd_dir, root, feed_of):
    stream_df = feed_of(REVISIONS)
    history = StoredHistory(spark, f"{root}/history").create(
        read_history(spark, odd_dir)
    )
    crash_after_second_batch(RevisionSink(spark, root, history), stream_df)
    revised_df = RevisionSink(spark, root, history).catch_up(stream_df)
    assert_matches_sql(revised_df, odd_dir, streams.STREAM_REVISION_UPSERT_SQL)
    assert_matches_sql(
        history.read().drop(IS_NEW), odd_dir, revisions.HISTORY_UPSERT_SQL
    )


def test_files_with_same_name_keep_their_own_headers_and_line_numbers(
    spark, root, tmp_path
):
    for subdir, step in {"a": 1, "b": -1}.items():
        (tmp_path / "land" / subdir).mkdir(parents=True)
        lines = (",".join(fields[::step]) for fields in (HISTORY_FIELDS, "123456789"))
        (tmp_path / "land" / subdir / "train.csv").write_text("\n".join(lines))
    ingested_df = CsvIngestSink(spark, root).catch_up(
        read_csv_stream(spark, f"{tmp_path}/land/*")
    )
    assert collect_sorted_rows(ingested_df) == [
        (f"{subdir}/train.csv", 2, *range(1, 10)) for subdir in "ab"
    ]
