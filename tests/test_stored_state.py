"""Test that stored tables give the same results regardless of batching or interrupted writes."""

from unittest import mock

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from shelfcast import files
from shelfcast.errors import NoCommittedDataError
from shelfcast.functions.statistics import SPREAD_STATISTICS
from shelfcast.operators.encoding import (
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.queries.revisions import HISTORY_UPSERT_SQL
from shelfcast.schema import CLIENT, DEMAND
from shelfcast.settings import PARTITION_ROWS
from shelfcast.sources.tables import read_history, read_revisions
from shelfcast.state.commits import ModelStore
from shelfcast.state.encodings import StoredFeatures, EncodingStatisticsStore
from shelfcast.state.history import IS_NEW, StoredHistory, apply_revisions
from shelfcast.state.tables import AppendTable, CountTable, KeyedTable
from tests.support import (
    Stopped,
    assert_same_rows,
    configured,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
)


def refit_encoder(history_df):
    return QuantileTargetEncoder(statistics=SPREAD_STATISTICS).fit(history_df)


def create_revision_df(history_df, row_id, revision_id, **overrides):
    updated_columns = {
        name: F.lit(value).cast("bigint") for name, value in overrides.items()
    }
    revised_df = history_df.filter(F.col("row_id") == row_id).withColumns(
        updated_columns
    )
    return revised_df.withColumn("revision_id", F.lit(revision_id).cast("bigint"))


def test_append_table_ignores_uncommitted_writes_and_replayed_batches(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/rows")
    with stop_before_commit("rows", 0), pytest.raises(Stopped):
        table.append(0, spark.range(99))
    with pytest.raises(NoCommittedDataError):
        table.read()
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    table.append(1, spark.range(0))
    table.append(2, spark.range(2, 3))
    # Simulate a crash while writing the pointer to the latest manifest, which leaves it empty.
    (tmp_path / "rows/log/newest").write_text("")
    assert collect_sorted_rows(AppendTable(spark, f"{tmp_path}/rows").read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_small_upserts_do_not_rewrite_other_partitions_or_list_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    initial_df = spark.range(0, 3000, 1, 1)
    with configured(spark, {PARTITION_ROWS.key: 1000}):
        table.create_by_id(initial_df.withColumn("value", F.lit(-1)), initial_df)
    call_counts = []
    for batch_id in range(1, 41):
        update_df = spark.range(2000 + batch_id % 30, 2001 + batch_id % 30, 1, 1)
        with mock.patch.object(files, "_locate", wraps=files._locate) as locate_spy:
            with mock.patch.object(files, "glob", side_effect=AssertionError):
                table.add(
                    batch_id,
                    update_df.withColumn("value", F.lit(batch_id)),
                    clustered=True,
                )
                table.compact()
        call_counts.append(locate_spy.call_count)
    assert max(call_counts[20:]) <= max(call_counts[:20])

    dataset = ds.dataset(list(map(str, tmp_path.glob("data/*/*/*.parquet"))))
    assert dataset.count_rows(filter=ds.field("value") == -1) == 3000
    pruned_df = table.read(around=update_df)
    assert all("partition=2" in path for path in pruned_df.inputFiles())
    assert len(pruned_df.inputFiles()) <= 9
    expected = sorted((2000 + batch_id % 30, batch_id) for batch_id in range(11, 41))
    assert collect_sorted_rows(table.read().filter("value > 0")) == expected


def test_merge_reads_only_affected_partitions(spark, tiny_history, tmp_path):
    with configured(spark, {PARTITION_ROWS.key: 4}):
        history_store = StoredHistory(spark, str(tmp_path)).create(tiny_history)
    for path in tmp_path.glob("data/*/partition=0/*.parquet"):
        path.write_text("deliberately corrupted, so that any read of it fails")
    revision_df = create_revision_df(tiny_history, 6, 1, **{DEMAND: 50})
    history_store.merge(revision_df)
    history_store.compact()
    merged_df = history_store.read(around=revision_df).select("row_id", DEMAND)
    assert collect_sorted_rows(merged_df) == [(4, 5), (5, 7), (6, 50), (7, 4)]


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], null_keys=True)
    batches = [
        [(1, "a"), (2, "a"), (None, "a")],
        [(2, "b"), (None, "b")],
        [(2, "c"), (3, "c")],
    ]
    for batch_id, rows in enumerate(batches):
        table.add(batch_id, spark.createDataFrame(rows, "key int, value string"))
    latest_rows = [(None, "b"), (1, "a"), (2, "c"), (3, "c")]
    assert collect_sorted_rows(table.read()) == latest_rows
    table.compact()
    assert collect_sorted_rows(table.read()) == latest_rows
    (active_file,) = table.read().inputFiles()
    assert collect_sorted_rows(table.read(1)) == [(None, "b"), (1, "a"), (2, "b")]
    superseded_dirs = table.superseded_folders()
    assert len(superseded_dirs) == 3
    assert not any(
        path.removeprefix("file:") in active_file for path in superseded_dirs
    )


def test_compaction_drops_counts_that_sum_to_zero(spark, tmp_path):
    table = CountTable(spark, str(tmp_path))
    table.add(0, spark.createDataFrame([("a", 2), ("b", 1)], "key string, n bigint"))
    table.add(1, spark.createDataFrame([("a", 3), ("b", -1)], "key string, n bigint"))
    table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_revision_merge_is_order_independent(spark, odd_dir, tmp_path):
    history_store = StoredHistory(spark, f"{tmp_path}/history").create(
        read_history(spark, odd_dir)
    )
    stats_store = EncodingStatisticsStore(spark, f"{tmp_path}/statistics")
    stats_store.follow(history_store)
    revisions_df = read_revisions(spark, odd_dir)
    history_store.merge(revisions_df.filter("revision_id % 3 = 2"))
    stats_store.follow(history_store)
    history_store.merge(revisions_df.filter("revision_id % 3 = 0"))
    history_store.compact(everything=True)
    history_store.merge(revisions_df.filter("revision_id % 3 = 1"))
    history_store.merge(revisions_df)
    assert history_store.version() == 3
    stats_store.follow(history_store)

    assert_same_rows(
        history_store.read().drop(IS_NEW), run_sql(odd_dir, HISTORY_UPSERT_SQL)
    )
    assert (
        history_store.read().filter(F.col(IS_NEW) != (F.col("row_id") < 100)).count()
        == 0
    )
    assert_same_rows(stats_store.read(), refit_encoder(history_store.read()).table)


@pytest.mark.parametrize("table", ["history", "counts", "report"])
def test_interrupted_refresh_can_be_retried(
    spark, tiny_history, tiny_requests, tmp_path, table
):
    revision_df = create_revision_df(tiny_history, 6, 1, **{CLIENT: 100, DEMAND: 1})

    def refresh():
        history_store = StoredHistory(spark, f"{tmp_path}/history").create(tiny_history)
        stats_store = EncodingStatisticsStore(spark, str(tmp_path))
        stats_store.follow(history_store)
        history_store.merge(revision_df)
        stats_store.follow(history_store)
        return stats_store

    with stop_before_commit(table, 1), pytest.raises(Stopped):
        refresh()
    stats_store = refresh()
    expected_model = refit_encoder(apply_revisions(tiny_history, revision_df))
    assert stats_store.read().filter("category = 103").count() == 0
    assert_same_rows(stats_store.read(), expected_model.table)
    encoded_df = stats_store.encoding().transform(tiny_requests)
    assert_same_rows(encoded_df, expected_model.transform(tiny_requests))


def test_only_requests_with_changed_features_are_rewritten(
    spark, tiny_history, tiny_requests, tmp_path
):
    encoder = QuantileTargetEncoder()
    feature_store = StoredFeatures(spark, str(tmp_path)).create(
        tiny_requests, encoder.fit(tiny_history)
    )
    revision_df = create_revision_df(tiny_history, 6, 1, **{DEMAND: 50})
    revised_model = encoder.fit(apply_revisions(tiny_history, revision_df))
    assert collect_sorted_rows(feature_store.refresh(revised_model)) == [
        (1, 6, 10, 50, 4.5, 5.5, 1)
    ]
    assert feature_store.refresh(revised_model).count() == 0
    assert_same_rows(feature_store.read(), revised_model.transform(tiny_requests))


def test_model_store_loads_latest_committed_model(spark, tiny_history, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(NoCommittedDataError):
        store.load(QuantileTargetEncoderModel)
    store.save(refit_encoder(tiny_history.filter("row_id < 3")))
    store.save(refit_encoder(tiny_history))
    (tmp_path / "0000000003-unfinished").mkdir()
    assert store.load(QuantileTargetEncoderModel).n_rows == 8
