"""Test that examples are passed to Python in multi-row blocks, each example exactly once."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shelfcast.models.binned_forest import BinnedExamples
from shelfcast.models.blocks import BLOCK_ROWS, Blocks
from tests.support import configured, collect_sorted_rows

N_ROWS = 2 * BLOCK_ROWS + 7


@pytest.fixture(scope="module")
def blocks(spark):
    return Blocks.write(spark.range(0, N_ROWS, 1, 1), iter)


def ids(blocks):
    return sorted(blocks.scan(iter, "id long").toArrow()["id"].to_pylist())


def test_blocks_contain_every_row_exactly_once(blocks):
    assert (blocks.table.count(), blocks.count()) == (3, N_ROWS)
    assert ids(blocks) == list(range(N_ROWS))


@pytest.mark.parametrize("n_kept", [0, 5])
def test_rewrite_keeps_only_rows_matching_filter(blocks, n_kept):
    filtered_blocks = blocks.rewrite(
        lambda batches: (
            batch.filter(pc.less(batch["id"], n_kept)) for batch in batches
        )
    )
    assert (filtered_blocks.count(), ids(filtered_blocks)) == (
        n_kept,
        list(range(n_kept)),
    )


def test_label_summary_covers_all_blocks(spark):
    df = spark.range(0, 101, 1, 3).selectExpr(
        "id / 2 AS x", "id - 1D AS y", "id AS row_hash"
    )
    assert BinnedExamples(df, ["x"], 101, 8, "y").label_summary() == (-1, 49, 99)


def test_binned_rows_use_one_byte_per_feature(spark):
    features = {f"x{i}": F.rand(i) for i in range(5)}
    df = spark.range(0, N_ROWS, 1, 1).selectExpr(
        "id % 900D AS y", "xxhash64(id) AS row_hash"
    )
    binned = BinnedExamples(df.withColumns(features), list(features), N_ROWS, 64, "y")
    assert binned.blocks.count() == N_ROWS
    assert binned.blocks.table.agg(F.sum(F.length("block"))).first()[0] < 16 * N_ROWS


@pytest.mark.parametrize("last", [128.0, -40_000.0, 0.1, 2.0**53 + 2])
def test_blocks_store_labels_losslessly(spark, last):
    label = F.when(F.col("id") == N_ROWS - 1, last).otherwise(0.0).alias("y")
    df = spark.range(0, N_ROWS, 1, 1).select("id", label, F.col("id").alias("row_hash"))
    summary = BinnedExamples(df, ["id"], N_ROWS, 8, "y").label_summary()
    assert summary == (min(last, 0), last / N_ROWS, max(last, 0))


def test_each_arrow_batch_holds_one_block_and_session_conf_is_restored(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch([[len(batch)]], ["n"]) for batch in batches)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 777}):
        original_conf = spark.conf.getAll
        wide_blocks = Blocks.write(
            spark.range(0, N_ROWS, 1, 1).selectExpr("id", "-id AS other"), iter
        )
        with wide_blocks.one_by_one():
            assert (
                collect_sorted_rows(
                    wide_blocks.table.mapInArrow(get_batch_sizes, "n long")
                )
                == [(1,)] * 3
            )
        assert spark.conf.getAll == original_conf
