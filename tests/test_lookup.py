from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.encoding import QuantileTargetEncoder
from shelfcast.operators.lookup import Lookup, attach, keep_matching
from shelfcast.operators.salting import KeyProfile
from shelfcast.settings import BROADCAST_BYTES, Setting
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    find_plan_nodes,
    collect_sorted_rows,
)

N_ROWS = 30_000


def create_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 2001)
    return spark.range(N_ROWS).withColumn("key", key.cast("int"))


@pytest.fixture(scope="module")
def squares(spark):
    return Lookup.store(
        spark.range(1500).selectExpr("id AS key", "id * id AS square"), ["key"]
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, squares):
    plan = get_executed_plan(attach(create_skewed_df(spark, 7), [squares]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lookup_above_broadcast_threshold_uses_sort_merge_join(spark, squares):
    with configured(spark, {BROADCAST_BYTES.key: squares.size_bytes - 1}):
        plan = get_executed_plan(attach(create_skewed_df(spark, 7), [squares]))
    assert "SortMergeJoin [key" in plan.replace("cast(", "")
    assert all(
        "_hot_key" in join for join in find_plan_nodes([plan], "BroadcastHashJoin")
    )


def test_large_lookup_scans_input_once_before_join(spark, squares, large_data_plans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    attach(
        create_skewed_df(spark, 7).mapInArrow(count_rows, "id long, key int"), [squares]
    )
    assert rows_read.value == N_ROWS


def test_uniform_keys_are_not_salted_on_large_cluster(spark, squares):
    uniform_df = spark.range(300_000).selectExpr("id % 6000 AS key")
    with mock.patch(
        "shelfcast.operators.salting.SHUFFLE_PARTITIONS", Setting("unset", 20_000)
    ):
        assert KeyProfile.of(uniform_df, squares.table, ["key"]).salts is None
        assert (
            KeyProfile.of(
                create_skewed_df(spark, 7), squares.table, ["key"]
            ).salts.count()
            == 1
        )


def test_small_input_does_not_shuffle_large_lookup(spark, squares):
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        joined_df = attach(create_skewed_df(spark, 7).filter("id < 4"), [squares])
        assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (0, 7, 49),
        (1, 1, 1),
        (2, 7, 49),
        (3, 3, 9),
    ]


def test_size_estimate_includes_string_length(spark):
    df = spark.range(10).selectExpr("repeat(string(id), 5000) AS key")
    assert Lookup.measure(df, ["key"]).size_bytes > 50_000


@pytest.mark.parametrize("hot_key", [7, 99_999, None], ids=["known", "unseen", "null"])
def test_hot_key_is_distributed_across_partitions(
    spark, squares, large_data_plans, hot_key
):
    skewed_df = create_skewed_df(spark, hot_key)
    joined = (
        attach(skewed_df, [squares])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    expected_df = skewed_df.withColumn(
        "square", F.expr("if(key < 1500, key * key, null)")
    )
    assert_same_rows(joined.drop_columns("task"), expected_df)
    assert (
        max(entry["counts"].as_py() for entry in joined["task"].value_counts())
        < N_ROWS / 3
    )


def test_streaming_join_salts_hot_keys_from_training(spark, tmp_path):
    skewed_df = create_skewed_df(spark, 7).withColumn("units", F.col("id") % 5)
    skewed_df.write.parquet(f"{tmp_path}/feed")
    model = QuantileTargetEncoder(inputCols=["key"], labelCol="units").fit(skewed_df)
    with configured(
        spark, {BROADCAST_BYTES.key: 0, "spark.sql.adaptive.enabled": "false"}
    ):
        stream_df = spark.readStream.schema(skewed_df.schema).parquet(
            f"{tmp_path}/feed"
        )
        writer = (
            model.transform(stream_df)
            .withColumn("task", F.spark_partition_id())
            .writeStream
        )
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        writer.start(f"{tmp_path}/encoded").awaitTermination()
    encoded = spark.read.parquet(f"{tmp_path}/encoded").toArrow()
    assert_same_rows(encoded.drop_columns("task"), model.transform(skewed_df))
    assert (
        max(entry["counts"].as_py() for entry in encoded["task"].value_counts())
        < N_ROWS / 3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_null_safe_lookup_matches_null_keys(spark, broadcast_bytes):
    keys_df = spark.createDataFrame([(None,), (1,)], "key int")
    lookup = Lookup.measure(keys_df, ["key"], nulls_match=True)
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        matched_df = keep_matching(create_skewed_df(spark, None), lookup)
        assert collect_sorted_rows(matched_df.groupBy("key").count()) == [
            (None, N_ROWS // 2),
            (1, 8),
        ]
