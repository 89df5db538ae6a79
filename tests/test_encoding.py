import itertools
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from shelfcast.errors import NoTrainingRowsError
from shelfcast.functions.noise import add_jitter
from shelfcast.functions.statistics import (
    MEDIAN_STATISTICS,
    QUANTILE_STATISTICS,
    SPREAD_STATISTICS,
)
from shelfcast.models.learners import make_assembler
from shelfcast.operators.encoding import (
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.operators.weeks import encode_point_in_time
from shelfcast.queries import sql_parts
from shelfcast.queries.encodings import jittered_training_features
from shelfcast.schema import DEMAND, ID_COLUMNS, WEEK
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)

MEDIAN_COLUMNS = [f"{key}_median" for key in ID_COLUMNS]


def test_unseen_and_null_ids_fall_back_to_global_median(tiny_history, tiny_requests):
    encoded_df = QuantileTargetEncoder().fit(tiny_history).transform(tiny_requests)
    assert encoded_df.columns == [*tiny_requests.columns, *MEDIAN_COLUMNS]
    assert collect_sorted_rows(encoded_df.select("id", *MEDIAN_COLUMNS)) == [
        (0, 2.5, 3, 3, 3, 4),
        (1, 6, 10, 40, 4.5, 5.5),
        (2, 4.5, 4.5, 4.5, 4.5, 4.5),
        (3, 2.5, 3, 3, 3, 4),
        (4, 4.5, 4.5, 4.5, 4.5, 4.5),
    ]


@pytest.mark.parametrize(
    ("statistics", "fallback", "expected"),
    [
        (SPREAD_STATISTICS, "matched", (4.5, 2.75, 7.75, 40)),
        (QUANTILE_STATISTICS, "matched", (4.5, 0.7, 2.75, 7.75, 29.5)),
        (QUANTILE_STATISTICS, "low_tail", (4.5, 0.7, 0.7, 0.7, 0.7)),
        ((*QUANTILE_STATISTICS, "range"), "low_tail", (4.5, 0.7, 0.7, 0.7, 0.7, 40)),
        (SPREAD_STATISTICS, "none", (None, None, None, None)),
    ],
)
def test_fallback_strategies(
    tiny_history, tiny_requests, statistics, fallback, expected
):
    encoder = QuantileTargetEncoder(
        statistics=statistics, fallback=fallback, decimals=6
    )
    unseen_df = encoder.fit(tiny_history).transform(tiny_requests.filter("id = 2"))
    assert collect_sorted_rows(unseen_df.select(*encoder.getOutputCols())) == [
        expected * len(ID_COLUMNS)
    ]


@pytest.mark.parametrize(
    ("keys", "target"),
    [
        (("median_5pct_zone", "overall"), "y"),
        (("feature", "value"), "n"),
        (("category", "median"), "feature"),
    ],
)
def test_encoding_is_independent_of_column_names(spark, keys, target):
    df = spark.createDataFrame(
        [("a", "a", 1), ("a", "b", 3), ("b", None, 11)], [*keys, target]
    )
    encoder = QuantileTargetEncoder(inputCols=keys, labelCol=target)
    encoded_df = encoder.fit(df).transform(df).select(target, *encoder.getOutputCols())
    assert collect_sorted_rows(encoded_df) == [(1, 2, 1), (3, 2, 3), (11, 11, 3)]


def test_fit_without_labels_raises_unless_allow_empty(tiny_history):
    unlabelled_df = tiny_history.withColumn(DEMAND, F.lit(None).cast("bigint"))
    with pytest.raises(NoTrainingRowsError):
        QuantileTargetEncoder().fit(unlabelled_df)
    encoded_df = (
        QuantileTargetEncoder(allowEmpty=True)
        .fit(unlabelled_df)
        .transform(unlabelled_df)
    )
    assert collect_sorted_rows(encoded_df.select(*MEDIAN_COLUMNS)) == [(None,) * 5] * 8


@pytest.mark.parametrize("fallback", ["mean", "low_tail"])
def test_rejects_invalid_fallback(tiny_history, fallback):
    with pytest.raises(ValueError, match="fallback"):
        QuantileTargetEncoder(statistics=SPREAD_STATISTICS, fallback=fallback).fit(
            tiny_history
        )


def test_encoder_and_model_save_load_round_trip(tiny_history, tiny_requests, tmp_path):
    QuantileTargetEncoder(statistics=QUANTILE_STATISTICS, fallback="low_tail").save(
        f"{tmp_path}/encoder"
    )
    model = QuantileTargetEncoder.load(f"{tmp_path}/encoder").fit(tiny_history)
    model.save(f"{tmp_path}/model")
    encoded_df = QuantileTargetEncoderModel.load(f"{tmp_path}/model").transform(
        tiny_requests
    )
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        model.transform(tiny_requests)
    )
    assert all(f"{tmp_path}/model" in path for path in encoded_df.inputFiles())


def test_encoder_works_as_pipeline_stage(tiny_history, tiny_requests):
    model = Pipeline(
        stages=[QuantileTargetEncoder(), make_assembler(MEDIAN_COLUMNS)]
    ).fit(tiny_history)
    assert list(model.transform(tiny_requests).orderBy("id").first().features) == [
        2.5,
        3,
        3,
        3,
        4,
    ]


def test_encoding_uses_one_broadcast_join_per_id_and_no_python_udfs(
    tiny_history, tiny_requests
):
    model = QuantileTargetEncoder(statistics=QUANTILE_STATISTICS).fit(tiny_history)
    plan = get_executed_plan(model.transform(tiny_requests))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == len(ID_COLUMNS)
    assert "Python" not in plan


def test_point_in_time_encoding_uses_only_earlier_weeks(tiny_history):
    inflated_df = tiny_history.withColumn(
        DEMAND, F.expr(f"if({WEEK} = 4, 1000, {DEMAND})")
    )
    for history_df in (tiny_history, inflated_df):
        encoded_rows = collect_sorted_rows(
            encode_point_in_time(history_df).select("row_id", *MEDIAN_COLUMNS)
        )
        assert encoded_rows[0] == (0, None, None, None, None, None)
        assert encoded_rows[6] == (6, 2, 10, 2.5, 2.5, 1.5)


def test_jitter_is_bounded_uniform_and_independent(spark, medium_dir):
    result = jittered_training_features(spark, medium_dir).toArrow()
    expected = run_sql(
        medium_dir,
        sql_parts.target_encoding_sql(
            sql_parts.LABELLED_HISTORY, f"row_id, {DEMAND}", MEDIAN_STATISTICS
        ),
    )
    assert_same_rows(result.select(expected.column_names), expected)

    medians = np.array([result[name] for name in MEDIAN_COLUMNS])
    jittered = np.array([result[f"{key}_jittered"] for key in ID_COLUMNS])
    non_zero = (medians != 0).all(axis=0)
    factors = jittered[:, non_zero] / medians[:, non_zero]
    tolerance = 1 / math.sqrt(non_zero.sum())
    assert 0.85 <= factors.min() and factors.max() < 1.15
    for column in factors:
        bin_fractions = np.histogram(column, bins=3, range=(0.85, 1.15))[0] / len(
            column
        )
        assert bin_fractions == pytest.approx([1 / 3] * 3, abs=3 * tolerance)
    for x, y in itertools.combinations(factors, 2):
        assert abs(np.corrcoef(x, y)[0, 1]) < 6 * tolerance


def test_jitter_depends_on_seed_not_partitioning(spark):
    input_df = spark.range(200).withColumn("x", F.col("id").cast("double"))

    def collect_jittered(df, seed):
        return collect_sorted_rows(
            df.select("id", add_jitter("x", ["id"], seed=seed).alias("x"))
        )

    assert (
        collect_jittered(input_df, 1)
        == collect_jittered(input_df.repartition(7), 1)
        != collect_jittered(input_df, 2)
    )
    assert collect_jittered(input_df, 1)[0] == (0, 0.0)
