from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from shelfcast.schema import DEMAND
from shelfcast.scratch import materialize, scratch_scope, get_checkpoint_dir


def create_predictions_df(spark, n_rows):
    return (
        spark.range(n_rows)
        .withColumn(DEMAND, (F.col("id") - 5) * 1e9 / 7)
        .repartition(4)
    )


def read_output_lines(output_dir):
    return [path.read_text().splitlines() for path in sorted(output_dir.glob("part-*"))]


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "example").inputFiles()
    assert urlparse(path).path.startswith(urlparse(get_checkpoint_dir(spark)).path)


def test_local_session_uses_fallback_without_setting_checkpoint_dir():
    local_spark = mock.Mock()
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    local_spark.sparkContext.master = "local[2]"
    assert Path(urlparse(get_checkpoint_dir(local_spark)).path).is_dir()
    local_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        (uri,) = materialize(spark.range(3).coalesce(1), "passing").inputFiles()
        assert Path(urlparse(uri).path).exists()
    assert not Path(urlparse(uri).path).exists()
    assert outer_df.count() == 3
