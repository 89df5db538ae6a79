"""Scratch storage for intermediate results that must survive executor loss.

Results are written as Parquet to a per-application directory under ``spark.checkpoint.dir``. They
are deleted when the application exits, or earlier when using ``scratch_scope``.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import TemporaryFolder

_session_temp_dirs: dict[str, TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A directory must be configured except in local mode, where executors share one machine and the
    system temporary directory is the default.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory, with ``label`` as its name prefix."""
    temp_dir = _scope.get()
    if temp_dir is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _session_temp_dirs:
            _session_temp_dirs[app_id] = TemporaryFolder(
                spark, get_checkpoint_dir(spark)
            )
        temp_dir = _session_temp_dirs[app_id]
    return f"{temp_dir.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(temp_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def releases_scratch(job: Callable) -> Callable:
    """Decorate a job to run in its own scratch scope. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    rows: DataFrame,
    label: str,
    compression: str = "snappy",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.options(**(options or {})).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
