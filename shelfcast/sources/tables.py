"""Readers for Parquet tables stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

HISTORY = "demand_history"
REQUESTS = "demand_requests"
REVISIONS = "demand_revisions"
HISTORY_LINES = "history_csv"
REQUEST_LINES = "request_csv"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivery history: row id, week, five id columns, and units sold, returned, demanded."""
    return read_table(spark, data_dir, HISTORY)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read demand forecast requests: request id, week and the five id columns."""
    return read_table(spark, data_dir, REQUESTS)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving and corrected history rows, which may be out of order or duplicated."""
    return read_table(spark, data_dir, REVISIONS)
