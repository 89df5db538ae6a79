"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import files
from shelfcast.sources.csv_lines import LINE_SCHEMA, is_line_archive, with_source


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. An empty directory requires ``schema``."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so use a glob that matches only this file.
    if files.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_csv_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw CSV lines from a directory or line archive. Files must be complete on arrival.

    An archive may split one CSV file across several part files, so all new parts form one batch.
    """
    if is_line_archive(path):
        return read_parquet_stream(spark, path, LINE_SCHEMA)
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_source(reader.text(path), path)
