"""Data quality checks on raw CSV files before a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.csv_lines import FILE_NAME, Lines
from shelfcast.sources.csv_records import (
    BAD_NUMBER,
    FIELD_COUNT,
    all_lines,
    parse_integers,
)


def audit_files(lines: Lines, fields: Sequence[str]) -> DataFrame:
    """Count the missing ``fields`` and the empty, malformed and valid lines in each file."""
    is_data = ~F.col("is_header") & ~F.col("is_empty")
    parse_error = F.col("fault")
    return (
        all_lines(lines, parse_integers(lines, fields), "n_missing_columns", "fault")
        .groupBy(FILE_NAME)
        .agg(
            F.max("n_missing_columns").alias("n_missing_columns"),
            F.count_if(~F.col("is_header") & F.col("is_empty")).alias("n_empty"),
            F.count_if(is_data).alias("n_data"),
            F.count_if(is_data & (parse_error == FIELD_COUNT)).alias("n_field_count"),
            F.count_if(is_data & (parse_error == BAD_NUMBER)).alias("n_bad_number"),
            F.count_if(is_data & parse_error.isNull()).alias("n_sound"),
        )
    )
