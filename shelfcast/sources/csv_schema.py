"""CSV schema inference. Types are inferred from all values, without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.csv_fields import (
    TYPE_NAMES,
    field_value,
    split_fields,
    type_rank,
)
from shelfcast.sources.csv_lines import FILE_NAME, LINE_KEY, LINE_NO, LINE_TEXT, Lines
from shelfcast.sources.csv_records import data_lines, header_names, pick_fields


def infer_column_types(lines: Lines) -> DataFrame:
    """Return the 1-based position, name, inferred type and value counts of each column per file."""
    headers = lines.headers().select(FILE_NAME, header_names().alias("header"))
    lines_with_layout = lines.with_layouts(F.size(header_names()).alias("header_size"))
    fields = F.slice(split_fields(F.col(LINE_TEXT)), 1, F.col("header_size"))
    type_ranks = F.transform(F.transform(fields, field_value), type_rank)
    position_stats = (
        data_lines(lines, lines_with_layout, type_ranks.alias("ranks"))
        .select(FILE_NAME, F.posexplode_outer("ranks").alias("position", "type_rank"))
        .groupBy(FILE_NAME, "position")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("type_rank") != TYPE_NAMES.index("empty")).alias(
                "n_values"
            ),
            F.max("type_rank").alias("type_rank"),
        )
    )
    # Every data line has a first field, so the maximum count is the file's data line count.
    file_stats = position_stats.groupBy(FILE_NAME).agg(
        F.max("n_lines").alias("n_lines"),
        F.expr(
            "map_from_entries(collect_list((position, (n_values, type_rank)))) AS seen"
        ),
    )
    column_stats = F.try_element_at("seen", "position")
    n_values = F.zeroifnull(column_stats["n_values"])
    return (
        headers.join(file_stats, FILE_NAME, "left")
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .select(
            FILE_NAME,
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.lit(list(TYPE_NAMES))[F.zeroifnull(column_stats["type_rank"])].alias(
                "inferred_type"
            ),
            n_values.alias("n_values"),
            (F.zeroifnull("n_lines") - n_values).alias("n_missing"),
        )
    )


def infer_schema(lines: Lines) -> dict[str, str]:
    """Return the widest type of each named column across files, in order of first appearance."""
    type_width = F.array_position(F.lit(list(TYPE_NAMES)), F.col("inferred_type"))
    column_types = (
        infer_column_types(lines)
        .filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(
            F.max_by("inferred_type", type_width),
            F.min(F.struct(FILE_NAME, "column_no")),
        )
    )
    return {
        name: dtype
        for name, dtype, _ in sorted(column_types.collect(), key=lambda row: row[2])
    }


def read_inferred(lines: Lines) -> DataFrame:
    """Return one typed row per data line, with file name, line number and all files' columns.

    Column names keep their header spelling. Columns with no values are read as strings.
    """
    schema = infer_schema(lines)
    if not schema:
        return (
            lines.headers()
            .select(FILE_NAME, F.lit(0).cast("bigint").alias(LINE_NO))
            .limit(0)
        )
    fields_df, values = pick_fields(lines, list(schema))
    dtypes = ["string" if dtype == "empty" else dtype for dtype in schema.values()]
    # Casts can only fail on header lines, which are filtered out afterwards.
    columns = [
        values[i].try_cast(dtype).alias(f"column_{i}") for i, dtype in enumerate(dtypes)
    ]
    typed_df = data_lines(lines, fields_df, *columns)
    return typed_df.toDF(*_deduplicate_column_names([*LINE_KEY, *schema]))


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make names unique by appending underscores to case-insensitive duplicates."""
    names_by_lowercase = {}
    for name in names:
        while name.lower() in names_by_lowercase:
            name += "_"
        names_by_lowercase[name.lower()] = name
    return list(names_by_lowercase.values())
