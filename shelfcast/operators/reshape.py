"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending ``label_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(
    df: DataFrame, specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute a small report of global aggregates in one pass.

    Each item in ``specs`` defines one output row, mapping column names to literals or aggregate
    expressions. All output rows are returned even if ``df`` is empty.
    """
    structs = [
        F.struct(*[F.lit(expr).alias(name) for name, expr in row.items()])
        for row in specs
    ]
    return df.agg(F.array(*structs).alias("report")).select(F.inline("report"))


def pad_groups(df: DataFrame, **labels: Iterable[str]) -> DataFrame:
    """Add a null-padded row per combination of ``labels``, so that no group is empty."""
    padding = df.sparkSession.range(0, 1, 1, 1).select()
    for name, values in labels.items():
        padding = padding.withColumn(name, F.explode(F.lit(list(values))))
    return df.unionByName(padding, allowMissingColumns=True)
