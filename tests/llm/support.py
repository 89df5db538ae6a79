"""Helpers and reference implementations for the corpus operators. All test text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "lines",
    "score",
    "label",
    "rank",
    "n",
    "component",
    "first",
)


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        if name not in schema.names:
            table = table.append_column(name, pa.repeat(name, len(table)))
    return spark.createDataFrame(table).coalesce(2)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ba", "ke", "lo", "mi", "nu", "ra", "sé", "ti", "vo", "zu", "an", "el")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(component[node] for node in edge)
        if low < high:
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return component
