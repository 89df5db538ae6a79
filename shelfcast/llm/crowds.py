"""Exact link counts within dense clusters of near-duplicate vectors, without emitting pairs.

Vectors within half the threshold angle of their cluster's centroid form its *core*. By the triangle
inequality all core members are linked, so a simple aggregation counts their links. Only non-core
members need pairwise comparisons, which run in tiles that return one row per member.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import list_offsets, lists
from shelfcast.llm.tiles import Tile, compare_in_tiles
from shelfcast.llm.vectors import gather_matrix, unit_vectors
from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize
from shelfcast.settings import Setting

# Number of vectors on each side of a comparison tile.
VECTORS_PER_BLOCK = Setting("spark.shelfcast.vectorsPerBlock", 1024)

# Safety margin on the core threshold, so rounding errors cannot count a pair below the threshold.
_CORE_MARGIN = 1e-9


def count_dense_cluster_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts that sum, per ``id``, to its number of links within its ``group``.

    ``members`` has one row per id, with a finite, non-zero ``vector`` of multiplicity ``copies``.
    ``n_points`` counts the other members with cosine similarity of at least ``threshold``, and
    ``n_vectors`` sums their ``copies``.
    """
    flagged_members = _mark_core_members(members, threshold)
    core = flagged_members.filter("NOT fresh").select("group", "id", "copies")
    core_sizes = core.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("copies").alias("total")
    )
    core_counts = salted_join(core, core_sizes, ["group"]).selectExpr(
        "id", "size - 1 AS n_points", "total - copies AS n_vectors"
    )
    pairwise_counts = compare_in_tiles(
        flagged_members.selectExpr("group", "id", "1 AS weight", "fresh"),
        flagged_members.select("id", "copies", "unit"),
        partial(_count, threshold),
        "id long, n_points long, n_vectors long",
        VECTORS_PER_BLOCK.of(members.sparkSession),
    )
    return core_counts.union(pairwise_counts)


def core_cosine_threshold(threshold: float) -> float:
    """Return the cosine similarity to a centroid above which all vectors are mutually linked."""
    return math.sqrt((1 + threshold) / 2) + _CORE_MARGIN


def _mark_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Normalise vectors into ``unit`` and flag members outside their group's core as ``fresh``."""

    def normalise_vectors(vectors: pa.Array) -> pa.Array:
        return lists(*unit_vectors(vectors))

    unit_vector = F.arrow_udf(normalise_vectors, "array<double>")("vector").alias(
        "unit"
    )
    normalised = materialize(
        members.select("group", "id", "copies", unit_vector), "crowds"
    )
    centroids = (
        normalised.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
                "centre"
            )
        )
    )
    # Floating-point sums are order-dependent, so materialize to give all members the same centroid.
    with_centroids = salted_join(
        normalised, materialize(centroids, "centres"), ["group"]
    )
    in_core = _dot("unit", "centre") > core_cosine_threshold(threshold) * F.sqrt(
        _dot("centre", "centre")
    )
    return materialize(
        with_centroids.withColumn("fresh", ~in_core).drop("centre"), "crowds"
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _count(
    threshold: float, rows: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[pa.RecordBatch]:
    vectors = rows["unit"].flatten().to_numpy(), list_offsets(rows["unit"])
    weights = np.column_stack([np.ones(len(rows)), rows["copies"].to_numpy()])
    counts = np.zeros_like(weights)
    for left, right in tiles:
        adjacency = (
            gather_matrix(*vectors, left) @ gather_matrix(*vectors, right).T
            >= threshold
        )
        adjacency &= left[:, None] != right
        counts[left] += adjacency @ weights[right]
        is_right_only = ~np.isin(right, left)
        counts[right[is_right_only]] += adjacency[:, is_right_only].T @ weights[left]
    yield pa.record_batch(
        [rows["id"], *counts.T.astype(np.int64)], ["id", "n_points", "n_vectors"]
    )
