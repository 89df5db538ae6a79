"""Distributed connected components over an edge list.

Each iteration contracts edges locally within each task, then combines the results with a large-star
and a small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Every
iteration is materialized, and no step requires all edges of a node to be in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize
from shelfcast.settings import Setting

# Approximate limit on the number of edges a task contracts at a time.
EDGES_PER_TASK = Setting("spark.shelfcast.linksPerTask", 1_000_000)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` with its ``component``, the smallest id reachable from it.

    ``edge_list`` has two integer columns. Edge direction, duplicates, self-loops and nulls are
    ignored. The root of each component is omitted from the output.
    """
    edges_per_task = EDGES_PER_TASK.of(edge_list.sparkSession)
    endpoints = [edge_list[index].cast("long") for index in (0, 1)]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("parent")
    )
    while True:
        edges = materialize(edges.filter("id > parent"), "links")
        n_tasks = edges.count() // edges_per_task + 1
        edges = materialize(
            _contract_edges(edges.coalesce(n_tasks), edges_per_task), "links"
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(materialize(_large_star(edges), "links"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes - 1`` of an in-memory graph."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract chunks of about ``edges_per_task`` edges into stars, preserving connectivity."""

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in batches]
        )
        ids, nodes = np.unique(endpoints, return_inverse=True)
        parents = ids[local_connected_components(len(ids), *nodes.reshape(2, -1))]
        return pa.record_batch({"id": ids, "parent": parents}).filter(
            pa.array(ids != parents)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    return edges.mapInArrow(contract_partition, "id long, parent long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    node_roles = edges.selectExpr(
        "stack(2, id, true, parent, false) AS (node, is_child)"
    )
    is_violation = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        node_roles.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("id", "parent")
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return joined.select("id", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other parents to its minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["id"])
    return joined.selectExpr(
        "if(parent = lowest, id, parent) AS id", "lowest AS parent"
    ).distinct()
