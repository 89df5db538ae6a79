"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one weighted point. Random hyperplanes provide each point's
initial neighbours. Each iteration then compares a point's neighbours with one another (the local
join), and every point keeps the nearest found so far. A neighbour list grows when it fills up with
links. Once an iteration finds no new links, recall is audited against brute force; if it is too
low, the search continues with new hyperplanes.

A point is *saturated* if its list is still full of links at maximum capacity, which places it in a
dense cluster. Enumerating such a cluster's links is quadratic in its size, so ``crowds`` counts
them exactly instead. Truncating the lists does not affect connectivity: every tile also emits
*spanning edges*, which have a null cosine and connect each point to the first point of its
component within the tile. The graph therefore grows only with the number of points.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lists
from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.llm.crowds import VECTORS_PER_BLOCK, count_dense_cluster_links
from shelfcast.llm.leaves import SPLIT_MISS_PROBABILITY, refine_leaves
from shelfcast.llm.recall import audit_recall
from shelfcast.llm.tiles import Tile, compare_in_tiles
from shelfcast.llm.vectors import gather_matrix, unit_vectors
from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize

_EDGES_SCHEMA = "id long, neighbour long, cosine double"
_EDGES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Vectors are linked if their cosine similarity is at least ``threshold``. Neighbour lists grow
    from ``n_neighbours`` entries to ``max_neighbours``, beyond which links are counted rather than
    stored. Hyperplanes partition each label into leaves of about ``leaf_size`` points, with enough
    repetitions that a pair at the threshold shares no leaf with probability at most ``seed_miss``.

    The recall audit samples ``audit_points`` points inside dense clusters and as many outside, and
    compares them with all other points. Each stratum is sampled further until ``audit_linked`` of
    its points have a link. The search fails unless both strata reach ``min_recall`` within
    ``max_attempts`` attempts.
    """

    threshold: float = 0.98
    n_neighbours: int = 4
    max_neighbours: int = 32
    leaf_size: int = 128
    seed_miss: float = 1e-3
    audit_points: int = 1024
    audit_linked: int = 256
    min_recall: float = 0.95
    max_attempts: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.n_neighbours <= self.max_neighbours:
            raise ValueError(
                "A list must start with between 1 and max_neighbours entries."
            )
        if min(self.audit_points, self.audit_linked) < 1:
            raise ValueError("The audit needs at least one point with a link.")


class NearDuplicates(NamedTuple):
    """Result of a near-duplicate search.

    ``groups`` has one row per input row. ``links`` holds pairs of distinct vectors, each identified
    by its smallest id. Within a dense cluster, ``links`` includes only each point's nearest
    neighbours, while ``groups`` accounts for all links.
    """

    groups: DataFrame
    links: DataFrame
    recall: float


class LowRecallError(RuntimeError):
    """Raised when the audited recall is still below ``min_recall`` after the last attempt."""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> NearDuplicates:
    """Link vectors of the same label and dimension whose cosine similarity meets the threshold.

    Similarity is computed in double precision. If ``label_col`` is None, labels are ignored.

    ``groups`` contains the integer id, ``n_links`` (the number of other vectors linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept``. A row is never
    linked if its id or label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Rows with the same id are deduplicated to their minimum vector.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    points, id_to_point = _deduplicate_vectors(rows, descent)
    point_stats, graph, recall = _search_neighbours(points, descent)
    id_stats = salted_join(
        id_to_point, point_stats.withColumnRenamed("id", "point"), ["point"]
    )
    component = F.coalesce("component", "id")
    groups = rows.join(id_stats.hint("merge"), "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
    endpoints = F.least("id", "neighbour").alias("id"), F.greatest(
        "id", "neighbour"
    ).alias("neighbour")
    links = (
        _filter_links(graph, descent)
        .groupBy(*endpoints)
        .agg(F.max("cosine").alias("cosine"))
    )
    return NearDuplicates(groups, links, recall)


def _deduplicate_vectors(
    rows: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors and a mapping from each id to its representative ``point``.

    ``space`` identifies the points that can be compared (same label and dimension), and
    ``n_planes`` is the number of hyperplanes that partition it into leaves.
    """
    valid_rows = rows.where(
        F.isnotnull("id")
        & F.isnotnull("label")
        & F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )
    value = F.struct(F.xxhash64("label", F.size("vector")).alias("space"), "vector")
    vectors = (
        valid_rows.groupBy("id")
        .agg(F.min(value).alias("value"))
        .select("id", "value.*")
    )
    vectors = materialize(vectors, "vectors")

    distinct_vectors = vectors.groupBy("space", "vector").agg(
        F.min("id").alias("point"), F.count("*").alias("copies")
    )
    id_to_point = materialize(
        salted_join(vectors, distinct_vectors, ["space", "vector"]), "points"
    )
    points = id_to_point.where("id = point").drop("point")
    n_planes = F.ceil(F.log2(F.ceil(F.count("*") / descent.leaf_size))).cast("int")
    spaces = points.groupBy("space").agg(n_planes.alias("n_planes"))
    points = materialize(salted_join(points, spaces, ["space"]), "points")
    return points, id_to_point.select("id", "point")


def _search_neighbours(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Run NN-descent and return the ``_summarise_links`` output, the graph and audited recall."""
    local_join = partial(
        compare_in_tiles,
        compare=partial(_propose_neighbours, descent),
        schema=_EDGES_SCHEMA,
        block_weight=2 * descent.leaf_size,
    )
    vectors = points.select("id", "vector")
    block_size = VECTORS_PER_BLOCK.of(points.sparkSession)
    graph = points.selectExpr("id", "id AS neighbour", "0D AS cosine").limit(0)
    candidate_groups = points.selectExpr("id AS group", "id").limit(0)

    for attempt in range(descent.max_attempts):
        leaves = materialize(_assign_leaves(points, descent, attempt), "leaves")
        seed = descent.seed, attempt
        leaves = refine_leaves(
            leaves, vectors, descent.threshold, descent.max_neighbours, seed
        )
        initial_edges = local_join(
            leaves, vectors.withColumn("floor", F.lit(-2.0)), block_weight=block_size
        )
        graph = _update_neighbour_lists(graph, initial_edges, descent)
        prev_n_links = None
        n_links = _filter_links(graph, descent).count()
        while n_links != prev_n_links:
            candidate_groups = materialize(
                _build_candidate_groups(graph, candidate_groups, descent), "circles"
            )
            graph = _update_neighbour_lists(
                graph,
                local_join(candidate_groups, _with_min_cosines(vectors, graph)),
                descent,
            )
            prev_n_links = n_links
            n_links = _filter_links(graph, descent).count()
        point_stats = materialize(_summarise_links(points, graph, descent), "tally")
        recall = audit_recall(
            point_stats,
            descent.threshold,
            descent.audit_points,
            descent.audit_linked,
            descent.seed,
        )
        if recall >= descent.min_recall:
            return point_stats, graph, recall
    raise LowRecallError(
        f"Recall is {recall:.3f} after {descent.max_attempts} attempts."
    )


def _filter_links(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    return graph.where(F.col("cosine") >= descent.threshold)


def _find_saturated_points(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the ids of points whose neighbour list holds ``max_neighbours`` links."""
    return (
        _filter_links(graph, descent)
        .where(F.col("rank") == descent.max_neighbours)
        .select("id")
    )


def _summarise_links(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return each point with its ``component`` and its counts of linked points and vectors."""
    edges = graph.where(F.isnull("cosine") | (F.col("cosine") >= descent.threshold))
    components = connected_components(edges.select("id", "neighbour"))
    with_components = points.join(components.hint("merge"), "id", "left")
    with_components = with_components.withColumn("group", F.coalesce("component", "id"))

    # Points that link to a saturated point count as dense too, so all other links are in the lists.
    links = _filter_links(graph, descent)
    saturated = _find_saturated_points(graph, descent)
    links_to_saturated = salted_join(
        links, saturated.toDF("neighbour"), ["neighbour"], "left_semi"
    )
    dense_ids = materialize(
        saturated.union(links_to_saturated.select("id")).distinct(), "crowded"
    ).hint("merge")
    dense_counts = count_dense_cluster_links(
        with_components.join(dense_ids, "id", "left_semi"), descent.threshold
    )

    sparse_links = links.join(dense_ids, "id", "left_anti")
    symmetric_links = sparse_links.selectExpr(
        "stack(2, id, neighbour, neighbour, id) AS (id, neighbour)"
    )
    weighted_links = symmetric_links.distinct().join(
        points.select("id", "copies").hint("merge"), "id"
    )
    link_counts = (
        dense_counts.union(weighted_links.selectExpr("neighbour", "1L", "copies"))
        .groupBy("id")
        .agg(F.sum("n_points").alias("n_points"), F.sum("n_vectors").alias("n_vectors"))
    )
    flagged = with_components.join(
        dense_ids.withColumn("crowded", F.lit(True)), "id", "left"
    )
    return flagged.join(link_counts.hint("merge"), "id", "left").selectExpr(
        "id",
        "space",
        "vector",
        "crowded IS NOT NULL AS crowded",
        "group AS component",
        "zeroifnull(n_points) AS n_points",
        "copies - 1 + zeroifnull(n_vectors) AS n_links",
    )


def _assign_leaves(
    points: DataFrame, descent: NNDescentConfig, attempt: int
) -> DataFrame:
    """Assign each point to one leaf per set of random hyperplanes, by its projection signs."""
    n_planes = points.agg(F.max("n_planes")).first()[0] or 1
    collision_prob = (
        1 - math.acos(min(descent.threshold, 0.9999)) / math.pi
    ) ** n_planes
    n_sets = math.ceil(
        math.log(descent.seed_miss)
        / math.log1p(-collision_prob * (1 - SPLIT_MISS_PROBABILITY))
    )

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        values, offsets = unit_vectors(vectors)
        hash_codes = np.zeros((len(vectors), n_sets), np.int64)
        for dimension in np.unique(np.diff(offsets)):
            indices = np.flatnonzero(np.diff(offsets) == dimension)
            rng = np.random.default_rng([descent.seed, attempt])
            planes = rng.normal(size=(dimension, n_sets * n_planes))
            projections = gather_matrix(values, offsets, indices) @ planes
            hash_codes[indices] = (projections > 0).reshape(-1, n_sets, n_planes) @ (
                1 << np.arange(n_planes)
            )
        return lists(hash_codes.ravel(), np.arange(len(vectors) + 1) * n_sets)

    hashed_points = points.select(
        "*", F.posexplode(F.arrow_udf(hash_vectors, "array<long>")("vector"))
    )
    leaf_expr = "xxhash64(space, pos, col % shiftleft(1L, n_planes)) AS group"
    return hashed_points.selectExpr(leaf_expr, "id")


def _build_candidate_groups(
    graph: DataFrame, previous_groups: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Group each point with its nearest and reverse nearest neighbours for one iteration.

    A linked point also joins the group of the smallest id within two hops, which brings a dense
    cluster into a single group. Two kinds of member are not marked ``fresh``, as they need not be
    compared with one another: those that were in the group in the previous iteration, and
    saturated points, whose links are counted later.
    """
    nearest = graph.where(F.col("rank") <= descent.n_neighbours)
    members = nearest.selectExpr(
        "stack(3, id, neighbour, neighbour, id, id, id) AS (group, id)"
    )
    min_linked_id = F.least("id", F.min("neighbour").over(Window.partitionBy("id")))
    two_hop_members = (
        _filter_links(graph, descent)
        .select("neighbour", min_linked_id.alias("anchor"))
        .groupBy(F.col("neighbour").alias("id"))
        .agg(F.min("anchor").alias("group"))
    )
    current_groups = members.unionByName(two_hop_members).withColumn("now", F.lit(True))
    saturated = _find_saturated_points(graph, descent).withColumn(
        "saturated", F.lit(True)
    )
    return (
        current_groups.union(previous_groups.select("group", "id", F.lit(False)))
        .groupBy("group", "id")
        .agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("fresh"))
        .where("now")
        .join(saturated.hint("merge"), "id", "left")
        .selectExpr(
            "group", "id", "1 AS weight", "fresh AND saturated IS NULL AS fresh"
        )
    )


def _with_min_cosines(vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """Add ``floor``, the cosine a candidate must exceed to enter a point's neighbour list."""
    min_cosines = graph.where("rank = capacity").selectExpr("id", "cosine AS floor")
    return vectors.join(min_cosines.hint("merge"), "id", "left").fillna({"floor": -2.0})


def _update_neighbour_lists(
    graph: DataFrame, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the graph, keeping each point's spanning edges and nearest neighbours.

    A list's capacity doubles until it exceeds the point's link count, up to ``max_neighbours``.
    """
    rank_window = Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbour")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_links = F.count_if(F.col("cosine") >= descent.threshold).over(unbounded_window)
    n_doublings = F.ceil(F.log2(F.floor(n_links / descent.n_neighbours) + 1))
    uncapped_capacity = (descent.n_neighbours * F.pow(F.lit(2), n_doublings)).cast(
        "long"
    )
    ranked = (
        candidates.union(graph.select(*candidates.columns))
        .repartition("id")
        .groupBy("id", "neighbour", F.isnull("cosine"))
        .agg(F.max("cosine").alias("cosine"))
        .select(
            *candidates.columns,
            F.row_number().over(rank_window).alias("rank"),
            F.least(uncapped_capacity, F.lit(descent.max_neighbours)).alias("capacity"),
        )
    )
    return materialize(ranked.where("rank <= capacity OR cosine IS NULL"), "graph")


def _propose_neighbours(
    descent: NNDescentConfig, rows: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's spanning edges and the candidate neighbours of its points."""
    ids = rows["id"].to_numpy()
    min_cosines = rows["floor"].to_numpy()
    values, offsets = unit_vectors(rows["vector"])

    def select_candidates(
        cosines: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ):
        is_candidate = _top_n_mask(cosines, descent.n_neighbours) & (
            cosines > min_cosines[sources, None]
        )
        if (is_linked := cosines >= descent.threshold).any():
            is_candidate |= is_linked & _top_n_mask(cosines, descent.max_neighbours)
        i, j = np.nonzero(is_candidate)
        return ids[sources[i]], ids[targets[j]], cosines[i, j]

    def build_spanning_edges(sources: np.ndarray, targets: np.ndarray):
        nodes, endpoints = np.unique([sources, targets], return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        non_root = nodes != roots
        return (
            ids[nodes[non_root]],
            ids[roots[non_root]],
            np.full(non_root.sum(), np.nan),
        )

    def to_record_batch(chunks: list) -> pa.RecordBatch:
        columns = [
            pa.array(np.concatenate(arrays), from_pandas=True)
            for arrays in zip(*chunks)
        ]
        return pa.record_batch(columns, ["id", "neighbour", "cosine"])

    edge_buffer, n_buffered = [], 0
    for left, right in tiles:
        cosines = (
            gather_matrix(values, offsets, left)
            @ gather_matrix(values, offsets, right).T
        )
        cosines[left[:, None] == right] = -np.inf
        if np.array_equal(left, right):
            tile_edges = [
                select_candidates(np.maximum(cosines, cosines.T), left, right)
            ]
        else:
            tile_edges = [
                select_candidates(cosines, left, right),
                select_candidates(cosines.T, right, left),
            ]
        i, j = np.nonzero(cosines >= descent.threshold)
        if len(i):
            tile_edges.append(build_spanning_edges(left[i], right[j]))
        edge_buffer += tile_edges
        n_buffered += sum(len(sources) for sources, _, _ in tile_edges)
        if n_buffered >= _EDGES_PER_BATCH:
            yield to_record_batch(edge_buffer)
            edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield to_record_batch(edge_buffer)


def _top_n_mask(cosines: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the ``n`` highest cosines in each row, including ties."""
    n = min(n, cosines.shape[1])
    return cosines >= np.partition(cosines, -n, axis=1)[:, -n, None]
