"""Reduce the comparison cost of large leaves while bounding the loss of recall.

Hyperplanes through the origin put a dense cluster into a few large leaves. When it lowers the cost,
such a leaf is split by several sets of hyperplanes through its own centre. Leaves that remain large
are compared exhaustively, except for pairs within the core: these are all linked, and ``crowds``
counts them.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_offsets
from shelfcast.llm.crowds import VECTORS_PER_BLOCK, core_cosine_threshold
from shelfcast.llm.vectors import unit_vectors
from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize

# Maximum probability that two linked members of a leaf share no sub-leaf after it is split.
SPLIT_MISS_PROBABILITY = 0.05

# Members sampled per leaf to plan its split. The plan affects only cost, not the miss bound.
_PLANNING_SAMPLE_SIZE = 256
_PLANS_SCHEMA = "group long, centre array<double>, n_planes long, n_sets long"


def refine_leaves(
    leaves: DataFrame,
    vectors: DataFrame,
    threshold: float,
    max_neighbours: int,
    seed: Sequence[int],
) -> DataFrame:
    """Split large leaves and return the members to compare in tiles.

    ``leaves`` must be a materialized table of ``group`` and ``id``. Two linked members of a leaf
    are compared, or share a core, with probability at least ``1 - SPLIT_MISS_PROBABILITY``. Each
    core keeps ``max_neighbours`` representatives marked ``fresh``. They connect the whole core and
    saturate the neighbour lists of all its members, which flags them as a dense cluster.
    """
    plans = _plan_leaf_splits(leaves, vectors, threshold)
    split_plans = plans.filter("n_sets > 0")
    if not split_plans.isEmpty():
        schema = "group long, set_no long, sides long, id long"
        subleaves = _map_leaves(
            leaves, vectors, split_plans, partial(_split_leaf, threshold, seed), schema
        )
        unsplit_leaves = salted_join(
            leaves, split_plans.select("group"), ["group"], "left_anti"
        )
        subleaves = subleaves.selectExpr(
            "xxhash64(group, set_no, sides) AS group", "id"
        )
        leaves = materialize(unsplit_leaves.unionByName(subleaves), "leaves")
        plans = _plan_leaf_splits(leaves, vectors, threshold)
    if plans.isEmpty():
        return leaves.selectExpr("group", "id", "1 AS weight", "true AS fresh")

    cores = _map_leaves(
        leaves,
        vectors,
        plans,
        partial(_select_core_members, threshold),
        "group long, id long",
    )
    cores = materialize(cores, "cores")
    core_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.xxhash64("group", "id"))
    )
    representatives = cores.withColumn("place", core_rank).filter(
        F.col("place") <= max_neighbours
    )
    flagged = leaves.join(
        cores.withColumn("core", F.lit(1)).hint("merge"), ["group", "id"], "left"
    )
    flagged = flagged.join(representatives.hint("merge"), ["group", "id"], "left")
    fresh_expr = "core IS NULL OR place IS NOT NULL AS fresh"
    return materialize(
        flagged.selectExpr("group", "id", "1 AS weight", fresh_expr), "leaves"
    )


def _plan_leaf_splits(
    leaves: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the centre and hyperplane counts for each leaf larger than one block.

    ``n_sets`` is zero if the leaf is not worth splitting.
    """
    block_size = VECTORS_PER_BLOCK.of(leaves.sparkSession)
    large_leaves = (
        leaves.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size)
    )
    large_leaves = materialize(large_leaves, "sizes")
    if large_leaves.isEmpty():
        return leaves.sparkSession.createDataFrame([], _PLANS_SCHEMA).limit(0)

    def build_plan(sample: pa.Table) -> pa.Table:
        units = _to_unit_matrix(sample["vector"].combine_chunks())
        centre = np.median(units, axis=0)
        n_blocks = sample["size"][0].as_py() / block_size
        n_planes = math.ceil(math.log2(2 * n_blocks))
        required_sets = _count_required_plane_sets(units - centre, n_planes, threshold)

        def estimate_tiles_per_member(n_sets: float) -> float:
            return (
                np.minimum(required_sets, n_sets).mean()
                + (required_sets > n_sets).mean() ** 2 * n_blocks
            )

        n_sets = int(
            min(
                [0, *np.unique(required_sets[required_sets < n_blocks])],
                key=estimate_tiles_per_member,
            )
        )
        columns = [sample["group"][:1], [centre.tolist()], [n_planes], [n_sets]]
        return pa.table(columns, ["group", "centre", "n_planes", "n_sets"])

    is_sampled = (
        F.pmod(F.xxhash64("id", "group"), F.col("size")) < _PLANNING_SAMPLE_SIZE
    )
    sample = (
        salted_join(leaves, large_leaves, ["group"])
        .filter(is_sampled)
        .join(vectors.hint("merge"), "id")
    )
    return materialize(
        sample.groupBy("group").applyInArrow(build_plan, _PLANS_SCHEMA), "plans"
    )


def _map_leaves(
    leaves: DataFrame, vectors: DataFrame, plans: DataFrame, func, schema: str
) -> DataFrame:
    """Apply ``func`` to each leaf's plan, ids and unit vectors, one batch slice at a time."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for start, end in pairwise(run_offsets(batch["group"].to_numpy()).tolist()):
                rows = batch[start:end]
                (plan,) = rows[:1].drop_columns(["id", "vector"]).to_pylist()
                yield from func(
                    plan, rows["id"].to_numpy(), _to_unit_matrix(rows["vector"])
                )

    members = salted_join(leaves, plans, ["group"]).join(vectors.hint("merge"), "id")
    return members.sortWithinPartitions("group").mapInArrow(map_partition, schema)


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return unit_vectors(vectors)[0].reshape(len(vectors), -1)


def _count_required_plane_sets(
    centred: np.ndarray, n_planes: int, threshold: float
) -> np.ndarray:
    """Return the number of hyperplane sets each point needs to meet ``SPLIT_MISS_PROBABILITY``.

    Linked points are at most ``max_distance`` apart, so their angle at the centre is at most
    ``asin(max_distance / radius)``, using either point's radius. The bound does not hold within
    ``max_distance`` of the centre, so the result for those points is infinity.
    """
    max_distance = math.sqrt(2 - 2 * min(threshold, 0.9999))
    radii = np.linalg.norm(centred, axis=1)
    collision_prob = (
        1 - np.arcsin(max_distance / np.maximum(radii, max_distance)) / math.pi
    ) ** n_planes
    return np.where(
        radii > max_distance,
        np.ceil(math.log(SPLIT_MISS_PROBABILITY) / np.log1p(-collision_prob)),
        np.inf,
    )


def _split_leaf(
    threshold: float,
    seed: Sequence[int],
    plan: dict,
    ids: np.ndarray,
    units: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Assign each point to one sub-leaf per hyperplane set it requires.

    Points that require more sets than planned also share one overflow sub-leaf.
    """
    centred = units - plan["centre"]
    required_sets = _count_required_plane_sets(centred, plan["n_planes"], threshold)

    def build_batch(set_no: int, hash_codes, mask: np.ndarray) -> pa.RecordBatch:
        keys = [
            np.full(mask.sum(), key, np.int64)
            for key in (plan["group"], set_no, hash_codes)
        ]
        return pa.record_batch([*keys, ids[mask]], ["group", "set_no", "sides", "id"])

    yield build_batch(-1, 0, required_sets > plan["n_sets"])
    rng = np.random.default_rng([*seed, plan["group"] % 2**64])
    for set_no in range(plan["n_sets"]):
        mask = required_sets > set_no
        sign_bits = (
            centred[mask] @ rng.normal(size=(units.shape[1], plan["n_planes"])) > 0
        )
        yield build_batch(set_no, sign_bits @ (1 << np.arange(plan["n_planes"])), mask)


def _select_core_members(
    threshold: float, plan: dict, ids: np.ndarray, units: np.ndarray
) -> Iterator[pa.RecordBatch]:
    in_core = units @ plan["centre"] > core_cosine_threshold(
        threshold
    ) * np.linalg.norm(plan["centre"])
    yield pa.record_batch(
        {"group": np.full(in_core.sum(), plan["group"]), "id": ids[in_core]}
    )
