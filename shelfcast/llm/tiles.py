"""Tiled pairwise comparison within candidate groups of any size.

A small group is a single tile. A large group is hash-partitioned into blocks, and each tile holds
one or two blocks, which distributes the work across the cluster. Candidate pairs are compared
inside tasks and never materialized as rows; each tile emits only its results.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_offsets
from shelfcast.operators.salting import salted_join

# Row indices for the left and right sides of a tile. A row may appear on both sides.
Tile = tuple[np.ndarray, np.ndarray]
Comparison = Callable[[pa.RecordBatch, Iterable[Tile]], Iterator[pa.RecordBatch]]

_TILE_KEY = ("group", "low", "high")


def compare_in_tiles(
    members: DataFrame,
    items: DataFrame,
    compare: Comparison,
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Compare each new (``fresh``) member of a group with every other member using ``compare``.

    ``members`` is a materialized table with ``group``, ``id``, ``weight`` and ``fresh``, in which
    each id belongs to a bounded number of groups. ``items`` holds the data to compare, keyed by
    ``id``. ``compare`` receives a batch of joined rows and its tiles, and yields batches matching
    ``schema``. ``block_weight`` is the target total weight per block.
    """
    fresh_weight = F.sum(F.col("weight") * F.col("fresh").cast("int"))
    large_groups = (
        members.groupBy("group")
        .agg(
            F.sum("weight").alias("total"),
            F.ceil(fresh_weight / block_weight).alias("n_fresh"),
            F.ceil((F.sum("weight") - fresh_weight) / block_weight).alias("n_settled"),
        )
        .filter(F.col("total") > block_weight)
        .drop("total")
    )
    # Fresh blocks are numbered first and pair with all blocks; others pair only with fresh blocks.
    block = "if(fresh, pmod(hash(id, group), n_fresh), n_fresh + pmod(hash(id, group), n_settled))"
    block_assignments = (
        salted_join(members, large_groups, ["group"], "left")
        .withColumn("block", F.expr(f"coalesce({block}, 0)"))
        .withColumn(
            "n_partners", F.expr("coalesce(n_fresh + if(fresh, n_settled, 0), 1)")
        )
        .filter("n_partners > 0")
        .drop("n_fresh", "n_settled", "weight")
    )
    paired_block = F.expr("explode(sequence(0, n_partners - 1))")
    tiled = (
        block_assignments.join(items.hint("merge"), "id")
        .withColumn("partner", paired_block)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "n_partners")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch, _iter_tiles(batch))

    sorted_tiles = tiled.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "id")
    return sorted_tiles.mapInArrow(compare_partition, schema)


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_tile_start = _tile_offsets(combined)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        buffered = [combined[last_tile_start:]]
    yield from buffered


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    block = batch["block"].to_numpy()
    is_left = (block == batch["low"].to_numpy()) & batch["fresh"].to_numpy(
        zero_copy_only=False
    )
    is_right = block == batch["high"].to_numpy()
    for start, end in pairwise(_tile_offsets(batch).tolist()):
        left, right = (
            mask[start:end].nonzero()[0] + start for mask in (is_left, is_right)
        )
        if end - start > 1 and left.size and right.size:
            yield left, right
