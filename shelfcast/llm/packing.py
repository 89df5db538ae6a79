"""Pack tokenized documents into training sequences using minimum bin slack (MBS) bin packing.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram with at most ``capacity`` rows. Spark then ranks the chunks within each
length and joins them to their slots by rank. The plan is independent of the partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    list_offsets,
    lists,
    offsets_from_sizes,
    offsets_to_segment_ids,
    pack,
    sanitize_text,
    iter_text_slices,
)
from shelfcast.llm.bpe import BpeTokenizer
from shelfcast.scratch import materialize

# Approximate number of equal-sized shards used for ranking, so common lengths do not cause skew.
_N_SHARDS = 16_384

_SLOT_COLUMNS = (
    "_length",
    "_first_rank",
    "_end_rank",
    "_copies",
    "_first_sequence",
    "_offset",
)

PackingPlan = list[tuple[Counter, int]]


def chunk_documents(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of up to ``capacity``.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``. ``ids`` is an array, or a binary value of little-endian 32-bit integers
    if ``as_bytes`` is set. Only a document's first chunk can be shorter than ``capacity``. Null or
    empty text yields one chunk containing ``eos_id``. Each row is chunked independently, even if
    its id is null or duplicated.
    """
    encode = tokenizer.task_encoder()
    texts = documents.select(id_col, sanitize_text(text_col))
    names = [id_col, "piece", "start", "length", "ids"]
    build_ids, ids_type = (pack, "binary") if as_bytes else (lists, "array<int>")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch[1]):
                encoded = encode(batch[1][row_slice])
                offsets = list_offsets(encoded)
                ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id)
                n_full, remainder = np.divmod(np.diff(offsets), capacity)
                chunk_offsets = offsets_from_sizes(n_full + 1)
                doc_idx = offsets_to_segment_ids(chunk_offsets)
                chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
                end = remainder[doc_idx] + 1 + chunk_idx * capacity
                start = np.maximum(end - capacity, 0)
                doc_ids = batch[0][row_slice].take(doc_idx)
                columns = [doc_ids, chunk_idx.astype(np.int32), start, end - start]
                yield pa.record_batch(
                    [*columns, build_ids(ids, offsets_from_sizes(end - start))], names
                )

    id_type = texts.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids {ids_type}"
    return texts.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Chunks of equal length are assigned slots
    in an order determined by ``keys``; rows with null or duplicate keys still get their own slot.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    spark = chunks.sparkSession
    row = F.struct(
        *[f"`{name}`" for name in chunks.drop("sequence_id", "offset").columns]
    )
    staged = chunks.select(
        row.alias("_row"),
        F.col("length").cast("long").alias("length"),
        F.xxhash64(*keys).alias("_order"),
    )
    staged = materialize(staged, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have a length between 1 and {capacity}.")

    # Safe to broadcast: each combination nearly exhausts one length, so capacity bounds the size.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_bins(histogram, capacity)))
    )
    join_condition = F.expr(
        "length = _length AND _rank >= _first_rank AND _rank < _end_rank"
    )
    return (
        _add_rank(staged, histogram)
        .join(slots, join_condition)
        .selectExpr(
            "_row.*",
            "_first_sequence + (_rank - _first_rank) div _copies AS sequence_id",
            "_offset + (_rank - _first_rank) % _copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each chunk's document and offset."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", id_col, "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces")[id_col].alias("documents"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return (combination, bin count) pairs, where a combination maps length to chunk count.

    Unconstrained filling can exhaust the short chunks needed to fill the gaps left by long ones.
    A second plan therefore seeds each bin with the longest remaining chunk, and the plan with
    fewer bins is returned.
    """
    plans = [
        _fill_bins(histogram, capacity, longest_first)
        for longest_first in (False, True)
    ]
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, longest_first: bool
) -> PackingPlan:
    """Greedily fill each bin with the minimum-slack combination of the remaining chunks.

    A combination stays optimal until its chunks run out, so all its bins are filled in one step.
    """
    remaining, plan = +Counter(histogram), []
    while remaining:
        seed = Counter([max(remaining)] if longest_first else [])
        combination = seed + find_fullest_combination(
            remaining - seed, capacity - sum(seed)
        )
        n_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        plan.append((combination, n_bins))
        remaining -= {length: copies * n_bins for length, copies in combination.items()}
    return plan


def find_fullest_combination(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts per length that minimize one bin's slack (bounded subset sum).

    Ties are broken in favor of longer chunks, which saves the short ones for filling later bins.
    """
    capacity_mask = (2 << capacity) - 1
    # Bit s of ``sums`` is set if some subset of the chunks seen so far has total length s.
    sums, shorter_sums_by_length = 1, {}
    for length in sorted(histogram):
        shorter_sums_by_length[length] = sums
        n_remaining = min(histogram[length], capacity // length)
        group_size = 1
        while n_remaining:
            group_size = min(group_size, n_remaining)
            sums |= sums << group_size * length & capacity_mask
            n_remaining = n_remaining - group_size
            group_size = group_size * 2

    combination = Counter()
    target_sum = sums.bit_length() - 1
    for length, shorter_sums in reversed(shorter_sums_by_length.items()):
        copies = min(histogram[length], target_sum // length)
        while copies and not shorter_sums >> target_sum - copies * length & 1:
            copies -= 1
        if copies:
            combination[length] = copies
            target_sum -= copies * length
    return combination


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build one row per combination and length, mapping a rank range to sequences and offsets."""
    rows, n_assigned, sequence_id = [], Counter(), 0
    for combination, n_bins in plan:
        offset = 0
        for length, copies in combination.items():
            first_rank = n_assigned[length]
            n_assigned[length] += copies * n_bins
            rows.append(
                (length, first_rank, n_assigned[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _add_rank(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``_rank``, a zero-based row number among chunks of the same length."""
    shard_size = sum(histogram.values()) // _N_SHARDS + 1
    lengths = range(max(histogram, default=0) + 1)
    n_shards = ", ".join(
        str(histogram.get(length, 0) // shard_size + 1) for length in lengths
    )
    sharded = chunks.withColumn(
        "_shard", F.expr(f"pmod(_order, array({n_shards})[int(length)])")
    )

    # Safe to collect: at most _N_SHARDS rows, plus one per length.
    sizes = sharded.groupBy("length", "_shard").count().toArrow().to_pandas()
    sizes = sizes.sort_values(["length", "_shard"], ignore_index=True)
    sizes["_earlier"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    shard_offsets = chunks.sparkSession.createDataFrame(pa.Table.from_pandas(sizes))
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "_shard").orderBy("_order")
    )
    return sharded.join(F.broadcast(shard_offsets), ["length", "_shard"]).withColumn(
        "_rank", F.col("_earlier") + rank_in_shard - 1
    )
