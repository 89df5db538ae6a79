"""Find near-duplicate documents by min-max hashing, verified against their full shingle sets.

Each permutation of the shingle hashes yields two signature values, its minimum and its maximum (Ji
et al., "Min-Max Hash for Jaccard Similarity", 2013). Documents that match on a band of values share
an LSH bucket. Buckets are never expanded into pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot (smallest id). This connects most groups.
3. Remaining members that are still in different components are compared in tiles. In large groups,
   such as pages built from one template, pairs that are provably below the threshold are pruned.

The resulting components are the same as if every pair in every bucket had been checked.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    distinct,
    lists,
    mix64,
    offsets_from_sizes,
    offsets_to_segment_ids,
    pack,
    iter_slices,
    make_text_udf,
    unpack,
)
from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.llm.tiles import Tile, compare_in_tiles
from shelfcast.llm.words import split_words
from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize
from shelfcast.settings import Setting

# Shingle budget for one side of a tile. Each document adds a fixed overhead to its shingle count.
SHINGLES_PER_BLOCK = Setting("spark.shelfcast.shinglesPerBlock", 500_000)
_DOCUMENT_WEIGHT = 500

# Above this many blocks, counting a group's shingles is cheaper than comparing all its members.
_CROWD_BLOCKS = 8

# Use the widest band in which a pair at the threshold still collides with this probability.
_BAND_HIT_RATE = 0.25
_MAX_BAND_WIDTH = 32

_HASHED_AT_ONCE = 1 << 16
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class MinMaxHash:
    """Hashing scheme for linking documents with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lower-cased, and shingles are compared by their
    64-bit hashes. A text with fewer than ``shingle_words`` words is a single shingle. A pair
    exactly at the threshold shares no bucket with probability at most ``miss_probability``; more
    similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not (
            0 < self.threshold < 1 and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Shingles need a word, and both probabilities must lie in (0, 1)."
            )

    @property
    def band_width(self) -> int:
        return min(
            max(int(math.log(_BAND_HIT_RATE, self.threshold)), 1), _MAX_BAND_WIDTH
        )

    @property
    def n_permutations(self) -> int:
        n_bands = math.log(self.miss_probability, 1 - self.threshold**self.band_width)
        return math.ceil(n_bands / 2) * self.band_width

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted, distinct shingle hashes, packed into one binary value."""
        vocabulary, codes, offsets = split_words(texts)
        vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
        )[codes]
        # Zero-pad each text so shingles never span two texts and short texts fill one shingle.
        padding = self.shingle_words - 1
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
        shingles = word_hashes
        for shift in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1]) + word_hashes[shift:]

        n_words = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        sets = [distinct(shingles[start:end]) for start, end in zip(starts, ends)]
        return pack(
            np.concatenate(sets), offsets_from_sizes([len(hashes) for hashes in sets])
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per non-empty set: each permutation's minimum, then each maximum."""
        n = self.n_permutations
        # Multiplying by an odd number permutes the odd 32-bit values without bias.
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, n, np.uint32
        ) | np.uint32(1)
        hashes = mix64(shingles).astype(np.uint32) | np.uint32(1)
        signature_matrix = np.empty((2 * n, len(offsets) - 1), np.uint32)
        for set_slice in iter_slices(offsets, _HASHED_AT_ONCE):
            chunk = hashes[offsets[set_slice.start] : offsets[set_slice.stop]]
            starts = offsets[set_slice] - offsets[set_slice.start]
            for index, multiplier in enumerate(multipliers):
                permuted = chunk * multiplier
                signature_matrix[index, set_slice] = np.minimum.reduceat(
                    permuted, starts
                )
                signature_matrix[n + index, set_slice] = np.maximum.reduceat(
                    permuted, starts
                )
        return signature_matrix.T

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the size and digest of each text's shingle set, and its bucket in every band."""
        sets = self.shingle_sets(texts)
        shingles, offsets = unpack(sets, np.uint64)
        sizes = np.diff(offsets)
        n_bands = 2 * self.n_permutations // self.band_width
        bands = self.signatures(shingles, offsets_from_sizes(sizes[sizes > 0]))
        bands = bands.reshape(-1, n_bands, self.band_width)
        buckets = mix64(np.arange(n_bands, dtype=np.uint64))
        for position in range(self.band_width):
            buckets = mix64(buckets + bands[:, :, position])
        digests = pa.array(
            [hashlib.sha256(packed).digest()[:16] for packed in sets.to_pylist()]
        )
        buckets = lists(
            buckets.ravel().view(np.int64), offsets_from_sizes((sizes > 0) * n_bands)
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, buckets], ["size", "digest", "buckets"]
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Texts that are null or have no words are never linked. Rows with the same id are treated as one
    document, which can be linked through any of their texts. Rows with a null id get a null
    component and are kept.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sketch_udf = make_text_udf(
        hashing.sketches, "size long, digest binary, buckets array<long>"
    )
    sketches = texts.select("id", sketch_udf("text").alias("sketch")).select(
        "id", "sketch.*"
    )
    sketches = materialize(sketches, "sketches")

    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest").agg(F.min("id").alias("first"))
    duplicates = salted_join(
        valid_sketches.select("id", "digest"), representatives, ["digest"]
    )
    duplicates = materialize(duplicates.filter("id > first"), "copies")
    distinct_sets = valid_sketches.join(
        duplicates.hint("merge"), ["id", "digest"], "left_anti"
    )

    links = _find_similarity_links(
        _find_candidate_buckets(distinct_sets), texts, hashing
    )
    components = connected_components(links.union(duplicates.select("id", "first")))
    return sketches.join(components.hint("merge"), "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same non-null id and text are deduplicated to one row.
    """
    texts = documents.select(id_col, text_col).toDF("doc_id", "text")
    groups = find_near_duplicate_groups(texts, hashing)
    duplicate_ids = groups.filter("NOT kept").select("doc_id")
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy(
        "doc_id", F.xxhash64(F.col("row")[text_col])
    ).orderBy("doc_id")
    return (
        rows.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1 OR doc_id IS NULL")
        .select("row.*")
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest id as ``pivot``."""
    weight = (F.col("size") + _DOCUMENT_WEIGHT).alias("weight")
    entries = materialize(sketches.select("id", weight, "buckets"), "distinct-sets")
    entries = entries.select("id", "weight", F.explode("buckets").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("n")
    )
    return materialize(
        salted_join(entries, pivots.filter("n > 1").drop("n"), ["bucket"]), "buckets"
    )


def _find_similarity_links(
    buckets: DataFrame, texts: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Return id pairs that form the same components as all similar pairs within the buckets."""
    candidates = texts.join(
        buckets.select("id").distinct().hint("merge"), "id", "left_semi"
    )
    shingles = make_text_udf(hashing.shingle_sets, "binary")("text").alias("shingles")
    shingle_sets = materialize(candidates.select("id", shingles), "shingle-sets")
    threshold = Fraction(str(hashing.threshold)).limit_denominator(10**6)
    block_weight = SHINGLES_PER_BLOCK.of(texts.sparkSession)
    verify_groups = partial(
        compare_in_tiles,
        items=shingle_sets,
        compare=partial(_verify_candidates, threshold),
        schema="id long, linked long",
        block_weight=block_weight,
    )
    pivot_groups = buckets.selectExpr(
        "pivot AS group", "id", "weight", "id = pivot AS fresh"
    ).distinct()
    components = connected_components(verify_groups(materialize(pivot_groups, "stars")))
    unresolved = materialize(_find_unresolved_groups(buckets, components), "unsettled")
    return components.union(
        verify_groups(
            _prune_large_groups(unresolved, shingle_sets, threshold, block_weight)
        )
    )


def _find_unresolved_groups(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return groups covering every pair in a bucket that is not yet compared or connected.

    Buckets with the same largest component are merged into one group, so a document that appears
    in many of them is shuffled only once. Only members outside that component are marked ``fresh``,
    so a large component that is already connected is never compared with itself.
    """
    labelled = buckets.filter("id > pivot").join(components.hint("merge"), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    labelled = materialize(labelled, "buckets")
    largest_component = F.max(F.struct("count", "component"))["component"]
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), F.count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    members = salted_join(labelled, unresolved_buckets, ["bucket"])
    return members.selectExpr(
        "group", "id", "weight", "component <> group AS fresh"
    ).distinct()


def _prune_large_groups(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Reduce the ``fresh`` members of large groups without losing any links.

    No two sets from ``_find_low_overlap_sets`` can be linked, so it is enough to mark all other
    members of a group as ``fresh``. A group switches to these flags only if that lowers the total
    weight of its ``fresh`` members.
    """

    def sum_weight_if(condition: str) -> Column:
        return F.sum(F.expr(f"if({condition}, weight, 0)"))

    large_groups = members.groupBy("group").agg(sum_weight_if("fresh").alias("weight"))
    large_groups = large_groups.filter(
        F.col("weight") > _CROWD_BLOCKS * block_weight
    ).select("group")
    if large_groups.isEmpty():
        return members
    member_ids = salted_join(members, large_groups, ["group"]).select("id").distinct()
    low_overlap_ids = _find_low_overlap_sets(
        shingle_sets.join(member_ids.hint("merge"), "id", "left_semi"), threshold
    )
    flagged = members.join(
        low_overlap_ids.withColumn("loner", F.lit(True)).hint("merge"), "id", "left"
    )
    flagged = materialize(flagged, "loners")

    should_prune = sum_weight_if("loner IS NULL") < sum_weight_if("fresh")
    prune_flags = flagged.groupBy("group").agg(should_prune.alias("is_lighter"))
    pruned = salted_join(flagged, prune_flags, ["group"]).selectExpr(
        "group", "id", "weight", "if(is_lighter, loner IS NULL, fresh) AS fresh"
    )
    return materialize(pruned, "unsettled")


def _find_low_overlap_sets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ids of sets with less than ``2t / (1 + t)`` of their shingles in other sets.

    If two sets have a Jaccard similarity of ``t``, at least that fraction of the smaller set is
    contained in the larger one.
    """

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        return lists(*unpack(packed, np.int64))

    shingle = F.explode(F.arrow_udf(unpack_shingles, "array<long>")("shingles")).alias(
        "shingle"
    )
    unshared_counts = (
        shingle_sets.select("id", shingle)
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
        .filter("id = last_id")
        .groupBy("id")
        .count()
    )
    sizes = shingle_sets.groupBy("id").agg(
        F.expr("max(length(shingles)) div 8").alias("size"),
        F.count_distinct(F.xxhash64("shingles")).alias("n_sets"),
    )
    min_overlap = 2 * threshold / (1 + threshold)
    has_low_overlap = (
        f"(size - count) * {min_overlap.denominator} < size * {min_overlap.numerator}"
    )
    overlap_stats = unshared_counts.join(sizes.filter("n_sets = 1").hint("merge"), "id")
    return overlap_stats.filter(has_low_overlap).select("id")


def _verify_candidates(
    threshold: Fraction, rows: pa.RecordBatch, tiles: Iterable[Tile]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs using the Jaccard similarity of their full shingle sets.

    Each row gets at most one link, to the first row of its connected component within the tile.
    """
    shingles, offsets = unpack(rows["shingles"], np.uint64)
    sets = [shingles[start:end] for start, end in pairwise(offsets.tolist())]
    ids = rows["id"].to_numpy()
    sizes = np.diff(offsets)
    linked_ids = ids.copy()
    for left, right in tiles:
        intersection = _intersection_sizes(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        union = sizes[left, None] + sizes[right] - intersection
        i, j = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        start, end = min(left[0], right[0]), max(left[-1], right[-1]) + 1
        roots = local_connected_components(
            end - start, left[i] - start, right[j] - start
        )
        linked_ids[start:end] = ids[roots + start]
    yield pa.record_batch({"id": ids, "linked": linked_ids}).filter(
        pa.array(ids != linked_ids)
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    postings = []
    for sets in (left, right):
        values = np.concatenate(sets)
        order = np.argsort(values)
        postings.append(
            (
                values[order],
                offsets_to_segment_ids(
                    offsets_from_sizes([len(hashes) for hashes in sets])
                )[order],
            )
        )
    common_values = np.intersect1d(
        *(distinct(values) for values, _ in postings), assume_unique=True
    )

    def build_incidence_matrix(
        values: np.ndarray, set_ids: np.ndarray, n_sets: int, columns: np.ndarray
    ):
        span = slice(
            values.searchsorted(columns[0]), values.searchsorted(columns[-1], "right")
        )
        column_indices = columns.searchsorted(values[span])
        is_present = columns[column_indices] == values[span]
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[set_ids[span][is_present], column_indices[is_present]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_values), _MATRIX_COLUMNS):
        columns = common_values[start : start + _MATRIX_COLUMNS]
        left_matrix = build_incidence_matrix(*postings[0], len(left), columns)
        product = (
            left_matrix @ build_incidence_matrix(*postings[1], len(right), columns).T
        )
        sizes += product.astype(np.int64)
    return sizes
