"""Incremental exact deduplication of a corpus.

Each batch is stored as an immutable snapshot. Its rows are first grouped by SHA-256 digest. The
group keys (the first 64 bits of the digest) are then probed against the binary fuse filters of
previous snapshots. Only filter hits are joined to the stored texts and compared byte for byte, so
a batch of new texts reads about 20 bits per stored text instead of the texts themselves.

Texts are duplicates if they match after removing ASCII whitespace. Null is treated as empty.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import files
from shelfcast.errors import NoCommittedDataError
from shelfcast.llm.arrays import make_text_udf
from shelfcast.llm.fuse_filter import FuseFilter
from shelfcast.operators.lookup import Lookup, keep_matching
from shelfcast.operators.salting import salted_join
from shelfcast.scratch import materialize, scratch_path
from shelfcast.settings import Setting

# Target number of keys per filter shard, and of incoming keys probed per task.
KEYS_PER_SHARD = Setting("spark.shelfcast.keysPerShard", 65_536)

_WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Snapshot table schemas. ``origin`` is the index of the snapshot where a text first appeared.
_DOCUMENTS_SCHEMA = "id long, code_points long, key long, digest binary, text binary"
_GROUPS_SCHEMA = "key long, digest binary, size long, best struct<rank: long, unnamed: boolean, id: long>"
_FILTERS_SCHEMA = "shard long, seed long, segment_length long, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """An ingested batch: its documents, duplicate groups and membership filters for new texts."""

    documents: DataFrame
    groups: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        if not files.is_file(spark, f"{path}/_COMPLETE"):
            raise NoCommittedDataError(f"{path} holds no complete snapshot.")
        return cls(
            spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents"),
            spark.read.schema(f"{_GROUPS_SCHEMA}, origin int").parquet(
                f"{path}/groups"
            ),
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters"),
        )


def ingest(
    batch: DataFrame,
    path: str,
    previous_snapshots: Sequence[Snapshot] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Snapshot:
    """Write ``batch`` as a snapshot at a new ``path``.

    ``previous_snapshots`` must list all existing snapshots in ingestion order.
    """
    spark = batch.sparkSession
    normalise_udf = make_text_udf(_normalise, "key long, digest binary, text binary")
    normalised = batch.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("code_points"),
        normalise_udf(text_col).alias("normal"),
    )
    normalised = normalised.select("id", "code_points", "normal.*")
    normalised.write.parquet(f"{path}/documents", compression="zstd")
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")

    canonical = F.expr(
        "min(struct(-code_points AS rank, isnull(id) AS unnamed, id)) AS best"
    )
    groups = documents.groupBy("key", "digest").agg(
        F.count("*").alias("size"), canonical
    )
    groups = materialize(groups, "groups")
    origins = _find_existing_origins(groups, documents, previous_snapshots)
    groups = groups.join(origins.hint("merge"), "digest", "left").fillna(
        {"origin": len(previous_snapshots)}
    )
    groups.write.parquet(f"{path}/groups")

    groups = spark.read.schema(groups.schema).parquet(f"{path}/groups")
    new_groups = groups.filter(F.col("origin") == len(previous_snapshots))
    _build_filters(new_groups.select("key")).write.parquet(f"{path}/filters")
    files.touch(spark, f"{path}/_COMPLETE")
    return Snapshot.open(spark, path)


def find_duplicate_groups(
    snapshots: Sequence[Snapshot], id_col: str = "doc_id"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per ingested row.

    The canonical document of a group is the one with the most code points, with ties broken by
    smallest id (nulls last). Duplicate rows each count towards ``group_size``, and all rows with
    the canonical id are marked ``kept``.
    """
    groups = reduce(DataFrame.union, [snapshot.groups for snapshot in snapshots])
    merged_groups = groups.groupBy("digest", "origin").agg(
        F.sum("size").alias("group_size"), F.min("best")["id"].alias("keep_id")
    )
    documents = reduce(
        DataFrame.union,
        [snapshot.documents.select("id", "digest") for snapshot in snapshots],
    )
    return salted_join(documents, merged_groups, ["digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicate_groups(
    documents: DataFrame,
    n_batches: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Ingest ``documents`` into scratch snapshots and run ``find_duplicate_groups`` on them.

    ``n_batches`` limits the amount of data per ingest and does not affect the result.
    """
    snapshots = []
    for batch_idx in range(n_batches):
        batch = documents.filter(
            F.pmod(F.xxhash64(id_col), F.lit(n_batches)) == batch_idx
        )
        path = scratch_path(documents.sparkSession, "snapshot")
        snapshots.append(ingest(batch, path, snapshots, id_col, text_col))
    return find_duplicate_groups(snapshots, id_col)


def _normalise(texts: pa.Array) -> pa.StructArray:
    normalised = [
        text.translate(None, _WHITE_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    digests = [hashlib.sha256(text).digest() for text in normalised]
    keys = np.frombuffer(b"".join(digests), "<i8")[::4]
    return pa.StructArray.from_arrays(
        [keys, digests, normalised], ["key", "digest", "text"]
    )


def _build_filters(keys: DataFrame) -> DataFrame:
    """Build one fuse filter per shard, sharding by key modulo the number of shards."""
    n_shards = keys.count() // KEYS_PER_SHARD.of(keys.sparkSession) + 1

    def build_shard_filter(shard: pa.Table, shard_keys: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(shard_keys["key"].to_numpy())
        return pa.Table.from_pylist(
            [{"shard": shard["shard"][0].as_py(), **fuse_filter._asdict()}]
        )

    shards = keys.sparkSession.range(n_shards).toDF("shard").groupBy("shard")
    keys_by_shard = keys.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
        "shard"
    )
    return shards.cogroup(keys_by_shard).applyInArrow(
        build_shard_filter, _FILTERS_SCHEMA
    )


def _probe_filters(keys: DataFrame, n_keys: int, filters: DataFrame) -> DataFrame:
    """Return the keys that may be in ``filters``. Large probes replicate shards across tasks."""
    n_shards = filters.count()
    n_replicas = max(
        math.ceil(n_keys / n_shards / KEYS_PER_SHARD.of(keys.sparkSession)), 1
    )

    def probe_shard(shard_keys: pa.Table, shard: pa.Table) -> pa.Table:
        (filter_fields,) = shard.select(FuseFilter._fields).to_pylist()
        return shard_keys.select(["key"]).filter(
            FuseFilter(**filter_fields).contains(shard_keys["key"].to_numpy())
        )

    probe_keys = keys.selectExpr(
        "key",
        f"pmod(key, {n_shards}) AS shard",
        f"pmod(hash(key), {n_replicas}) AS copy",
    )
    replicas = filters.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    cogrouped = probe_keys.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(probe_shard, "key long")


def _find_existing_origins(
    groups: DataFrame, documents: DataFrame, previous_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the ``digest`` and ``origin`` of groups whose text exists in a previous snapshot."""
    origins = groups.select("digest", F.lit(0).alias("origin")).limit(0)
    n_keys = groups.count() if previous_snapshots else 0
    for snapshot_idx, snapshot in enumerate(previous_snapshots):
        candidate_keys = Lookup.store(
            _probe_filters(groups.select("key"), n_keys, snapshot.filters), ["key"]
        )
        if not candidate_keys.size_bytes:
            continue
        first_seen = snapshot.groups.filter(F.col("origin") == snapshot_idx)
        stored = _get_canonical_texts(
            keep_matching(first_seen, candidate_keys, unique=True), snapshot.documents
        )
        incoming = _get_canonical_texts(
            keep_matching(groups, candidate_keys, unique=True), documents
        )
        matches = incoming.join(stored.hint("merge"), ["key", "text"], "left_semi")
        origins = origins.union(
            matches.select("digest", F.lit(snapshot_idx)).distinct()
        )
    return origins


def _get_canonical_texts(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the canonical document of each group, including its text."""
    canonical_keys = Lookup.store(
        groups.select("key", "best.id"), ["key", "id"], nulls_match=True
    )
    return keep_matching(documents, canonical_keys, unique=True)
