"""Partitioned tables written in numbered batches, at a cost proportional to the data changed.

Each partition is a list of layers: a base layer followed by deltas from later batches. A batch adds
one layer to each partition it has rows for. Reads support partition pruning, and each partition is
compacted independently once its deltas are large enough relative to its base.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import files
from shelfcast.errors import NoCommittedDataError
from shelfcast.operators.lookup import Lookup, drop_matching
from shelfcast.settings import PARTITION_ROWS
from shelfcast.state.commits import Layer, Manifest, ManifestLog

BATCH = "_batch"
_PARTITION = "partition"

# Above this many layers, a partition's small deltas are compacted even if its base isn't rewritten.
_MAX_LAYERS = 8


class BatchedTable:
    """A versioned table stored under ``root``. Subclasses define how a partition's layers merge.

    ``partition_by`` is a SQL expression that must evaluate to a non-null integer for every row. It
    is persisted with the first batch and cannot be changed afterwards.
    """

    # Compact a layer with all later layers once the ratio of their rows to its rows reaches this.
    _fold_share = 0.25

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "0"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self._log = ManifestLog(spark, self.root)

    def version(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been committed."""
        return next((manifest.version for manifest in self._log.newest_first()), None)

    def add(self, batch_id: int, df: DataFrame, *, clustered: bool = False) -> None:
        """Commit ``df`` as batch ``batch_id``. IDs must increase; a replayed batch is ignored.

        Set ``clustered`` to skip the shuffle when the rows are already clustered by partition.
        """
        previous = next(self._log.newest_first(), None)
        if previous is not None and batch_id <= previous.version:
            return
        df = df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        previous = previous or Manifest(
            batch_id, df.schema.jsonValue(), self.partition_by, {}, []
        )
        added = self._write(df, previous, clustered)
        updated = {
            key: [*previous.partitions.get(key, ()), layer]
            for key, layer in added.items()
        }
        partitions = previous.partitions | updated
        self._log.commit(
            previous._replace(
                version=batch_id, partitions=partitions, added=list(added.values())
            )
        )

    def read(
        self, version: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``version``, which defaults to the latest.

        If ``around`` is given, prune the scan to the partitions that its rows map to.
        """
        manifest = self._manifest(version)
        stacks = list(manifest.partitions.values())
        if around is not None and len(stacks) > 1:
            key_rows = (
                around.selectExpr(f"string({manifest.partition_by})")
                .distinct()
                .collect()
            )
            stacks = [
                manifest.partitions[key]
                for (key,) in key_rows
                if key in manifest.partitions
            ]
        return self._combine(manifest, stacks).drop(BATCH)

    def added(self, start_version: int, end_version: int) -> DataFrame:
        """Return the rows of the batches in (``start_version``, ``end_version``], as written."""
        newer = takewhile(
            lambda manifest: manifest.version > start_version, self._log.newest_first()
        )
        layers = [
            layer
            for entry in newer
            if entry.version <= end_version
            for layer in entry.added
        ]
        return self._scan(self._manifest(end_version), layers).drop(BATCH)

    def compact(self, *, everything: bool = False) -> None:
        """Merge layers that meet the compaction threshold, or all layers with ``everything``."""
        manifest = self._manifest()
        stacks = {
            key: stack for key, stack in manifest.partitions.items() if len(stack) > 1
        }
        starts = {
            key: 0 if everything else self._first_to_fold(stacks[key]) for key in stacks
        }
        starts = {key: idx for key, idx in starts.items() if idx is not None}
        if not starts:
            return
        layers = [layer for key, idx in starts.items() for layer in stacks[key][idx:]]
        compacted = self._write(self._folded(self._scan(manifest, layers)), manifest)
        partitions = manifest.partitions | {
            key: stacks[key][:idx] for key, idx in starts.items()
        }
        for key, layer in compacted.items():
            partitions[key].append(layer)
        partitions = {key: stack for key, stack in partitions.items() if stack}
        self._log.commit(manifest._replace(partitions=partitions, added=[]))

    def superseded_folders(self) -> list[str]:
        """List data directories that the latest version does not reference, for cleanup.

        Delete them only after all downstream consumers have caught up, and with no active writers.
        """
        live = {
            layer.path
            for stack in self._manifest().partitions.values()
            for layer in stack
        }
        paths = files.glob(self.spark, f"{self.root}/data/*/{_PARTITION}=*")
        return [path for path in paths if "/".join(path.split("/")[-2:]) not in live]

    def _manifest(self, version: int | None = None) -> Manifest:
        for manifest in self._log.newest_first():
            if version is None or manifest.version <= version:
                return manifest
        raise NoCommittedDataError(f"Nothing has been committed to {self.root}.")

    def _first_to_fold(self, layers: Sequence[Layer]) -> int | None:
        for idx in range(len(layers) - 1 if len(layers) > _MAX_LAYERS else 1):
            n_delta_rows = sum(layer.n_rows for layer in layers[idx + 1 :])
            if n_delta_rows >= self._fold_share * layers[idx].n_rows:
                return idx
        return None

    def _write(
        self, df: DataFrame, manifest: Manifest, clustered: bool = False
    ) -> dict[str, Layer]:
        """Write ``df`` to a new directory and return the new layer for each partition written."""
        dir_name = uuid.uuid4().hex[:16]
        path = f"{self.root}/data/{dir_name}"
        df = df.withColumn(_PARTITION, F.expr(f"bigint({manifest.partition_by})"))
        clustered_df = df if clustered else df.hint("rebalance", _PARTITION)
        clustered_df.write.partitionBy(_PARTITION).parquet(path)
        counts = (
            self.spark.read.schema(df.schema).parquet(path).groupBy(_PARTITION).count()
        )
        return {
            str(key): Layer(f"{dir_name}/{_PARTITION}={key}", n)
            for key, n in counts.collect()
        }

    def _scan(self, manifest: Manifest, layers: Iterable[Layer]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*[f"{self.root}/data/{layer.path}" for layer in layers])

    def _combine(
        self, manifest: Manifest, stacks: Collection[Sequence[Layer]]
    ) -> DataFrame:
        return self._scan(manifest, [layer for stack in stacks for layer in stack])

    def _folded(self, df: DataFrame) -> DataFrame:
        return df


class AppendTable(BatchedTable):
    """An append-only table. Consecutive batches share a partition and are compacted together."""

    _fold_share = 7.0

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{BATCH} div 512")

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""
        self.add(batch_id, df, clustered=True)
        self.compact()


class CountTable(BatchedTable):
    """Counts ``n`` keyed by the other columns. Batches are additive deltas and may be negative.

    ``read`` returns partial counts, so callers can filter them before aggregating with ``total``.
    """

    @staticmethod
    def total(counts: DataFrame) -> DataFrame:
        """Sum the counts per key and drop keys whose total is zero."""
        keys = [name for name in counts.columns if name != "n"]
        return counts.groupBy(*keys).agg(F.sum("n").alias("n")).filter(F.col("n") != 0)

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.total(df.withColumn(BATCH, F.lit(self.version()).cast("bigint")))


class KeyedTable(BatchedTable):
    """A table with primary key ``keys``. Each batch is applied as an upsert.

    ``partition_by`` may only reference key columns. Keys must be non-null unless ``null_keys`` is
    set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        null_keys: bool = False,
        partition_by: str = "0",
    ):
        super().__init__(spark, root, partition_by)
        self._keys = tuple(keys)
        self._null_keys = null_keys

    def create_by_id(self, df: DataFrame, ids_df: DataFrame) -> None:
        """Create the table from ``df`` if absent, range-partitioned on its single integer key.

        Each range is sized to hold ``PARTITION_ROWS`` rows at the key density of ``ids_df``, so
        higher IDs added later go into new partitions.
        """
        if self.version() is not None:
            return
        (key,) = self._keys
        min_id, max_id, n_rows = ids_df.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        spacing = (max_id - min_id) // n_rows + 1 if n_rows else 1
        self.partition_by = (
            f"{key} div {min(spacing * PARTITION_ROWS.of(self.spark), 2**62)}"
        )
        self.add(0, df, clustered=True)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` into an existing table as its next batch. Empty input is a no-op."""
        if not df.isEmpty():
            self.add(self.version() + 1, df)

    def _combine(
        self, manifest: Manifest, stacks: Collection[Sequence[Layer]]
    ) -> DataFrame:
        compacted_df = self._scan(
            manifest, [stack[0] for stack in stacks if len(stack) == 1]
        )
        uncompacted = [stack for stack in stacks if len(stack) > 1]
        if not uncompacted:
            return compacted_df
        base_df = self._scan(manifest, [stack[0] for stack in uncompacted])
        delta_df = self._scan(
            manifest, [layer for stack in uncompacted for layer in stack[1:]]
        )
        updated_keys = Lookup.measure(
            delta_df.select(*self._keys), self._keys, self._null_keys
        )
        unchanged_df = drop_matching(base_df, updated_keys, unique=True)
        return compacted_df.union(unchanged_df).union(self._folded(delta_df))

    def _folded(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._keys, BATCH)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Hot keys are reduced map-side."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(F.max_by(values, version_col).alias("_values"))
    return latest_df.select(*keys, "_values.*").select(*df.columns)
