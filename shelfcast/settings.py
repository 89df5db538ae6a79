"""Size thresholds at which operators switch to their execution plan for large inputs.

A threshold selects between two equivalent plans and never drops rows. Each can be overridden by
setting its key in the Spark session configuration.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession

_override_lock = RLock()


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session config, holding a lock so that restoring it is thread-safe."""
    with _override_lock:
        original_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


# Lookup tables up to this size in bytes are broadcast; larger ones use a salted join.
BROADCAST_BYTES = Setting("spark.shelfcast.broadcastBytes", 64 * 1024 * 1024)

# Groups with more distinct values than this are ranked across multiple tasks.
VALUES_PER_TASK = Setting("spark.shelfcast.valuesPerTask", 250_000)

# Maximum number of feature vectors per task when fitting or scoring a branch of an exact tree.
BRANCH_ROWS = Setting("spark.shelfcast.branchRows", 125_000)

# Above this row count, binned trees are fitted without caching the input. Unlike with the other
# thresholds, the two plans draw different random numbers, so results differ as if the seed had
# changed. Boosting uses the same random numbers in both plans.
CACHED_FIT_ROWS = Setting("spark.shelfcast.cachedFitRows", 1_000_000)

# Rows per partition for tables partitioned by id. Read at table creation.
PARTITION_ROWS = Setting("spark.shelfcast.partitionRows", 64_000_000)

# Number of buckets for reports hash-partitioned by key. Read at report creation.
REPORT_BUCKETS = Setting("spark.shelfcast.reportBuckets", 8)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
