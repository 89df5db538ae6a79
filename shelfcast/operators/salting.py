"""Salted shuffle joins for skewed join keys.

Rows with a hot key are distributed across several salt values, and the matching row on the other
side is replicated for each salt. Salting only affects partitioning, never the join result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfcast.scratch import cached, materialize
from shelfcast.settings import SHUFFLE_PARTITIONS

_KEY = "_hot_key"
_SALT = "_salt"
_SALTS = "_salts"

# A key is hot if it has more rows than this and would fill over half a shuffle partition.
_MIN_HOT_ROWS = 256
_SAMPLE_FRACTION = 1 / 8


@dataclass(frozen=True)
class KeyProfile:
    """Skew and size statistics from one pass over a DataFrame's join keys.

    ``salts`` holds the number of salts per hot key, or is None if there are no hot keys. It has at
    most two rows per shuffle partition. ``size`` is the sum of ``row_size`` over all rows.
    """

    key_hash: Column
    salts: DataFrame | None
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        row_size: Column | None = None,
    ) -> "KeyProfile":
        """Profile the keys of ``df`` for a join with ``table``."""
        key_hash = _key_hash(table, keys)
        # Unsampled rows get a null key, so partial aggregation collapses them before the shuffle.
        hashed = df.select(
            F.when(F.rand(0) < _SAMPLE_FRACTION, key_hash).alias(_KEY),
            (F.lit(1) if row_size is None else row_size).alias("size"),
        )
        counts = hashed.groupBy(_KEY).agg(
            F.count(_KEY).alias("n"), F.sum("size").alias("size")
        )
        return cls._from_counts(key_hash, counts, _MIN_HOT_ROWS * _SAMPLE_FRACTION)

    @classmethod
    def expected(cls, frequencies: DataFrame, keys: Sequence[str]) -> "KeyProfile":
        """Estimate the profile of future input from the historical ``n_rows`` of each key."""
        key_hash = _key_hash(frequencies, keys)
        n = F.col("n_rows")
        counts = frequencies.select(key_hash.alias(_KEY), n.alias("n"), n.alias("size"))
        return cls._from_counts(key_hash, counts, _MIN_HOT_ROWS)

    @classmethod
    def _from_counts(
        cls, key_hash: Column, counts: DataFrame, min_hot_rows: float
    ) -> "KeyProfile":
        with cached(counts):
            stats = counts.agg(F.sum("n"), F.max("n"), F.sum("size")).first()
            total_count, max_count, size = (stat or 0 for stat in stats)
            n_buckets = 2 * SHUFFLE_PARTITIONS.of(counts.sparkSession)
            skew_threshold = max(total_count / n_buckets, min_hot_rows)
            if max_count <= skew_threshold:
                return cls(key_hash, None, size)
            n_salts = F.ceil(2 * F.col("n") / skew_threshold).cast("int").alias(_SALTS)
            hot_keys = counts.filter(F.col("n") > skew_threshold).select(_KEY, n_salts)
            return cls(key_hash, materialize(hot_keys.repartition(1), "salts"), size)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    profile: KeyProfile | None = None,
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a ``table`` that has few rows per key.

    ``how`` must be an inner join or one of the left joins. Without a ``profile``, the keys of
    ``df`` are scanned once up front. Neither side is broadcast, regardless of file size.
    """
    profile = profile or KeyProfile.of(df, table, keys)
    if profile.salts is None:
        return join(df, table.hint("merge"), list(keys), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(profile.salts), profile.key_hash == F.col(_KEY), "left"
        )
        return joined.withColumn(_SALT, salt).drop(_KEY, _SALTS)

    n_salts = F.coalesce(_SALTS, F.lit(1))
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    scalar_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = add_salt(df, F.pmod(F.hash(profile.key_hash, *scalar_cols), n_salts))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join(salted, replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def _key_hash(table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to the types in ``table``, so both join sides hash alike."""
    return F.xxhash64(
        *[F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    )
