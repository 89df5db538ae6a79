"""Deterministic noise derived from the row key.

``rand()`` depends on partitioning, so its values can change when a lost partition is recomputed.
Hashing the row key gives the same value regardless of partitioning or retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STRENGTH = 0.15


def uniform_draw(row_key: Sequence[str], stream: str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1), independent across rows, streams and seeds."""
    row_hash = F.xxhash64(F.lit(f"{seed}:{stream}"), *row_key)
    return F.shiftrightunsigned(row_hash, 32) / float(2**32)


def noise_factor(
    row_key: Sequence[str],
    stream: str,
    strength: float = DEFAULT_STRENGTH,
    seed: int = 0,
) -> Column:
    """Return a multiplier uniformly distributed in [1 - strength, 1 + strength)."""
    return (1 - strength) + 2 * strength * uniform_draw(row_key, stream, seed)


def add_jitter(
    column: str,
    row_key: Sequence[str],
    strength: float = DEFAULT_STRENGTH,
    seed: int = 0,
) -> Column:
    """Apply multiplicative noise to ``column``, using its name as the random stream."""
    return F.col(column) * noise_factor(row_key, column, strength, seed)
