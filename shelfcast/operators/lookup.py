"""Many-to-one left joins that handle skewed join keys.

The join strategy depends on the measured size of the lookup table. A small table is broadcast to
avoid a shuffle. For a large table, the input's join keys are profiled in one pass. If they fit in a
broadcast, the table is pruned to those keys. Otherwise a shuffle join is used, with hot keys
salted. A stream cannot be profiled in advance, so its hot keys are inferred from the key
frequencies recorded when the table was built.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from shelfcast.operators.salting import KeyProfile, salted_join
from shelfcast.scratch import materialize
from shelfcast.settings import BROADCAST_BYTES

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

# Sizing of the broadcast key-hash bitmap: 64-bit words per page and maximum bits per key.
_PAGE_WORDS = 16
_BITS_PER_KEY = 16
_MAY_MATCH = "_may_match"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its measured size. ``attach`` requires it to be unique on ``keys``.

    Null keys never match unless ``nulls_match`` enables null-safe equality.
    ``frequencies`` optionally holds the keys and their historical row counts in ``n_rows``.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    nulls_match: bool = False
    frequencies: DataFrame | None = None

    @classmethod
    def store(
        cls, table: DataFrame, keys: Sequence[str], nulls_match: bool = False
    ) -> "Lookup":
        """Materialize ``table`` and measure its size."""
        return cls.measure(materialize(table, "lookup"), keys, nulls_match)

    @classmethod
    def measure(
        cls, table: DataFrame, keys: Sequence[str], nulls_match: bool = False
    ) -> "Lookup":
        """Measure the size of ``table``, which should be cheap to rescan."""
        (size_bytes,) = table.agg(F.sum(row_bytes(table.schema))).first()
        return cls(table, keys, size_bytes or 0, nulls_match)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)


class CategoryTable:
    """A materialized table keyed by ``feature`` and ``category``, used as one lookup per feature.

    ``shared_keys`` are additional join keys common to all lookups, such as the week. An optional
    ``n_rows`` column holds the frequency of each category.
    """

    def __init__(
        self, table: DataFrame, features: Sequence[str], shared_keys: Sequence[str] = ()
    ):
        self.table = table
        self.features = tuple(features)
        self.shared_keys = tuple(shared_keys)
        size_bytes = F.sum(row_bytes(table.drop("feature").schema))
        self._sizes = dict(table.groupBy("feature").agg(size_bytes).collect())

    def attach(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a ``<feature>_<name>`` column per feature and value, null for unmatched rows."""
        value_cols = [value.alias(name) for name, value in values.items()]
        is_struct = isinstance(self.table.schema["category"].dataType, StructType)
        lookups = []
        for feature in self.features:
            keys = (feature, *self.shared_keys)
            category = f"category.{feature}" if is_struct else "category"
            subset = self.table.filter(F.col("feature") == feature)
            table = subset.select(category, *self.shared_keys, *value_cols)
            table = table.toDF(*keys, *[f"{feature}_{name}" for name in values])
            counts = None
            if rows.isStreaming and "n_rows" in subset.columns:
                counts = subset.select(category, *self.shared_keys, "n_rows").toDF(
                    *keys, "n_rows"
                )
            lookups.append(
                Lookup(table, keys, self._sizes.get(feature, 0), frequencies=counts)
            )
        return attach(rows, lookups)


def row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a join's hash table."""
    size_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema))
    for field in schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            size_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size_bytes


def attach(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join the value columns of each lookup, keeping every input row exactly once.

    Large lookups require an extra scan of the join keys, so ``rows`` must be deterministic.
    """
    plans = [_plan_lookup(lookup, rows) for lookup in lookups]
    joined = rows
    # Run shuffle joins first, while the rows are still narrow.
    for lookup, profile in sorted(plans, key=lambda plan: plan[0].is_small):
        joined = _join_lookup(joined, lookup, "left", profile)
    value_cols = [
        c for lookup in lookups for c in lookup.table.columns if c not in lookup.keys
    ]
    return joined.select(*rows.columns, *value_cols)


def keep_matching(
    rows: DataFrame, wanted: Lookup, *, unique: bool = False
) -> DataFrame:
    """Semi join ``rows`` with ``wanted``. Set ``unique`` if ``rows`` cannot have hot keys."""
    if (flagged := _mark_possible_matches(rows, wanted)) is not None:
        rows = flagged.filter(_MAY_MATCH).select(*rows.columns)
    profile = None if unique else _profile_join_keys(rows, wanted)
    return _join_lookup(rows, wanted, "left_semi", profile).select(*rows.columns)


def drop_matching(
    rows: DataFrame, unwanted: Lookup, *, unique: bool = False
) -> DataFrame:
    """Anti join ``rows`` with ``unwanted``. See ``keep_matching``."""
    if (flagged := _mark_possible_matches(rows, unwanted)) is not None:
        rows = flagged.filter(_MAY_MATCH).select(*rows.columns)
    profile = None if unique else _profile_join_keys(rows, unwanted)
    unmatched = _join_lookup(rows, unwanted, "left_anti", profile).select(*rows.columns)
    if flagged is None:
        return unmatched
    return unmatched.union(flagged.filter(~F.col(_MAY_MATCH)).select(*rows.columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _mark_possible_matches(rows: DataFrame, lookup: Lookup) -> DataFrame | None:
    """Add a ``_MAY_MATCH`` flag that is false only if the row's key is not in ``lookup``.

    A key set too large to broadcast can still fit as a bitmap (a single-hash Bloom filter), which
    lets most unmatched rows skip the shuffle. Returns None if the lookup itself can be broadcast,
    even the bitmap is too large, ``rows`` is streaming, or the key types differ.
    """
    keys = lookup.table.select(*lookup.keys)
    if (
        lookup.is_small
        or rows.isStreaming
        or keys.dtypes != rows.select(*lookup.keys).dtypes
    ):
        return None
    page_bits = 64 * _PAGE_WORDS
    page_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * (_PAGE_WORDS + 4)
    n_keys = lookup.size_bytes // (_ROW_OVERHEAD_BYTES + _FIELD_BYTES)
    n_pages = n_keys * _BITS_PER_KEY // page_bits + 1
    n_pages = min(n_pages, BROADCAST_BYTES.of(rows.sparkSession) // page_bytes)
    if n_pages * page_bits <= n_keys:
        return None

    slot = F.pmod(F.xxhash64(*lookup.keys), F.lit(n_pages * page_bits))
    page_index = f"_slot div {page_bits}"
    word_index = f"int(_slot div 64 % {_PAGE_WORDS})"
    bit_mask = "shiftleft(1L, int(_slot % 64))"
    words = [
        F.expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0))")
        for i in range(_PAGE_WORDS)
    ]
    slots = keys.select(slot.alias("_slot")).withColumn("_page", F.expr(page_index))
    # Repartition first: slots are far cheaper to shuffle than partially aggregated pages.
    pages = (
        slots.repartition("_page").groupBy("_page").agg(F.array(*words).alias("_words"))
    )
    return (
        rows.withColumn("_slot", slot)
        .withColumn("_page", F.expr(page_index))
        .join(F.broadcast(materialize(pages, "bitmap")), "_page", "left")
        .withColumn(
            _MAY_MATCH, F.expr(f"coalesce(_words[{word_index}] & {bit_mask}, 0) != 0")
        )
    )


def _profile_join_keys(rows: DataFrame, lookup: Lookup) -> KeyProfile | None:
    """Profile the size and skew of the join keys, or return None if unneeded or unavailable."""
    if lookup.is_small or (rows.isStreaming and lookup.frequencies is None):
        return None
    if rows.isStreaming:
        return KeyProfile.expected(lookup.frequencies, lookup.keys)
    key_bytes = row_bytes(rows.select(*lookup.keys).schema)
    return KeyProfile.of(rows, lookup.table, lookup.keys, key_bytes)


def _plan_lookup(lookup: Lookup, rows: DataFrame) -> tuple[Lookup, KeyProfile | None]:
    """Prune a large lookup to the input keys if they fit in a broadcast, as in a micro-batch."""
    profile = _profile_join_keys(rows, lookup)
    if profile is not None and not rows.isStreaming:
        row_keys = Lookup(
            rows.select(*lookup.keys), lookup.keys, profile.size, lookup.nulls_match
        )
        if row_keys.is_small:
            pruned = keep_matching(lookup.table, row_keys, unique=True)
            lookup = Lookup.store(pruned, lookup.keys, lookup.nulls_match)
    return lookup, profile


def _join_lookup(
    rows: DataFrame, lookup: Lookup, how: str, profile: KeyProfile | None
) -> DataFrame:
    table, keys = lookup.table, list(lookup.keys)
    join = join_null_safe if lookup.nulls_match else DataFrame.join
    if lookup.is_small:
        return join(rows, F.broadcast(table), keys, how)
    if profile is None:
        # Force a sort-merge join: compressed files understate the size and may trigger a broadcast.
        return join(rows, table.hint("merge"), keys, how)
    return salted_join(rows, table, keys, how, profile=profile, join=join)
