"""Incrementally maintained reports whose results always match a full recomputation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lookup import Lookup, join_null_safe, keep_matching
from shelfcast.settings import REPORT_BUCKETS
from shelfcast.state.tables import CountTable, KeyedTable

_LIVE = "_live"


class IncrementalReport:
    """A materialized report with one row per group of ``keys``, derived from stored value counts.

    Medians are not mergeable, but value counts are. Each batch adds its counts, and only the
    affected groups are recomputed and upserted. Negative counts retract rows, and a group with no
    remaining rows is removed from the report.

    ``summarize`` aggregates the complete counts of a set of groups into one row per group. Counts
    and report are partitioned by ``partition_by``, an expression over the keys that defaults to
    their hash bucket. Each batch reads only the partitions that contain affected groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ):
        partition_by = (
            partition_by or f"pmod(hash({', '.join(keys)}), {REPORT_BUCKETS.of(spark)})"
        )
        self._keys = tuple(keys)
        self._summarize = summarize
        self._counts = CountTable(spark, f"{root}/counts", partition_by)
        self._report = KeyedTable(
            spark, f"{root}/report", keys, null_keys=True, partition_by=partition_by
        )

    def version(self) -> int | None:
        """Return the id of the last batch whose counts were committed, or None."""
        return self._counts.version()

    def update(self, batch_id: int, counts: DataFrame) -> None:
        """Add a batch's counts and refresh the report. Previously added batches are skipped."""
        self.catch_up()
        self._counts.add(batch_id, counts)
        self.catch_up()

    def catch_up(self) -> None:
        """Sync the report with the stored counts, completing any interrupted update."""
        report_version = self._report.version()
        counts_version = self._counts.version()
        if report_version == counts_version:
            return
        if report_version is None:
            updates = self._live_rows(self._counts.read(counts_version))
        else:
            changed_keys = (
                self._counts.added(report_version, counts_version)
                .select(*self._keys)
                .distinct()
            )
            affected_groups = Lookup.store(changed_keys, self._keys, nulls_match=True)
            counts = self._counts.read(counts_version, around=affected_groups.table)
            live_df = self._live_rows(
                CountTable.total(keep_matching(counts, affected_groups))
            )
            updates = join_null_safe(
                affected_groups.table, live_df, self._keys, "left"
            ).select(*live_df.columns)
        self._report.add(counts_version, updates)
        self._counts.compact()
        self._report.compact()

    def read(self) -> DataFrame:
        """Return the report as of the last completed update."""
        return self._report.read().filter(_LIVE).drop(_LIVE)

    def _live_rows(self, counts: DataFrame) -> DataFrame:
        return self._summarize(counts).withColumn(_LIVE, F.lit(True))
