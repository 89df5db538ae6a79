"""The stored sales history, kept up to date by upserting late-arriving and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lookup import Lookup, drop_matching, keep_matching, row_bytes
from shelfcast.schema import HISTORY_COLUMNS, REVISION_ID, ROW_ID
from shelfcast.scratch import materialize
from shelfcast.state.tables import KeyedTable, get_latest_records

IS_NEW = "is_new"
SIGN = "sign"


def apply_revisions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``history`` with each row's latest revision applied, without writing anything."""
    latest_revisions = get_latest_records(
        revisions.select(*history.columns, REVISION_ID), [ROW_ID], REVISION_ID
    )
    revised_ids = Lookup.measure(latest_revisions.select(ROW_ID), [ROW_ID])
    unchanged_df = drop_matching(history, revised_ids, unique=True)
    return unchanged_df.unionByName(latest_revisions.drop(REVISION_ID))


def compute_revision_changelog(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows that ``apply_revisions`` adds (``sign`` 1) and retracts (``sign`` -1)."""
    latest_revisions = get_latest_records(
        revisions.select(*history.columns, REVISION_ID), [ROW_ID], REVISION_ID
    )
    revised_ids = Lookup.measure(revisions.select(ROW_ID), [ROW_ID])
    replaced_df = keep_matching(history, revised_ids, unique=True)
    additions = latest_revisions.drop(REVISION_ID).withColumn(SIGN, F.lit(1))
    return additions.unionByName(replaced_df.withColumn(SIGN, F.lit(-1)))


class StoredHistory(KeyedTable):
    """Sales history table keyed by ``row_id``.

    Each row also stores the ``revision_id`` that last wrote it (null if never revised) and an
    ``is_new`` flag for rows inserted by a revision. The table is range-partitioned by id. A merge
    reads only the affected partitions and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, [ROW_ID])

    def create(self, history: DataFrame) -> "StoredHistory":
        """Create the table from the unrevised history if it does not already exist."""
        defaults = {REVISION_ID: F.lit(None).cast("bigint"), IS_NEW: F.lit(False)}
        self.create_by_id(
            history.select(ROW_ID, *HISTORY_COLUMNS).withColumns(defaults), history
        )
        return self

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the revisions that are newer than the stored rows.

        A revision replaces the whole row, including nulls. Duplicate, stale and previously merged
        revisions are ignored, so the merge is idempotent: batches may arrive in any order, and an
        interrupted merge is safe to retry.
        """
        source_df = revisions.select(ROW_ID, *HISTORY_COLUMNS, REVISION_ID)
        source_df = get_latest_records(source_df, [ROW_ID], REVISION_ID)
        target_df = self._with_ids_of(revisions).select(
            ROW_ID, F.col(REVISION_ID).alias("_stored"), IS_NEW
        )
        changes = materialize(
            source_df.join(target_df, ROW_ID, "left")
            .filter(F.isnull("_stored") | (F.col(REVISION_ID) > F.col("_stored")))
            .select(*source_df.columns, F.coalesce(IS_NEW, F.lit(True)).alias(IS_NEW)),
            "changes",
        )
        self.upsert(changes)

    def revised_rows(self) -> DataFrame:
        """Return the stored rows that were inserted or updated by a revision."""
        return self.read().filter(F.isnotnull(REVISION_ID))

    def changes(self, from_version: int | None, to_version: int) -> DataFrame:
        """Return the changelog between two versions: additions (``sign`` 1) and retractions (-1).

        ``from_version`` is exclusive. If it is None, every row is returned as an addition.
        """
        if from_version is None:
            return self.read(to_version).withColumn(SIGN, F.lit(1))
        upserts = self.added(from_version, to_version)
        additions = get_latest_records(upserts, [ROW_ID], REVISION_ID).withColumn(
            SIGN, F.lit(1)
        )
        return additions.unionByName(
            self._with_ids_of(upserts, from_version).withColumn(SIGN, F.lit(-1))
        )

    def _with_ids_of(
        self, batch_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return the stored rows whose id appears in ``batch_df``.

        Filtering on the id range lets the scan skip row groups within the selected partitions.
        """
        ids = batch_df.select(ROW_ID)
        id_stats = ids.agg(F.min(ROW_ID), F.max(ROW_ID), F.sum(row_bytes(ids.schema)))
        min_id, max_id, size_bytes = id_stats.first()
        in_range_df = self.read(version, around=ids).filter(
            F.col(ROW_ID).between(min_id, max_id)
        )
        return keep_matching(
            in_range_df, Lookup(ids, [ROW_ID], size_bytes or 0), unique=True
        )
