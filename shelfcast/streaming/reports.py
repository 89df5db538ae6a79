"""Streaming sinks that maintain exact reports. Each batch updates only the affected groups."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import MEDIAN_STATISTICS
from shelfcast.operators.histograms import (
    CATEGORY_KEYS,
    category_counts,
    has_high_cardinality,
    order_statistics,
)
from shelfcast.operators.lookup import Lookup, join_null_safe, keep_matching
from shelfcast.plans.coverage import known_categories
from shelfcast.plans.profiles import CHART_DIMENSIONS, compute_measure_medians
from shelfcast.schema import ID_COLUMNS, MEASURES, RETURNS, REVISION_ID, ROW_ID, WEEK
from shelfcast.scratch import materialize
from shelfcast.state.encodings import EncodingStatisticsStore
from shelfcast.state.reports import IncrementalReport
from shelfcast.state.tables import AppendTable
from shelfcast.streaming.sink import StreamSink

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


class ReportSink(StreamSink):
    """Base sink that maintains an ``IncrementalReport`` with one row per value of ``keys``."""

    keys: Sequence[str]
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._report = IncrementalReport(
            spark, root, self.keys, self.summarize, self.partition_by
        )

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch into counts ``n`` that are additive across batches."""

    @abstractmethod
    def summarize(self, counts: DataFrame) -> DataFrame:
        """Compute the report rows for the groups in ``counts``."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.update(batch_id, self.count(batch_df))

    def read(self) -> DataFrame:
        return self._report.read()


class SalesProfileSink(ReportSink):
    """Reports history row counts and median sales, returns and demand per week and per channel."""

    keys = CATEGORY_KEYS

    def count(self, batch_df: DataFrame) -> DataFrame:
        return category_counts(batch_df, CHART_DIMENSIONS, MEASURES, keep_null=True)

    def summarize(self, counts: DataFrame) -> DataFrame:
        return compute_measure_medians(
            counts, self.keys, many_values=has_high_cardinality(counts, *MEASURES)
        )


class UnseenCategorySink(ReportSink):
    """Reports requested category IDs missing from the history, with row counts and week ranges.

    The known IDs are persisted on the first run, so restarts compare against the same set.
    """

    keys = ("feature", "category")

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame):
        super().__init__(spark, root)
        self._known = AppendTable(spark, f"{root}/known")
        self._known.append(0, known_categories(history_df))

    def count(self, batch_df: DataFrame) -> DataFrame:
        request_counts = materialize(
            category_counts(batch_df, ID_COLUMNS, [WEEK]), "requested"
        )
        # A batch is small relative to the known IDs, so filter those to its keys before the join.
        batch_keys = Lookup.measure(request_counts.select(*self.keys), self.keys)
        known_df = keep_matching(self._known.read(), batch_keys, unique=True)
        return request_counts.join(known_df, list(self.keys), "left_anti")

    def summarize(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(
            F.sum("n").alias("n_rows"),
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
        )


class DailyRevisionSink(ReportSink):
    """Reports revision and revised-row counts and median returns per UTC issue date and sales week.

    Duplicates of a revision share a date and week, so they collapse when that group is summarized,
    however far apart they arrive. No separate deduplication state is needed.
    """

    keys = ("issue_date", WEEK)
    # Partition by issue week so that a batch does not scan revisions from earlier weeks.
    partition_by = "coalesce(unix_date(issue_date), 0) div 7"

    def count(self, batch_df: DataFrame) -> DataFrame:
        # Use days since the epoch so the date is independent of the session time zone.
        micros = "unix_micros(issued_at)"
        day = F.expr(
            f"int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
        )
        issue_date = F.date_from_unix_date(day).alias("issue_date")
        by_revision = batch_df.groupBy(issue_date, WEEK, REVISION_ID, ROW_ID, RETURNS)
        return by_revision.agg(F.count("*").alias("n"))

    def summarize(self, counts: DataFrame) -> DataFrame:
        # The input has one row per revision; ``n`` is its delivery count and is ignored.
        revision_counts = counts.groupBy(*self.keys).agg(
            F.count("*").alias("n_revisions"),
            F.count_distinct(ROW_ID).alias("n_revised_rows"),
        )
        by_value = counts.groupBy(*self.keys, F.col(RETURNS).alias("value"))
        medians = order_statistics(
            by_value.agg(F.count("*").alias("n")),
            self.keys,
            MEDIAN_STATISTICS,
            many_values=has_high_cardinality(counts, RETURNS),
        ).select(*self.keys, F.col("median").alias("median_return"))
        return join_null_safe(revision_counts, medians, self.keys, "inner")


class CategoryStatisticsSink(StreamSink):
    """Maintains per-ID encoding statistics and their fallback values from history rows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.statistics = EncodingStatisticsStore(spark, root)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statistics.add_rows(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.statistics.read()
