"""Stores that keep encoding statistics and encoded features in sync with history revisions."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import SPREAD_STATISTICS
from shelfcast.operators.encoding import (
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.operators.histograms import (
    CATEGORY_KEYS,
    aggregate_categories,
    has_high_cardinality,
    filter_labelled,
    order_statistics,
)
from shelfcast.schema import DEMAND, ID_COLUMNS, REQUEST_ID
from shelfcast.scratch import materialize
from shelfcast.state.history import SIGN, StoredHistory
from shelfcast.state.reports import IncrementalReport
from shelfcast.state.tables import KeyedTable


class EncodingStatisticsStore:
    """Incrementally maintained median, quartiles and range of demand, per id and overall.

    Update a store from either numbered batches or the versions of one stored history, not both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._report = IncrementalReport(spark, root, CATEGORY_KEYS, _summarize)

    def add_rows(self, batch_id: int, batch_df: DataFrame) -> None:
        """Add a batch of new history rows to the counts. Replaying a batch id is a no-op."""
        self._report.update(batch_id, _demand_counts(batch_df, F.count("*")))

    def add_changes(self, batch_id: int, changelog: DataFrame) -> None:
        """Add or retract rows according to their ``sign``. Replaying a batch id is a no-op."""
        self._report.update(batch_id, _demand_counts(changelog, F.sum(SIGN)))

    def follow(self, history: StoredHistory) -> None:
        """Sync with ``history`` by retracting replaced rows and adding their revisions."""
        applied_version = self._report.version()
        latest_version = history.version()
        if applied_version == latest_version:
            self._report.catch_up()
        else:
            self.add_changes(
                latest_version, history.changes(applied_version, latest_version)
            )

    def read(self) -> DataFrame:
        """Return row counts and statistics by feature and category (null category is overall)."""
        return self._report.read().select(
            "feature", "category", "n_rows", *SPREAD_STATISTICS
        )

    def encoding(self) -> QuantileTargetEncoderModel:
        """Build a fitted encoder model from the current statistics."""
        return QuantileTargetEncoder(statistics=SPREAD_STATISTICS).from_statistics(
            self.read()
        )


class StoredFeatures:
    """Encoded scoring rows keyed by request id. Id columns are retained to allow re-encoding."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, [REQUEST_ID])

    def create(
        self, requests: DataFrame, encoder: QuantileTargetEncoderModel
    ) -> "StoredFeatures":
        """Create the table from the encoded requests if it does not already exist."""
        self._table.create_by_id(encoder.transform(requests), requests)
        return self

    def refresh(self, encoder: QuantileTargetEncoderModel) -> DataFrame:
        """Re-encode the stored rows with ``encoder`` and upsert those whose features changed.

        Returns each changed row's id, new features and number of changed features (``n_changed``).
        """
        stored_df = self._table.read()
        feature_columns = encoder.getOutputCols()
        encoded_df = encoder.transform(
            stored_df.withColumnsRenamed({c: f"old_{c}" for c in feature_columns})
        )
        change_flags = [
            (~F.equal_null(name, f"old_{name}")).cast("int") for name in feature_columns
        ]
        diff_df = encoded_df.select(
            *stored_df.columns, reduce(add, change_flags).alias("n_changed")
        )
        changed_df = materialize(diff_df.filter("n_changed > 0"), "changed-features")
        self._table.upsert(changed_df.drop("n_changed"))
        self._table.compact()
        return changed_df.select(REQUEST_ID, *feature_columns, "n_changed")

    def read(self) -> DataFrame:
        return self._table.read()


def _demand_counts(df: DataFrame, count_expr: Column) -> DataFrame:
    df = filter_labelled(df, DEMAND).withColumnRenamed(DEMAND, "value")
    counts = aggregate_categories(
        df, ID_COLUMNS, [count_expr.alias("n")], ["value"], overall=True
    )
    return counts.filter(F.col("n") != 0)


def _summarize(counts: DataFrame) -> DataFrame:
    is_high_cardinality = has_high_cardinality(counts, "value")
    return order_statistics(
        counts, CATEGORY_KEYS, SPREAD_STATISTICS, many_values=is_high_cardinality
    )
