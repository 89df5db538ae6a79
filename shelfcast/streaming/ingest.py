"""Streaming sinks that ingest new training files and apply revisions to the stored history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import HISTORY_FIELDS
from shelfcast.scratch import cached
from shelfcast.sources.csv_lines import batch_lines
from shelfcast.sources.csv_records import accepted_rows, check_records, rejected_lines
from shelfcast.state.history import StoredHistory
from shelfcast.state.tables import AppendTable
from shelfcast.streaming.sink import StreamSink


class CsvIngestSink(StreamSink):
    """Appends valid records from ``read_csv_stream`` to a typed table and quarantines the rest."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._accepted = AppendTable(spark, f"{root}/accepted")
        self._quarantine = AppendTable(spark, f"{root}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            check_records(batch_lines(batch_df), HISTORY_FIELDS)
        ) as validated_df:
            self._accepted.append(batch_id, accepted_rows(validated_df))
            self._quarantine.append(batch_id, rejected_lines(validated_df))

    def read(self) -> DataFrame:
        return self._accepted.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source file, line number and rejection reason."""
        return self._quarantine.read()


class RevisionSink(StreamSink):
    """Upserts revisions into a stored history. ``read`` returns the revised rows."""

    def __init__(self, spark: SparkSession, root: str, history: StoredHistory):
        super().__init__(spark, root)
        self._history = history

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.merge(batch_df)
        self._history.compact()

    def read(self) -> DataFrame:
        return self._history.revised_rows()
