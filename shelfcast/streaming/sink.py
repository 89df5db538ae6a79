"""Base class for streaming sinks with checkpointing and exactly-once state updates.

On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. The tables
skip batches they have already committed, so no row is lost or counted twice. There are no
watermarks: a row is attributed to its own week, however late it arrives.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.scratch import scratch_scope


class StreamSink(ABC):
    """Stores the output and checkpoint of one streaming query under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With ``interval``, e.g. "5 minutes", keep polling for data."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            stream_df.writeStream.foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
