"""Store training examples in multi-row blocks for repeated scans by Python tasks.

Spark converts rows for Python one at a time, which costs more than aggregating them for a tree. A
block is a single Arrow IPC value, so the conversion happens only once, when examples are written.

The executor-side functions depend only on Arrow and are pickled by value, so executors do not need
this package installed.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.scratch import materialize
from shelfcast.settings import overridden

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Large enough to amortize NumPy's per-call overhead, small enough to fit in the CPU cache.
BLOCK_ROWS = 60_000

# Readers buffer a whole row group, so limit each group to a few blocks.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

# A byte limit makes Spark recompute the batch size per row. A row limit suffices for numeric data.
_ROW_LIMITED_BATCH_CONF = {_BATCH_ROWS_KEY: 10_000, _BATCH_BYTES_KEY: 2**31 - 1}

# A batch of many blocks exceeds the CPU cache and leaves Python idle while it is filled.
_SMALL_BATCH_CONF = {_BATCH_BYTES_KEY: 512 * 1024}

# Each task emits its own partial aggregates, so scale the task count with cores, not data size.
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Blocks:
    """A materialized table with one row per ``block`` of ``n_rows`` examples."""

    table: DataFrame

    @classmethod
    def write(
        cls,
        df: DataFrame,
        transform: Callable[[Batches], Batches],
        compression: str = "snappy",
    ) -> "Blocks":
        """Apply ``transform`` to each partition of the numeric ``df`` and write it as blocks."""
        with overridden(df.sparkSession, _ROW_LIMITED_BATCH_CONF):
            return cls(_materialize_blocks(df, transform, compression))

    def rewrite(self, transform: Callable[[Batches], Batches]) -> "Blocks":
        """Apply ``transform`` to the examples and write the result as new blocks."""
        with self.one_by_one():
            return Blocks(
                _materialize_blocks(
                    self.table,
                    lambda batches: transform(_deserialise_blocks(batches)),
                    "snappy",
                )
            )

    def one_by_one(self) -> AbstractContextManager:
        """Return a context in which scans send each full block to Python as soon as it is read."""
        return overridden(self.table.sparkSession, _SMALL_BATCH_CONF)

    @property
    def max_tasks(self) -> int:
        """Maximum number of tasks per scan."""
        return _TASKS_PER_CORE * self.table.sparkSession.sparkContext.defaultParallelism

    def scan(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to the deserialised examples, like ``DataFrame.mapInArrow``."""
        coalesced_df = self.table.coalesce(self.max_tasks)
        return coalesced_df.mapInArrow(
            lambda batches: func(_deserialise_blocks(batches)), schema
        )

    def count(self) -> int:
        """Return the number of examples."""
        return self.table.agg(F.sum("n_rows")).first()[0] or 0


def iter_blocks(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of at least ``min_rows`` rows. The last may be smaller."""
    batches = filter(len, batches)
    for batch in batches:
        block = [batch]
        while (
            sum(map(len, block)) < min_rows
            and (batch := next(batches, None)) is not None
        ):
            block.append(batch)
        yield pa.Table.from_batches(block)


def _materialize_blocks(
    df: DataFrame, transform: Callable[[Batches], Batches], compression: str
) -> DataFrame:
    blocks_df = df.mapInArrow(
        lambda batches: _serialise_blocks(transform(batches)),
        "block binary, n_rows long",
    )
    return materialize(blocks_df, "blocks", compression, _SMALL_ROW_GROUP_OPTIONS)


def _serialise_blocks(batches: Batches) -> Batches:
    for block in iter_blocks(batches, BLOCK_ROWS):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as stream:
            stream.write_table(block.combine_chunks())
        yield pa.record_batch(
            [[sink.getvalue().to_pybytes()], [len(block)]], ["block", "n_rows"]
        )


def _deserialise_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())
