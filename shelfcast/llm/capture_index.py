"""Build a globally sorted index of WARC captures using an external merge sort.

Each read task sorts its captures into a run, and the runs are materialized. The data is then range
partitioned, and one task per partition merges its slice of every run using a loser tree. The
captures of one URL can span partitions, so heavily captured URLs do not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.arrays import offsets_to_segment_ids, run_offsets
from shelfcast.scratch import materialize
from shelfcast.settings import SHUFFLE_PARTITIONS, Setting

# Target number of captures per merge task.
CAPTURES_PER_TASK = Setting("spark.shelfcast.capturesPerTask", 250_000)

# The last two columns break ties between otherwise identical records, giving a total order.
_SORT_COLUMNS = ("url_key", "timestamp", "_tie_id", "archive", "offset")
_POSITION_COLUMNS = ("_range", "position", "capture_no")

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL into a SURT-style key that sorts a site's pages together.

    ``https://www.Example.com:443/A?b=1&a=2#c`` becomes ``com,example)/a?a=2&b=1``.
    A null URL maps to an empty string.
    """
    lower_url = F.lower(url)
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.substring(path, 2, 1 << 30),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return F.coalesce(key, F.lit(""))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the output of ``read_archives`` by URL key, timestamp and page id, dropping payloads.

    Adds ``url_key``, a 14-digit ``timestamp``, a global ``position`` and a per-URL-key
    ``capture_no``. Both counters are zero-based and contiguous. Duplicate captures are retained.
    """
    spark = records.sparkSession
    captures = records.drop("payload", *_POSITION_COLUMNS).withColumns(
        {
            "url_key": url_key("url"),
            "timestamp": F.expr(
                "rpad(translate(coalesce(captured_at, ''), '-:TZ', ''), 14, '0')"
            ),
            "_tie_id": F.coalesce("page_id", F.lit(2**63 - 1)),
        }
    )
    runs = captures.sortWithinPartitions(*_SORT_COLUMNS).withColumns(
        {"_run": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    runs = materialize(runs, "capture-runs")

    n_ranges = max(
        runs.count() // CAPTURES_PER_TASK.of(spark) + 1, SHUFFLE_PARTITIONS.of(spark)
    )
    # A shuffle does not preserve row order, so restore the sorted runs within each partition.
    ranges = runs.repartitionByRange(n_ranges, *_SORT_COLUMNS).sortWithinPartitions(
        "_place"
    )
    schema = StructType(
        [
            *captures.schema,
            *[StructField(name, LongType()) for name in _POSITION_COLUMNS],
        ]
    )
    merged = materialize(ranges.mapInArrow(_merge_range, schema), "capture-index")

    capture_offset = F.when(
        F.xxhash64("url_key") == F.col("_open_key"), F.col("_open_captures")
    )
    return (
        merged.join(F.broadcast(_compute_range_offsets(merged)), "_range")
        .withColumn("position", F.col("position") + F.col("_start"))
        .withColumn(
            "capture_no", F.col("capture_no") + F.coalesce(capture_offset, F.lit(0))
        )
        .drop("_range", "_tie_id", "_start", "_open_key", "_open_captures")
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs using a loser tree, with one comparison per tree level for each item.

    The merge is stable: ties are resolved in favour of the earlier run.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)

    def next_entry(run_idx: int) -> tuple:
        # The leading flag makes exhausted runs sort last.
        return next(
            ((False, item, run_idx) for item in iterators[run_idx]),
            (True, None, run_idx),
        )

    # Node n has children 2n and 2n + 1, and stores the loser of their comparison.
    winners = [None] * n_runs + [next_entry(run_idx) for run_idx in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_idx = winners[1] if runs else (True, None, 0)
    while not is_exhausted:
        yield item
        winner = next_entry(run_idx)
        node = (n_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, item, run_idx = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition and add partition-local row numbers."""
    if not (batches := list(filter(len, batches))):
        return
    rows = pa.concat_batches(batches)
    sort_keys = list(
        zip(*(rows[name].to_pylist() for name in _SORT_COLUMNS), range(len(rows)))
    )
    runs = [
        sort_keys[start:end]
        for start, end in pairwise(run_offsets(rows["_run"].to_numpy()))
    ]
    rows = rows.drop_columns(["_run", "_place"]).take(
        [key[-1] for key in merge_runs(runs)]
    )

    url_offsets = run_offsets(rows["url_key"].dictionary_encode().indices.to_numpy())
    position = np.arange(len(rows))
    range_ids = np.full(len(rows), TaskContext.get().partitionId())
    for name, column in zip(
        _POSITION_COLUMNS,
        (
            range_ids,
            position,
            position - url_offsets[offsets_to_segment_ids(url_offsets)],
        ),
    ):
        rows = rows.append_column(name, column)
    yield rows


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's global offset, plus the preceding URL key's hash and running count."""
    range_stats = merged.groupBy("_range").agg(
        F.count("*"),
        F.max_by(F.xxhash64("url_key"), "position"),
        F.max_by("capture_no", "position"),
    )
    rows = []
    start = 0
    prev_key = 0
    prev_key_count = 0
    for range_id, size, last_key, last_capture_no in sorted(range_stats.collect()):
        rows.append((range_id, start, prev_key, prev_key_count))
        start += size
        prev_key_count = (
            last_capture_no + 1 + (prev_key_count if last_key == prev_key else 0)
        )
        prev_key = last_key
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    names = ("_range", "_start", "_open_key", "_open_captures")
    return merged.sparkSession.createDataFrame(pa.table(dict(zip(names, columns))))
