"""Executor-side helpers for ragged arrays (flat NumPy values plus offsets) and Arrow conversion."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes per batch. A longer text gets its own batch and is not split.
SLICE_BYTES = 4 << 20


def offsets_from_sizes(sizes) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of identical rows across ``columns``, which must be non-empty."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(columns[0])]))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack(packed: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array created by ``pack``."""
    data, offsets = byte_view(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary array with one element per segment."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the offsets into ``list_array.flatten()``, treating null lists as empty."""
    return offsets_from_sizes(pc.list_value_length(list_array).fill_null(0).to_numpy())


def iter_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of segments with up to ``max_values`` values, or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        end = max(end_at_limit, start + 1)
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return iter_slices(byte_view(texts)[1], batch_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on valid UTF-8 batches of about ``batch_bytes``.

    Nulls are passed to ``func`` as empty strings.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [func(texts[batch]) for batch in iter_text_slices(texts, batch_bytes)]
        return pa.concat_arrays(results) if results else pa.nulls(0)

    udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda text: udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster here than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
