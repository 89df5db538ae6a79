"""Executor-side helpers for embeddings stored as flat float64 values with offsets."""

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import list_offsets, offsets_to_segment_ids


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, non-zero vectors and return their flat values and offsets."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = list_offsets(vectors)
    segment_ids = offsets_to_segment_ids(offsets)
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[segment_ids]
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[segment_ids],
        offsets,
    )


def gather_matrix(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Gather the vectors at indices ``rows`` into a matrix. They must have the same dimension."""
    return values[
        offsets[rows, None] + np.arange(offsets[rows[0] + 1] - offsets[rows[0]])
    ]
