"""A static membership filter for 64-bit keys (Graf and Lemire, "Binary Fuse Filters", 2022).

Each key hashes to three cells in consecutive array segments, which XOR to the key's 16-bit
fingerprint. There are no false negatives, and the false positive rate is 1 in 65,536.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from signed 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        # Sizing formulas from the paper for a 3-wise filter.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 16)
        n_cells = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_cells = max(math.ceil(n_cells / segment_length), 3) * segment_length

        for seed in itertools.count():
            cell_indices, fingerprints = _locate(keys, seed, segment_length, n_cells)
            layers = _peel(cell_indices, n_cells)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        cells = np.zeros(n_cells, "<u2")
        for peeled, singleton_cells in reversed(layers):
            other_cells_xor = np.bitwise_xor.reduce(cells[cell_indices[:, peeled]])
            cells[singleton_cells] = fingerprints[peeled] ^ other_cells_xor
        return cls(seed, segment_length, cells.tobytes())

    def contains(self, keys: np.ndarray) -> np.ndarray:
        cells = np.frombuffer(self.cells, "<u2")
        cell_indices, fingerprints = _locate(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[cell_indices]) == fingerprints


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' cell indices, with shape ``(3, len(keys))``, and their fingerprints."""
    hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(seed))
    *cell_offsets, fingerprints = hashes.astype("<u8").view("<u2").reshape(-1, 4).T
    first_segment = (mix64(hashes) % np.uint64(n_cells // segment_length - 2)).astype(
        np.int64
    )
    segments = first_segment + np.arange(3)[:, None]
    cell_indices = (
        segments * segment_length + np.array(cell_offsets, np.int64) % segment_length
    )
    return cell_indices, fingerprints


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys in singleton cells, returning each layer's key and cell indices."""
    key_indices = np.arange(cell_indices.shape[1])
    layers = []
    key_counts = np.bincount(cell_indices.ravel(), minlength=n_cells)
    # When a cell has one key left, its sum of key indices equals that key's index.
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, cell_indices.ravel(), np.tile(key_indices, 3))
    singleton_cells = np.flatnonzero(key_counts == 1)
    while singleton_cells.size:
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return layers
