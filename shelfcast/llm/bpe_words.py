r"""Vectorized pre-tokenization for byte-level BPE, splitting a batch of texts into words.

Comparing adjacent character classes in arrays gives the same boundaries as this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import pack

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using PyArrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = pack(data, offsets).cast(pa.string())

    classes = np.full(len(characters), _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # PyArrow treats the four ASCII separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes


def find_word_starts(
    data: np.ndarray, boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts in valid UTF-8, with one entry per byte plus one for the end.

    ``boundaries`` holds the byte offsets between texts, including 0 and ``len(data)``.
    """
    byte_classes = _classify_bytes(data, classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    is_whitespace = byte_classes == _SPACE
    is_whitespace_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_ascii_space = data[:-1] == ord(" ")
    is_start[:-2] |= is_whitespace_end & is_ascii_space
    is_start[1:-1] &= ~(is_whitespace_end & is_ascii_space)
    other_whitespace = np.flatnonzero(is_whitespace_end & ~is_ascii_space)
    for _ in range(3):
        other_whitespace -= data[other_whitespace] & 0xC0 == 0x80
    is_start[other_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    sizes = (
        2 + (data[lead_indices] >= 0xE0).astype(np.uint8) + (data[lead_indices] >= 0xF0)
    )
    for size in (2, 3, 4):
        pos = lead_indices[sizes == size]
        code_point = (data[pos] & 0x7F >> size).astype(np.int32)
        for offset in range(1, size):
            code_point = code_point << 6 | data[pos + offset] & 0x3F
        for offset in range(size):
            byte_classes[pos + offset] = classes[code_point]
    return byte_classes
