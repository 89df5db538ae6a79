"""Tokenize a batch of texts into words, dictionary-encoded with a per-batch vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import byte_view, offsets_from_sizes, pack


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = pack(
        data[in_word], offsets_from_sizes(ends - starts + 1)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
