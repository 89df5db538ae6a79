"""Byte-level BPE encoding and decoding of text columns.

Both run beside the scan, without a shuffle. The merges are broadcast, and each Python worker
compiles them once. The tables' size follows from the vocabulary alone: 30 MB for 50,000 merges.
"""

import json
import pickle
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    byte_view,
    list_offsets,
    lists,
    pack,
    iter_slices,
    make_text_udf,
)
from shelfcast.llm.bpe_automaton import TokenAutomaton
from shelfcast.llm.bpe_words import character_classes, find_word_starts

_DECODE_BATCH_SIZE = 1 << 20

Encoder = Callable[[pa.Array], pa.ListArray]


class BpeTokenizer:
    """A byte-level BPE vocabulary, compiled into an automaton.

    Where the string of a special token stands in a text, it becomes that token.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int] | None = None,
    ):
        special_tokens = dict(special_tokens or {})
        spelling = {
            token: text
            for text, token in (*vocabulary.items(), *special_tokens.items())
        }
        # The last label is empty, and stands for every id that the vocabulary lacks.
        labels = [spelling.get(token, b"") for token in range(max(spelling) + 2)]
        self._definition = pickle.dumps(
            (dict(vocabulary), list(merges), special_tokens)
        )
        self.decode_batch = partial(_decode, pa.array(labels, pa.large_binary()))

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Read a byte-level BPE in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config, path)
        model = config["model"]
        to_latin1 = _build_byte_char_map()

        def raw(token: str) -> bytes:
            return token.translate(to_latin1).encode("latin-1")

        special = {
            token["content"]: token["id"] for token in config.get("added_tokens", ())
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                raw(text): token
                for text, token in model["vocab"].items()
                if text not in special
            },
            [(raw(left), raw(right)) for left, right in pairs],
            {text.encode(): token for text, token in special.items()},
        )

    @cached_property
    def encode_batch(self) -> Encoder:
        """Encodes an Arrow array of texts in this process."""
        return _build_encoder(self._definition)

    def task_encoder(self) -> Encoder:
        """The same for use in tasks, where the automaton is compiled once per Python worker."""
        shared = SparkSession.active().sparkContext.broadcast(
            {"definition": self._definition}
        )

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            # A worker keeps a broadcast's value from one task to the next.
            if "encoder" not in shared.value:
                shared.value["encoder"] = _build_encoder(shared.value["definition"])
            return shared.value["encoder"](texts)

        return encode_batch

    def encode(self, text: Column | str) -> Column:
        """The token ids of the whole text, however long. Null and empty texts give no ids."""
        return make_text_udf(self.task_encoder(), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that ``ids`` spell, special tokens included.

        A null array gives an empty text, null and unknown ids are skipped, and bytes that form no
        character become U+FFFD.
        """
        decode_batch = self.decode_batch

        def decoded(rows: pa.Array) -> pa.Array:
            return decode_batch(rows)

        return F.arrow_udf(decoded, "string")(ids)


def _build_encoder(definition: bytes) -> Encoder:
    vocabulary, merges, special_tokens = pickle.loads(definition)
    return partial(
        _encode, TokenAutomaton(vocabulary, merges), character_classes(), special_tokens
    )


def _encode(
    automaton: TokenAutomaton,
    classes: np.ndarray,
    special: Mapping[bytes, int],
    texts: pa.Array,
) -> pa.ListArray:
    data, offsets = byte_view(texts)
    spans = _find_special_token_spans(data, offsets, special)
    starts = find_word_starts(
        data, np.concatenate((offsets, spans[:, 0], spans[:, 1])), classes
    )
    for first, end, _ in spans:
        starts[first + 1 : end] = False
    cuts = np.flatnonzero(starts)

    # Each distinct word of the batch runs through the automaton once.
    words = pack(data, cuts).dictionary_encode()
    paths = lists(*automaton.encode(*byte_view(words.dictionary)))
    special_paths = lists(spans[:, 2].astype(np.int32), np.arange(len(spans) + 1))
    codes = words.indices.to_numpy().copy()
    codes[np.searchsorted(cuts, spans[:, 0])] = len(paths) + np.arange(len(spans))
    per_word = pa.concat_arrays([paths, special_paths]).take(codes)
    return lists(
        per_word.values, per_word.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
    )


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special: Mapping[bytes, int]
) -> np.ndarray:
    """A row of first byte, end and id for each special token. The longest one at a place wins."""
    spans = []
    if special:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        )
        raw = data.tobytes()
        for first, end in pairwise(offsets.tolist()):
            spans += [
                (*hit.span(), special[hit[0]])
                for hit in pattern.finditer(raw, first, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 3)


def _decode(labels: pa.Array, rows: pa.Array) -> pa.Array:
    texts, unknown = [], len(labels) - 1
    for part in iter_slices(list_offsets(rows), _DECODE_BATCH_SIZE):
        ids = pc.fill_null(rows[part].flatten(), unknown).to_numpy()
        data, offsets = byte_view(
            labels.take(np.where((ids >= 0) & (ids < unknown), ids, unknown))
        )
        spelled = pack(data, offsets[list_offsets(rows[part])])
        texts += [
            text.decode(errors="replace").encode() for text in spelled.to_pylist()
        ]
    return pa.array(texts, pa.string())


def _build_byte_char_map() -> dict[int, int]:
    """Vocabulary files write each unprintable byte as the next free code point from U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 0x100))


def _validate_byte_level_config(config: dict, path: str | Path) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    added_tokens = config.get("added_tokens", ())
    if (
        (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(token.get(option) for token in added_tokens for option in token_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
