"""Score documents with a hidden Markov language model trained on the corpus itself.

A hidden state emits a spelling class, and the class emits a word in proportion to its corpus
frequency. This keeps the Baum-Welch matrices a fixed size, while the vocabulary is exact, grows
with the corpus and is never collected to the driver. Out-of-vocabulary (OOV) words map to a single
extra token with its own class.

Texts are tokenized once, into blocks that each have a local vocabulary. A word is shuffled once per
block that contains it rather than once per occurrence, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    byte_view,
    mix64,
    offsets_from_sizes,
    offsets_to_segment_ids,
    pack,
    iter_slices,
    sanitize_text,
    iter_text_slices,
    unpack,
)
from shelfcast.llm.hmm import HiddenMarkov
from shelfcast.llm.words import split_words
from shelfcast.scratch import materialize
from shelfcast.settings import Setting

# Target block size in bytes. Each block has its own vocabulary and is scored as a unit.
BLOCK_BYTES = Setting("spark.shelfcast.blockBytes", 16 << 20)

_END, _UNSEEN, _N_RESERVED = 0, 1, 2

# Additive smoothing applied to every word count, including the OOV token's.
_PSEUDO_COUNT = 0.5

# Weight, in tokens, of the prior that shrinks a class's state distribution towards the global one.
_PRIOR_TOKENS = 1.0

_TOKENS_PER_BATCH = 1 << 19

# Documents and vocabularies are written in a single pass, so they share a table.
_BLOCKS_SCHEMA = (
    "block long, id long, held_out boolean, codes binary, symbols binary,"
    " code int, word string, symbol int, n long"
)
_SCORES_SCHEMA = (
    "id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each iteration is a full pass over the training tokens. For training, long documents are split
    into consecutive segments of ``segment_tokens``; scoring always uses the whole document.
    """

    n_states: int = 8
    n_classes: int = 16_384
    iterations: int = 5
    segment_tokens: int = 512
    seed: int = 0

    def __post_init__(self):
        if not _N_RESERVED < self.n_classes <= 1 << 16:
            raise ValueError("There must be between 3 and 65,536 classes.")


def score_documents(
    documents: DataFrame,
    held_out: Column,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended; null or
    empty text yields only the end token. Returns one row per input row, regardless of its integer
    id, with the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and two log10 probabilities: ``base_score`` from a smoothed unigram model and
    ``score`` from the HMM. With no training documents, every token is OOV and both scores are 0.
    """
    inputs = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text(text_col).alias("text"),
    )
    encoded, vocabularies = _encode_documents(inputs, training.n_classes)
    word_counts = _add_corpus_counts(vocabularies)

    # Only one row per class is collected to the driver.
    class_stats = word_counts.where("is_first AND n > 0").groupBy("symbol")
    class_stats = class_stats.agg(
        F.sum("n").alias("tokens"), F.count("*").alias("words")
    ).toArrow()
    token_counts, vocab_sizes = np.zeros((2, training.n_classes), np.int64)
    token_counts[class_stats["symbol"].to_numpy()] = class_stats["tokens"].to_numpy()
    vocab_sizes[class_stats["symbol"].to_numpy()] = class_stats["words"].to_numpy()
    vocab_sizes[_UNSEEN] = 1
    class_counts = token_counts + _PSEUDO_COUNT * vocab_sizes

    model = baum_welch(
        encoded.where("NOT held_out").select("symbols"), class_counts, training
    )

    def score(block: pa.Table, vocabulary: pa.Table) -> pa.Table:
        return _score_block(
            block, vocabulary, model, class_counts, int(token_counts.sum())
        )

    blocks = encoded.drop("symbols").groupBy("block")
    scores = blocks.cogroup(word_counts.drop("is_first").groupBy("block")).applyInArrow(
        score, _SCORES_SCHEMA
    )
    return scores.withColumnRenamed("id", id_col)


def baum_welch(
    sequences: DataFrame, class_counts: np.ndarray, training: TrainingConfig
) -> HiddenMarkov:
    """Fit an HMM to packed 16-bit ``symbols``, given their smoothed totals in ``class_counts``.

    Expected counts are computed per partition, then summed by matrix row in Spark.
    """
    n_states = training.n_states
    state_probs = np.random.default_rng(training.seed).dirichlet(
        np.full(n_states, 2.0), len(class_counts)
    )
    # High self-transition probabilities help states converge quickly on a passage's language or genre.
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    model = HiddenMarkov(
        np.full(n_states, 1 / n_states),
        transitions,
        _normalise_counts(class_counts[:, None] * state_probs, axis=0),
    )

    state_cols = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["row long", *[f"{state} double" for state in state_cols]])
    for _ in range(training.iterations):
        e_step = partial(
            _compute_expected_counts,
            model,
            ["row", *state_cols],
            training.segment_tokens,
        )
        totals = (
            sequences.mapInArrow(e_step, schema)
            .groupBy("row")
            .sum(*state_cols)
            .toArrow()
        )
        counts = np.zeros((1 + n_states + len(class_counts), n_states))
        counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
        model = _maximisation_step(
            HiddenMarkov(counts[0], counts[1 : n_states + 1], counts[n_states + 1 :]),
            class_counts,
        )
    return model


def _compute_expected_counts(
    model: HiddenMarkov,
    names: list[str],
    segment: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts as the non-zero rows of one stacked matrix."""
    counts = np.zeros_like(np.vstack(model))
    model = HiddenMarkov(*(params.astype(np.float32) for params in model))
    for batch in batches:
        symbols, offsets = unpack(batch["symbols"], np.uint16)
        first_segments = offsets_from_sizes(-(-np.diff(offsets) // segment))
        sequence_ids = offsets_to_segment_ids(first_segments)
        segment_offsets = offsets[sequence_ids] + segment * (
            np.arange(len(sequence_ids)) - first_segments[sequence_ids]
        )
        segment_offsets = np.append(segment_offsets, offsets[-1])
        for chunk in iter_slices(segment_offsets, _TOKENS_PER_BATCH):
            counts += np.vstack(
                model.expected_counts(
                    symbols, segment_offsets[chunk.start : chunk.stop + 1]
                )
            )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([nonzero_rows, *counts[nonzero_rows].T], names)


def _maximisation_step(
    expected_counts: HiddenMarkov, class_counts: np.ndarray
) -> HiddenMarkov:
    state_prior = _normalise_counts(
        expected_counts.emissions.sum(axis=0) + _PRIOR_TOKENS
    )
    initial, transitions, state_probs = (
        _normalise_counts(counts + _PRIOR_TOKENS * state_prior)
        for counts in expected_counts
    )
    return HiddenMarkov(
        initial,
        transitions,
        _normalise_counts(class_counts[:, None] * state_probs, axis=0),
    )


def _normalise_counts(counts: np.ndarray, axis: int = -1) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _encode_documents(
    documents: DataFrame, n_classes: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents as word codes and classes, and block vocabularies with training counts."""
    block_bytes = BLOCK_BYTES.of(documents.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            _rebatch_by_bytes(batches, block_bytes), first_block_id
        ):
            for columns in _encode_block(batch, n_classes):
                n_rows = len(next(iter(columns.values())))
                null_columns = dict.fromkeys(schema.names, pa.nulls(n_rows))
                all_columns = (
                    null_columns | columns | {"block": np.full(n_rows, block_id)}
                )
                yield pa.record_batch(all_columns).cast(schema)

    blocks = materialize(
        documents.mapInArrow(encode_partition, _BLOCKS_SCHEMA),
        "blocks",
        compression="zstd",
    )
    return (
        blocks.where("held_out IS NOT NULL").select(
            "block", "id", "held_out", "codes", "symbols"
        ),
        blocks.where("word IS NOT NULL").select("block", "code", "word", "symbol", "n"),
    )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of approximately ``block_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], block_bytes // 8):
            buffer.append(batch[chunk])
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= block_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_block(batch: pa.RecordBatch, n_classes: int) -> tuple[dict, dict]:
    words, codes, offsets = split_words(batch["text"])
    # The end token is represented by the empty string, with code 0.
    symbols = np.append(_END, assign_spelling_classes(words, n_classes)).astype(
        np.uint16
    )
    words = pa.concat_arrays([pa.array([""]), words])
    codes = np.insert(codes + 1, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))

    is_held_out = (
        batch["held_out"].to_numpy(zero_copy_only=False).repeat(np.diff(offsets))
    )
    counts = np.bincount(codes[~is_held_out], minlength=len(words))
    sequences = {
        "codes": pack(codes, offsets),
        "symbols": pack(symbols[codes], offsets),
    }
    return (
        {"id": batch["id"], "held_out": batch["held_out"], **sequences},
        {"code": np.arange(len(words)), "word": words, "symbol": symbols, "n": counts},
    )


def assign_spelling_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each non-empty word to a class by hashing its first three and last two bytes."""
    data, offsets = byte_view(words)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    signature = np.zeros(len(words), np.uint64)
    for byte_idx in (first_idx, first_idx + 1, first_idx + 2, last_idx - 1, last_idx):
        signature = signature << np.uint64(8) | data[byte_idx.clip(first_idx, last_idx)]
    return (mix64(signature) % np.uint64(n_classes - _N_RESERVED)).astype(
        np.int64
    ) + _N_RESERVED


def _add_corpus_counts(vocabularies: DataFrame) -> DataFrame:
    """Replace block word counts with corpus totals and flag one row per word as ``is_first``."""
    word_window = Window.partitionBy("word")
    counts = vocabularies.select(
        "block",
        "code",
        "symbol",
        F.sum("n").over(word_window).alias("n"),
        (F.min("block").over(word_window) == F.col("block")).alias("is_first"),
    )
    return materialize(counts, "word-counts")


def _score_block(
    block: pa.Table,
    vocabulary: pa.Table,
    model: HiddenMarkov,
    class_counts: np.ndarray,
    n_train_tokens: int,
) -> pa.Table:
    word_counts, symbols = np.zeros((2, len(vocabulary)), np.int64)
    word_counts[vocabulary["code"].to_numpy()] = vocabulary["n"].to_numpy()
    symbols[vocabulary["code"].to_numpy()] = vocabulary["symbol"].to_numpy()
    symbols = np.where(word_counts > 0, symbols, _UNSEEN).astype(np.uint16)
    codes, offsets = unpack(block["codes"].combine_chunks(), np.int32)

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[codes], offsets[:-1])

    within_class_log_probs = sum_by_document(
        np.log10((word_counts + _PSEUDO_COUNT) / class_counts[symbols])
    )
    return pa.table(
        {
            "id": block["id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_by_document(np.sign(word_counts)),
            "train_tokens": np.full(len(block), n_train_tokens),
            "base_score": sum_by_document(
                np.log10((word_counts + _PSEUDO_COUNT) / class_counts.sum())
            ),
            "score": model.log10_likelihoods(symbols[codes], offsets)
            + within_class_log_probs,
        }
    )
