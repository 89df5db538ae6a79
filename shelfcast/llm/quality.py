"""A byte-level convolutional network that classifies text as well-formed prose or low quality.

Learned filters are convolved over every byte of a document. Their activations are max-pooled within
chunks with 50% overlap and passed through a hidden layer, and the mean and maximum over all chunks
are combined into one probability. Each input symbol encodes a byte's value and whether it repeats
the immediately preceding text, which the filters are too narrow to detect on their own.

The network has about 33,000 weights. It is trained on a bounded sample, and scoring runs map-side.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from shelfcast.llm.arrays import (
    byte_view,
    offsets_from_sizes,
    offsets_to_segment_ids,
    make_text_udf,
)
from shelfcast.llm.labelled import SampleConfig, sample_examples, fit_in_task, sigmoid

_FILTERS, _FILTER_WIDTH, _HIDDEN = 16, 4, 16

# A chunk is two strides long.
_STRIDE = 64
_STRIDES_PER_BATCH = 128
_SCORING_BATCH_BYTES = 1 << 18

# A byte is flagged as repeated if the 8-gram starting there also occurs at most this far back.
_REPEAT_DISTANCE = 32

# Symbols 0 to 255 are plain bytes, and 256 to 511 are bytes flagged as repeated.
_PADDING_SYMBOL = 512


class _Weights(NamedTuple):
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    of_mean: np.ndarray
    of_max: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: ``steps`` Adam updates, each on ``batch_size`` sampled texts."""

    sample: SampleConfig = SampleConfig(max_rows=6000, max_bytes=24 << 20)
    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained text quality classifier."""

    weights: _Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Fit on the documents labelled 1 (high quality) or 0 (low quality) in ``labels``.

        With no negative examples every text scores about 1; with only negative examples, about 0.
        """
        examples = sample_examples(
            training.sample, documents, labels, label_col, id_col, text_col
        )
        return cls(fit_in_task(examples, partial(train_network, training=training)))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(predict_probabilities(weights, texts))

        return make_text_udf(score_batch, "double", _SCORING_BATCH_BYTES)(text)


def predict_probabilities(weights: _Weights, texts: pa.Array) -> np.ndarray:
    strides, offsets = _encode_strides(texts)
    return sigmoid(
        _ForwardPass(weights, _convolve(weights.filters, strides)[0], offsets).logits
    )


def train_network(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> _Weights:
    rng = np.random.default_rng(training.seed)
    shapes = (
        (_FILTER_WIDTH, _PADDING_SYMBOL + 1, _FILTERS),
        (_FILTERS, _HIDDEN),
        *[_HIDDEN] * 3,
        1,
    )
    scales = (0.02, 0.3, 0.1, 0.3, 0.1, 0.0)
    weights = _Weights(
        *(np.float32(rng.normal(0, *args)) for args in zip(scales, shapes))
    )
    if labels.all() or not labels.any():
        zero_weights = _Weights(*map(np.zeros_like, weights))
        return zero_weights._replace(bias=np.float32([10 if labels.all() else -10]))

    examples = [_encode_strides(texts[row : row + 1])[0] for row in range(len(texts))]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    batch_indices = np.resize(
        rng.permutation(len(texts)), (training.steps, training.batch_size)
    )
    for step, rows in enumerate(batch_indices, 1):
        batch = [examples[row] for row in rows]
        offsets = offsets_from_sizes([len(example) for example in batch])
        grads = compute_gradients(weights, np.concatenate(batch), offsets, labels[rows])
        lr = training.learning_rate * (1 - (step - 1) / training.steps)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            # Share one second moment per array, so rare bytes do not get oversized updates.
            v += 0.01 * (np.max(grad**2) - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def compute_gradients(
    weights: _Weights, strides: np.ndarray, offsets: np.ndarray, labels
) -> _Weights:
    """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
    stride_max, stride_argmax = _convolve(weights.filters, strides, with_places=True)
    forward = _ForwardPass(weights, stride_max, offsets)
    grad_logits = (sigmoid(forward.logits) - labels) / len(labels)

    text_idx = offsets_to_segment_ids(forward.chunk_offsets)
    is_max = forward.hidden == forward.max[text_idx]
    max_pool_scale = (
        is_max / np.add.reduceat(is_max, forward.chunk_offsets[:-1])[text_idx]
    )
    mean_pool_scale = 1 / np.diff(forward.chunk_offsets)[text_idx, None]
    grad_hidden = weights.of_mean * mean_pool_scale + weights.of_max * max_pool_scale
    grad_hidden *= grad_logits[text_idx, None]
    grad_hidden *= forward.hidden > 0

    # Max pooling propagates the gradient only to each filter's argmax position within a chunk.
    channel = np.arange(_FILTERS)
    stride = forward.first_half[:, None] + (
        stride_max[forward.first_half + 1] > stride_max[forward.first_half]
    )
    position = stride * _STRIDE + stride_argmax[stride, channel]
    symbols = _pad_strides(strides)
    grad_pooled = (grad_hidden @ weights.hidden.T).ravel()
    grad_filters = [
        np.bincount(
            (symbols[position + tap] * _FILTERS + channel).ravel(),
            grad_pooled,
            table.size,
        )
        for tap, table in enumerate(weights.filters)
    ]
    return _Weights(
        filters=np.reshape(grad_filters, weights.filters.shape),
        hidden=forward.pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        of_mean=grad_logits @ forward.mean,
        of_max=grad_logits @ forward.max,
        bias=grad_logits.sum(keepdims=True),
    )


class _ForwardPass:
    """Forward pass of the post-convolution layers, for texts whose strides start at ``offsets``."""

    def __init__(self, weights: _Weights, stride_max: np.ndarray, offsets: np.ndarray):
        self.first_half = np.delete(np.arange(len(stride_max)), offsets[1:] - 1)
        self.chunk_offsets = offsets - np.arange(len(offsets))
        self.pooled = np.maximum(
            stride_max[self.first_half], stride_max[self.first_half + 1]
        )
        self.hidden = np.maximum(self.pooled @ weights.hidden + weights.hidden_bias, 0)
        starts = self.chunk_offsets[:-1]
        n_chunks = np.diff(self.chunk_offsets)
        self.mean = np.add.reduceat(self.hidden, starts) / n_chunks[:, None]
        self.max = np.maximum.reduceat(self.hidden, starts)
        self.logits = (
            self.mean @ weights.of_mean + self.max @ weights.of_max + weights.bias
        )


def _encode_strides(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded symbols with one row per stride, and each text's row offsets.

    Each text is padded to at least one chunk, with enough padding that no filter spans two texts.
    """
    data, offsets = byte_view(texts)
    padding = _FILTER_WIDTH - 1
    stride_offsets = offsets_from_sizes(
        np.maximum(-(-(np.diff(offsets) + padding) // _STRIDE), 2)
    )
    symbols = np.full(stride_offsets[-1] * _STRIDE, _PADDING_SYMBOL, np.uint16)
    for dest_start, start, end in zip(
        stride_offsets * _STRIDE + padding, offsets, offsets[1:]
    ):
        symbols[dest_start : dest_start + end - start] = data[start:end]

    # Hash 8-grams by doubling the span, and salt by text index to avoid matches across texts.
    hashes = symbols.astype(np.uint32)
    for span in (1, 2, 4):
        hashes = (hashes[:-span] ^ hashes[:-span] >> 15) * np.uint32(
            0x2C1B3C6D
        ) + hashes[span:]
    hashes += (
        offsets_to_segment_ids(stride_offsets)
        .astype(np.uint32)
        .repeat(_STRIDE)[: len(hashes)]
    )
    is_repeat = np.zeros(len(symbols), bool)
    for distance in range(1, _REPEAT_DISTANCE + 1):
        is_repeat[distance : len(hashes)] |= hashes[distance:] == hashes[:-distance]
    symbols[is_repeat & (symbols != _PADDING_SYMBOL)] += 256
    return symbols.reshape(-1, _STRIDE), stride_offsets


def _pad_strides(strides: np.ndarray) -> np.ndarray:
    return np.append(
        strides, np.full(_FILTER_WIDTH - 1, _PADDING_SYMBOL, strides.dtype)
    )


def _convolve(
    filters: np.ndarray, strides: np.ndarray, with_places: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per stride, and its argmax if ``with_places``."""
    # Accumulate activations in 16-bit fixed point to halve the memory traffic.
    scale = max(float(np.abs(filters).max()), 1e-9) * _FILTER_WIDTH / 32_000
    quantized = np.round(filters / scale).astype(np.int16)
    symbols = _pad_strides(strides)
    windows = sliding_window_view(symbols, _STRIDE + _FILTER_WIDTH - 1)[::_STRIDE]
    maxima = np.empty((len(strides), _FILTERS), np.int16)
    argmax = np.zeros(maxima.shape, np.uint8)
    positions = np.arange(_STRIDE, dtype=np.uint8)[:, None, None]
    for start in range(0, len(strides), _STRIDES_PER_BATCH):
        batch = slice(start, start + _STRIDES_PER_BATCH)
        symbols_by_position = np.ascontiguousarray(windows[batch].T, np.intp)
        activations = quantized[0].take(symbols_by_position[:_STRIDE], axis=0)
        for tap in range(1, _FILTER_WIDTH):
            activations += quantized[tap].take(
                symbols_by_position[tap : tap + _STRIDE], axis=0
            )
        maxima[batch] = activations.max(axis=0)
        if with_places:
            argmax[batch] = (
                (activations == maxima[batch]).view(np.uint8) * positions
            ).max(axis=0)
    return maxima * scale, argmax
