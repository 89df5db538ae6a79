"""A toxicity classifier regularized to reduce identity term bias.

The model is a sparse noisy-OR over the words, prefixes and suffixes in a text: each adds evidence,
and a text is non-toxic with probability ``exp(-evidence)``. Evidence is non-negative, so benign
text cannot mask toxic content. Each prefix and suffix has a second weight for texts in which
multiple distinct words share it, since a single match may be coincidental.

In labelled corpora, some identity terms appear mostly in abusive text, so a naive model flags every
sentence that mentions them. To counter this, each labelled sentence with an identity term is paired
with counterfactuals that substitute another term, and any change in score is penalised (Garg et
al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfcast.llm.arrays import (
    distinct,
    list_offsets,
    lists,
    offsets_to_segment_ids,
    make_text_udf,
    iter_text_slices,
)
from shelfcast.llm.labelled import SampleConfig, sample_examples, fit_in_task
from shelfcast.llm.words import split_words

# Groups of identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "indian",
        "latino",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

# Slices for prefix, suffix and whole-word features. Indices include a padding space on each side.
_SUBWORD_SLICES = (
    (0, 4),
    (0, 5),
    (0, 6),
    (0, 7),
    (0, 8),
    (0, 9),
    (-5, None),
    (-7, None),
    (0, None),
)

# Log-likelihood ratio threshold for candidate features (a p-value of about 0.001).
_MIN_ASSOCIATION = 5.0


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Candidates are the ``max_features`` features most associated with toxic texts in the sample.
    ``sparsity`` and ``shrinkage`` are the L1 and L2 penalty coefficients, relative to the total
    log loss. ``fairness`` weights the mean squared change in evidence over
    ``swaps_per_sentence`` counterfactuals per sentence, relative to the mean log loss.
    """

    sample: SampleConfig = SampleConfig(max_rows=8000, max_bytes=24 << 20)
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    fairness: float = 4.0
    swaps_per_sentence: int = 2
    max_features: int = 20_000
    sparsity: float = 0.5
    shrinkage: float = 1.0
    steps: int = 300
    seed: int = 0


class _Weights(NamedTuple):
    """Model weights. ``values`` has one per column of the ``_Presence`` matrix for ``features``."""

    features: pa.Array
    values: np.ndarray
    background: float


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained toxicity classifier."""

    weights: _Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        training: Training = Training(),
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityClassifier":
        """Fit on the documents labelled 1 (toxic) or 0 (non-toxic) in ``labels``.

        With no toxic examples every text scores about 0; with only toxic examples, about 1.
        """
        examples = sample_examples(
            training.sample, documents, labels, label_col, id_col, text_col
        )
        return cls(fit_in_task(examples, partial(train_model, training=training)))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty."""
        weights = self.weights
        return make_text_udf(
            lambda texts: pa.array(probabilities(weights, texts)), "double"
        )(text)


def probabilities(weights: _Weights, texts: pa.Array) -> np.ndarray:
    evidence = (
        _Presence.of(texts, weights.features).times(weights.values) + weights.background
    )
    return -np.expm1(-evidence)


def train_model(texts: pa.Array, labels: np.ndarray, training: Training) -> _Weights:
    if labels.all() or not labels.any():
        return _Weights(
            pa.array([], pa.string()), np.zeros(0), 10.0 if labels.any() else 0.0
        )
    features = _select_candidate_features(texts, labels, training.max_features)
    presence = _Presence.of(texts, features)
    original, swapped = (
        _Presence.of(side, features)
        for side in generate_counterfactuals(texts, training)
    )
    fairness_scale = 2 * training.fairness * len(labels) / max(original.shape[0], 1)

    def compute_gradients(values: np.ndarray, background: float) -> np.ndarray:
        grad_evidence = 1 + labels / np.expm1(-presence.times(values) - background)
        grad_gap = fairness_scale * (original.times(values) - swapped.times(values))
        grad_values = (
            presence.sums(grad_evidence)
            + original.sums(grad_gap)
            - swapped.sums(grad_gap)
        )
        grad_values = grad_values + training.sparsity + 2 * training.shrinkage * values
        # A pseudo-count of one toxic text with no features keeps the background term positive.
        return np.append(grad_values, grad_evidence.sum() * background - 1)

    # Projected Adam keeps the weights non-negative. The last parameter is log(background).
    params, m, v = np.zeros((3, presence.shape[1] + 1))
    params[-1] = np.log(labels.mean() / 2)
    for step in range(1, training.steps + 1):
        grad = compute_gradients(params[:-1], np.exp(params[-1]))
        m += 0.1 * (grad - m)
        v += 0.02 * (grad**2 - v)
        lr = 0.1 * (1 - (step - 1) / training.steps)
        params -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
        np.maximum(params[:-1], 0, out=params[:-1])
    values = params[:-1].reshape(-1, 2)
    is_active = values.any(axis=1)
    return _Weights(
        features.filter(is_active), values[is_active].ravel(), float(np.exp(params[-1]))
    )


def generate_counterfactuals(
    texts: pa.Array, training: Training
) -> tuple[pa.Array, pa.Array]:
    """Return the sentences containing identity terms, and aligned copies with the terms swapped."""
    rng = np.random.default_rng(training.seed)
    substitutes = {
        term.lower(): [other for other in group if other != term]
        for group in training.identity_terms
        for term in group
    }
    term_pattern = "|".join(map(re.escape, substitutes))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b" if substitutes else "(?!)")
    swap = partial(
        term_regex.sub, lambda match: rng.choice(substitutes[match[0]] or [match[0]])
    )
    sentences = [
        sentence
        for text in texts.filter(
            pc.match_substring_regex(texts, term_pattern, ignore_case=True)
        )
        for sentence in re.split(r"[.!?\n]+", text.as_py().lower())
        if term_regex.search(sentence)
    ] * training.swaps_per_sentence
    return pa.array(sentences, pa.string()), pa.array(map(swap, sentences), pa.string())


class _Presence(NamedTuple):
    """A sparse binary matrix in COO format, with one row per text and two columns per feature.

    Column ``2 * f`` is set if any word in the text has feature ``f``, and column ``2 * f + 1`` if
    multiple distinct words do.
    """

    texts: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: pa.Array, features: pa.Array) -> "_Presence":
        flat_indices = [np.zeros(0, np.int64)]
        for batch in iter_text_slices(texts):
            vocab, text_idx, word_idx = _tokenize(texts[batch])
            matches = (
                pc.index_in(_extract_subwords(vocab), features).fill_null(-1).to_numpy()
            )
            matches = np.sort(matches.reshape(len(_SUBWORD_SLICES), -1).T)
            # Deduplicate features per word: several slices of a short word equal the whole word.
            matches[:, 1:][matches[:, 1:] == matches[:, :-1]] = -1
            counts = (matches >= 0).sum(axis=1)
            has_match = counts[word_idx] > 0
            text_idx, word_idx = np.divmod(
                distinct(text_idx[has_match] * len(vocab) + word_idx[has_match]),
                len(vocab),
            )
            feature_ids = lists(
                matches[matches >= 0], np.append(0, counts.cumsum())
            ).take(word_idx)
            text_idx = (
                text_idx[offsets_to_segment_ids(list_offsets(feature_ids))]
                + batch.start
            )
            pair_keys = text_idx * len(features) + feature_ids.values.to_numpy()
            pair_keys, n_words = np.unique(pair_keys, return_counts=True)
            flat_indices += [2 * pair_keys, 2 * pair_keys[n_words > 1] + 1]
        rows, columns = np.divmod(
            np.concatenate(flat_indices), max(2 * len(features), 1)
        )
        return cls(rows, columns, (len(texts), 2 * len(features)))

    def times(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, column_weights[self.columns], self.shape[0])

    def sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.texts], self.shape[1])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase alphanumeric vocabulary, and each occurrence's text and word index."""
    tokens, codes, offsets = split_words(texts)
    lowered = pc.utf8_lower(tokens)
    non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(non_alnum), r"[^\pL\pM\pN]+", " "
    )
    splits = pc.split_pattern(
        pc.replace_with_mask(lowered, non_alnum, pc.ascii_trim(cleaned, " ")), " "
    )
    words = splits.values.dictionary_encode()
    word_ids = lists(words.indices, list_offsets(splits)).take(codes)
    return (
        words.dictionary,
        offsets_to_segment_ids(list_offsets(word_ids)[offsets]),
        word_ids.values.to_numpy(),
    )


def _extract_subwords(words: pa.Array) -> pa.Array:
    """Apply each of ``_SUBWORD_SLICES`` to every word, ordering the results by slice, then word."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded, *bounds) for bounds in _SUBWORD_SLICES]
    )


def _select_candidate_features(
    texts: pa.Array, labels: np.ndarray, limit: int
) -> pa.Array:
    """Select features significantly more common in toxic texts, in one word or multiple words."""
    toxic = texts.filter(labels == 1)
    subwords = [
        _extract_subwords(_tokenize(toxic[batch])[0])
        for batch in iter_text_slices(toxic)
    ]
    features = pc.unique(pa.chunked_array(subwords))
    n_toxic = _document_frequencies(toxic, features)
    has_min_support = n_toxic[:, 0] > 1
    features = features.filter(has_min_support)
    n_toxic = n_toxic[has_min_support]
    n_non_toxic = _document_frequencies(texts.filter(labels == 0), features)

    # Log-likelihood ratio of each feature's toxic rate against the base rate.
    toxic_rate = n_toxic / np.maximum(n_toxic + n_non_toxic, 1)
    base_rate = labels.mean()
    association = n_toxic * np.log(np.maximum(toxic_rate, 1e-9) / base_rate)
    association += n_non_toxic * np.log(
        np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate)
    )
    association = (association * (toxic_rate > base_rate)).max(axis=1)
    top_indices = np.argsort(-association, kind="stable")[:limit]
    return features.take(top_indices[association[top_indices] > _MIN_ASSOCIATION])


def _document_frequencies(texts: pa.Array, features: pa.Array) -> np.ndarray:
    """Count the texts containing each feature in at least one word, and in multiple words."""
    batch_cols = (
        _Presence.of(texts[batch], features).columns
        for batch in iter_text_slices(texts, 1 << 20)
    )
    return sum(
        np.bincount(cols, minlength=2 * len(features)) for cols in batch_cols
    ).reshape(-1, 2)
