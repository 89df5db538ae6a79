"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched in descending order of length, so each time step is one matrix product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class HiddenMarkov(NamedTuple):
    """Initial, transition and emission parameters, as probabilities or expected counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, offsets, order):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> "HiddenMarkov":
        """Run the Baum-Welch E-step. Requires at least one non-empty sequence."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        steps = list(self._forward(symbols, offsets, order))
        transition_weights = np.zeros(self.transitions.shape)
        # Scaled probability of the remaining observations, per continuing sequence and next state.
        suffix_probs = np.zeros((0, len(self.initial)), self.emissions.dtype)
        for observations, forward, scale in reversed(steps):
            transition_weights += forward[: len(suffix_probs)].T @ suffix_probs
            backward = suffix_probs @ self.transitions.T
            forward[: len(backward)] *= backward
            suffix_probs = self.emissions.take(observations, axis=0) / scale[:, None]
            suffix_probs[: len(backward)] *= backward

        observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
        posterior = np.concatenate([step[1].T for step in steps], axis=1)
        emission_counts = [
            np.bincount(observations, weights, len(self.emissions))
            for weights in posterior
        ]
        return HiddenMarkov(
            steps[0][1].sum(axis=0),
            transition_weights * self.transitions,
            np.stack(emission_counts, 1),
        )

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observations, scaled forward probabilities and scale factors per time step."""
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = np.tile(self.initial, (len(order), 1))
        ones = np.ones_like(self.initial)
        for step, n_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:n_active] + step]
            forward = self.emissions.take(observations, axis=0)
            forward *= predicted[:n_active]
            scale = forward @ ones
            forward /= scale[:, None]
            predicted = forward @ self.transitions
            yield observations, forward, scale
