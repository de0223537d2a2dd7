"""Forward-backward algorithm for hidden Markov models, vectorised across a batch of sequences.

Scaling follows Rabiner, "A tutorial on hidden Markov models", 1989. Each sequence is
``symbols[start : start + length]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_STATES_PER_TOPIC = 2
_TOPIC_STAY_PROBABILITY = 0.98


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition and emission probabilities, with one row per state."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a random model with emissions perturbed from the symbol ``frequencies``.

        States are grouped into pairs, with a low transition probability between pairs. Each pair then learns
        a long-range property, such as language, while its states learn local patterns, such as word order.
        """
        rng = np.random.default_rng(seed)
        topics = np.arange(states) // _STATES_PER_TOPIC
        within_topic = _normalise_rows(
            rng.gamma(1.0, size=(states, states)) * (topics[:, None] == topics)
        )
        transitions = (
            _TOPIC_STAY_PROBABILITY * within_topic
            + (1 - _TOPIC_STAY_PROBABILITY) / states
        )
        emissions = _normalise_rows(
            frequencies * rng.gamma(2.0, size=(states, len(frequencies)))
        )
        return cls(np.full(states, 1 / states), transitions, emissions)

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from summed ``expected_counts``, adding ``prior`` to each state's emission counts."""
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            *map(
                _normalise_rows, (start[:, 0] + 1, transitions + 0.1, emissions + prior)
            )
        )

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(order))
        for _, _, _, scales in self._forward(symbols, starts[order], lengths[order]):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the Baum-Welch E-step. Each state's row holds its start, transition and emission counts, in order."""
        order = np.argsort(-lengths, kind="stable")
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transition_weights = np.zeros(self.transitions.shape)
        weighted_beta = self.emissions[:, :0]
        for _, emission_probs, state_probs, scales in reversed(steps):
            continuing = slice(weighted_beta.shape[1])
            transition_weights += state_probs[:, continuing] @ weighted_beta.T
            beta = self.transitions @ weighted_beta
            state_probs[:, continuing] *= beta
            weighted_beta = emission_probs / scales
            weighted_beta[:, continuing] *= beta
        observations = np.concatenate([step[0] for step in steps])
        posteriors = np.concatenate([step[2] for step in steps], axis=1)
        emissions = [
            np.bincount(observations, posterior, self.emissions.shape[1])
            for posterior in posteriors
        ]
        return np.column_stack(
            [steps[0][2].sum(axis=1), transition_weights * self.transitions, emissions]
        )

    def single_precision(self) -> HiddenMarkovModel:
        """Return a float32 copy of the model, which is precise enough for counts and nearly twice as fast."""
        params = (self.start, self.transitions, self.emissions)
        return HiddenMarkovModel(*(param.astype(np.float32) for param in params))

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Run the forward pass, yielding each step's observations, emission and state probabilities, and scales.

        Each step covers only the sequences still active, one per column. Sequences must be sorted longest
        first, so the active ones are always the leading columns.
        """
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.start[:, None]
        transitions_t = self.transitions.T.copy()
        for step, count in enumerate(active_counts.tolist()):
            observations = symbols.take(starts[:count] + step).astype(np.intp)
            emission_probs = self.emissions.take(observations, axis=1)
            state_probs = predicted[:, :count] * emission_probs
            scales = state_probs.sum(axis=0)
            state_probs /= scales
            yield observations, emission_probs, state_probs, scales
            predicted = transitions_t @ state_probs


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
