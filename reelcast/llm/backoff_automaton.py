"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history observed in training, and each arc is an observed n-gram with its log10 probability. If a
state has no arc for a token, its failure arc backs off to the history without its oldest token, weighted by the
probability mass reserved by smoothing. The root (the empty history) has an arc for every token.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-text token. It also serves as the initial history of the next text.
END = 0

_ROOT = 0
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) over add-one unigram probabilities.

    A history's counts get a Dirichlet prior of ``prior_tokens`` pseudo-counts from the lower-order distribution.
    The result is then interpolated with that same distribution, which has weight ``backoff_share``.
    """

    order: int = 3
    prior_tokens: float = 10.0
    backoff_share: float = 0.3

    def __post_init__(self):
        if self.order < 1 or self.prior_tokens <= 0 or not 0 <= self.backoff_share <= 1:
            raise ValueError(
                "order and prior_tokens must be above 0, and backoff_share from 0 to 1"
            )

    def per_sighting(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass that a token gains per occurrence after each history."""
        return (1 - self.backoff_share) / (history_counts + self.prior_tokens)


class NGrams(NamedTuple):
    """N-grams of one order in a token sequence: the id of the n-gram ending at each position, and counts by id."""

    ending_at: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """The states and arcs reachable by a token sequence, with weights from the full model."""

    def __init__(
        self,
        tokens: np.ndarray,
        ngrams_by_order: Iterable[NGrams],
        add_one_total: int,
        smoothing: Smoothing,
    ):
        """Build the automaton. ``ngrams_by_order`` ascends from unigrams, whose ids are the token ids."""
        ngrams_by_order = iter(ngrams_by_order)
        lower_order = next(ngrams_by_order)
        self._n_symbols = len(lower_order.counts)
        self._order = smoothing.order
        probabilities = (lower_order.counts + 1.0) / add_one_total
        self.root_weights = np.log10(probabilities)

        symbols = np.arange(self._n_symbols)
        first_state = _ROOT + 1
        targets = np.where(
            (lower_order.counts > 0) & (self._order > 1), first_state + symbols, _ROOT
        )
        backoff_states = np.full(self._n_symbols, _ROOT)
        arcs = [(symbols, self.root_weights, targets)]
        failure_arcs = [([_ROOT], [0.0])]
        for order, ngrams in enumerate(ngrams_by_order, 2):
            mass_per_count = smoothing.per_sighting(lower_order.counts)
            backoff_mass = 1 - mass_per_count * lower_order.counts
            failure_arcs.append((backoff_states, np.log10(backoff_mass)))

            end_pos = np.empty(len(ngrams.counts), np.int64)
            end_pos[ngrams.ending_at] = np.arange(len(tokens))
            history = lower_order.ending_at[end_pos - 1]
            suffix = lower_order.ending_at[end_pos]
            token = tokens[end_pos]
            probabilities = (
                ngrams.counts * mass_per_count[history]
                + backoff_mass[history] * probabilities[suffix]
            )
            labels = (first_state + history) * self._n_symbols + token

            first_state += len(lower_order.counts)
            backoff_states = targets[suffix]
            is_history = (token != END) & (order < self._order)
            targets = np.where(
                is_history, first_state + np.arange(len(end_pos)), backoff_states
            )
            is_observed = ngrams.counts > 0
            arcs.append(
                (
                    labels[is_observed],
                    np.log10(probabilities[is_observed]),
                    targets[is_observed],
                )
            )
            lower_order = ngrams

        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        sort_indices = np.concatenate([labels for labels, _, _ in arcs]).argsort()
        self._labels, self._weights, self._targets = (
            np.concatenate(parts)[sort_indices] for parts in zip(*arcs)
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, updating ``states`` in place, and return the log10 probabilities."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            labels = current_states * self._n_symbols + tokens[pending]
            arc_indices = np.minimum(
                np.searchsorted(self._labels, labels), len(self._labels) - 1
            )
            has_arc = self._labels[arc_indices] == labels
            weights[pending] += np.where(
                has_arc,
                self._weights[arc_indices],
                self._failure_weights[current_states],
            )
            states[pending] = np.where(
                has_arc,
                self._targets[arc_indices],
                self._failure_targets[current_states],
            )
            pending = pending[~has_arc]
        return weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated texts, using one left-to-right traversal.

        The sequence is split into vectorized lanes, so one long text is as fast as many short ones. A state depends
        only on the previous ``order`` - 1 tokens, so each lane warms up on those to reach the correct start state.
        """
        n_warmup = self._order - 1
        padded = np.pad(
            tokens, (n_warmup, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT)
        weights = [
            self._step(states, padded[lane_starts + step])
            for step in range(n_warmup + _TOKENS_PER_LANE)
        ]
        return np.stack(weights[n_warmup:], axis=1).ravel()[: len(tokens)]
