"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

ROOT = 0
MISSING = -1

# Tokens per lane. A stream is split into lanes that are processed in lockstep.
LANE_TOKENS = 128


class NgramLevel(NamedTuple):
    """The model's n-grams of one order that occur in a stream, with their training statistics.

    ``context`` and ``suffix`` index the next lower order: the n-gram without its last token and
    without its first token, respectively. ``backoff`` is the probability mass that the n-gram, as
    a context, reserves for its suffix. ``ending`` holds the n-gram that ends at each token of the
    stream, or ``MISSING``.
    """

    context: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    backoff: np.ndarray
    ending: np.ndarray


class Automaton:
    """The states and arcs of a model that are reachable from one token stream.

    Every n-gram is an arc from its context's state. If higher-order n-grams extend it, the arc
    leads to its own state, whose failure arc goes to the suffix's state. Otherwise it leads
    directly to the suffix's state. The root has an arc for every token, so backoff terminates.
    """

    def __init__(
        self,
        probability: np.ndarray,
        count: np.ndarray,
        backoff: np.ndarray,
        higher_orders: Iterable[NgramLevel],
        discount: int,
    ) -> None:
        """Initialize from unigram statistics, then add each level of ``higher_orders`` in turn."""
        self.weight = np.zeros(0)
        self.target = np.zeros(0, np.int32)
        self.failure_weight = np.zeros(1)
        self.failure_target = np.full(1, ROOT, np.int32)
        # Context length of each state, in tokens.
        self.depth = np.zeros(1, np.int16)
        self._levels: list[tuple[int, np.ndarray]] = []

        state = self._add(
            probability, backoff, np.full(len(probability), ROOT, np.int32)
        )
        for level in higher_orders:
            self._levels.append((len(self.weight), level.ending))
            context = level.context.astype(np.intp)
            suffix = level.suffix.astype(np.intp)
            discounted_prob = (level.count.astype(float) - discount) / count[context]
            probability = discounted_prob + backoff[context] * probability[suffix]
            count, backoff = level.count, level.backoff
            state = self._add(probability, backoff, state[suffix])
        self.memory = len(self._levels)

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        A state depends on at most ``memory`` tokens, so each lane warms up on that many preceding
        tokens to reach the correct initial state. The stream is circular: its last token, an
        end-of-text marker, precedes its first.
        """
        arcs = self._arcs_for(tokens)
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        weights = np.zeros((self.memory + LANE_TOKENS, len(lane_starts)))
        state = np.full(len(lane_starts), ROOT)
        for step, weight in enumerate(weights, start=-self.memory):
            offsets = (lane_starts + step) * arcs.shape[1]
            arc = arcs.take(offsets + self.depth.take(state), mode="wrap")
            lanes = np.flatnonzero(arc == MISSING)
            backoff_state = state[lanes]
            while len(lanes):
                weight[lanes] += self.failure_weight.take(backoff_state)
                backoff_state = self.failure_target.take(backoff_state)
                arc[lanes] = next_arc = arcs.take(
                    offsets[lanes] + self.depth.take(backoff_state), mode="wrap"
                )
                unmatched = np.flatnonzero(next_arc == MISSING)
                lanes = lanes[unmatched]
                backoff_state = backoff_state[unmatched]
            weight += self.weight.take(arc)
            state = self.target.take(arc)
        return weights[self.memory :].T.ravel()[: len(tokens)]

    def _arcs_for(self, tokens: np.ndarray) -> np.ndarray:
        """Build an arc lookup table indexed by token position and source state depth.

        The preceding tokens allow only one state per depth, so no arc search is needed.
        """
        arcs = np.full(
            (len(tokens), max(self.memory, self.depth[-1]) + 1), MISSING, np.int32
        )
        arcs[:, 0] = tokens
        for depth, (first_arc, ngram_ids) in enumerate(self._levels, start=1):
            positions = np.flatnonzero(ngram_ids != MISSING)
            arcs[:, depth][positions] = first_arc + ngram_ids[positions]
        return arcs

    def _add(
        self, probability: np.ndarray, backoff: np.ndarray, suffix_state: np.ndarray
    ) -> np.ndarray:
        """Add the latest level's arcs and states, and return each arc's target state."""
        extended_ngrams = np.flatnonzero(backoff < 1)
        target = suffix_state.copy()
        target[extended_ngrams] = len(self.failure_target) + np.arange(
            len(extended_ngrams)
        )
        self.failure_target = np.append(
            self.failure_target, suffix_state[extended_ngrams]
        )
        log_backoff = np.log10(backoff[extended_ngrams], dtype=float)
        self.failure_weight = np.append(self.failure_weight, log_backoff)
        self.depth = np.append(
            self.depth, np.full(len(extended_ngrams), len(self._levels) + 1, np.int16)
        )
        self.weight = np.append(self.weight, np.log10(probability))
        self.target = np.append(self.target, target)
        return target
