"""An n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state is a word history. An observed n-gram is an arc from its history, weighted by its
smoothed log-probability. A word with no arc follows the failure arc to the next shorter history and
adds the backoff weight. The root state (the empty history) has an arc for every word.

Word IDs are local to a block of documents, and 0 is the end-of-document token. That token also
serves as the history for the first word of the next document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from casetide.llm.hashing import mix64

EOS_TOKEN_ID = 0

_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation, using Heaps' law to estimate the distinct words after a history.

    For a history seen c times, the lower-order distribution gets a pseudo-count of
    ``strength * c ** growth``. The probabilities conditioned on any history sum to 1.
    """

    strength: float = 4.0
    growth: float = 0.8

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a block, sorted by history and word.

    ``history`` and ``suffix`` index the (n-1)-grams formed by dropping the last and first word,
    respectively. ``at`` holds the index of the n-gram ending at each token, or -1 if that n-gram
    would start before the document.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    at: np.ndarray


def index_ngrams(tokens: np.ndarray, order: int) -> list[NGrams]:
    """Index the n-grams of 1 to ``order`` words in ``tokens``, which must hold whole documents."""
    word_ids = np.arange(tokens.max() + 1, dtype=np.int32)
    levels = [
        NGrams(np.zeros_like(word_ids), word_ids, np.zeros_like(word_ids), tokens)
    ]
    for n in range(2, order + 1):
        history = np.roll(levels[-1].at, 1)
        is_valid = (history >= 0) & ((np.roll(tokens, 1) != EOS_TOKEN_ID) | (n == 2))
        keys = history[is_valid].astype(np.int64) * len(word_ids) + tokens[is_valid]
        ngram_ids = np.full_like(tokens, -1)
        keys, ngram_ids[is_valid] = np.unique(keys, return_inverse=True)
        suffix = np.empty(len(keys), np.int32)
        suffix[ngram_ids[is_valid]] = levels[-1].at[is_valid]
        history, word = (
            part.astype(np.int32) for part in np.divmod(keys, len(word_ids))
        )
        levels.append(NGrams(history, word, suffix, ngram_ids))
    return levels


def hash_ngrams(levels: Sequence[NGrams], word_hashes: np.ndarray) -> np.ndarray:
    """Hash each highest-order n-gram. Hashes are stable across blocks."""
    hashes = word_hashes
    for ngrams in levels[1:]:
        hashes = mix64(hashes)[ngrams.history] + word_hashes[ngrams.word]
    return hashes


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from one block of documents.

    ``counts`` holds the training count of each n-gram in ``levels``, and ``unigram_probs`` holds
    the probability of each word at the root state.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._words = len(unigram_probs)
        self._memory = len(levels) - 1
        state_offsets = np.cumsum([1, *(len(ngrams.word) for ngrams in levels)])
        probs = unigram_probs
        targets = (
            state_offsets[0] + levels[0].word
            if self._memory
            else np.zeros(self._words, int)
        )
        arcs = [(levels[0].word, np.log10(probs), targets)]
        failure_arcs = [([0], [0.0])]
        for n, ngrams in enumerate(levels[1:], start=2):
            history_counts = counts[n - 2]
            lower_order = levels[n - 2]
            pseudo_counts = smoothing.reserve(history_counts)
            total_counts = history_counts + pseudo_counts
            backoff_states = lower_order.suffix + (state_offsets[n - 3] if n > 2 else 0)
            failure_arcs.append(
                (backoff_states, np.log10(pseudo_counts / total_counts))
            )

            backoff_mass = pseudo_counts[ngrams.history] * probs[ngrams.suffix]
            probs = (counts[n - 1] + backoff_mass) / total_counts[ngrams.history]
            ngram_states = state_offsets[n - 1] + np.arange(len(ngrams.word))
            is_state = (ngrams.word != EOS_TOKEN_ID) & (n <= self._memory)
            targets = np.where(is_state, ngram_states, targets[ngrams.suffix])
            keys = (state_offsets[n - 2] + ngrams.history) * self._words + ngrams.word
            is_observed = counts[n - 1] > 0
            arcs.append(
                (keys[is_observed], np.log10(probs[is_observed]), targets[is_observed])
            )
        self._keys, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._fallbacks, self._penalties = map(np.concatenate, zip(*failure_arcs))

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the log10 probabilities and next states."""
        weights, states, pending = (
            np.zeros(len(states)),
            states.copy(),
            np.arange(len(states)),
        )
        while len(pending):
            current = states[pending]
            lookup_keys = current * self._words + words[pending]
            arc_idx = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arc_idx] == lookup_keys
            weights[pending] += np.where(
                has_arc, self._weights[arc_idx], self._penalties[current]
            )
            states[pending] = np.where(
                has_arc, self._targets[arc_idx], self._fallbacks[current]
            )
            pending = pending[~has_arc]
        return weights, states

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        The pass is vectorized over fixed-size chunks (lanes). Each lane first replays the few
        preceding tokens, so it starts in the same state a sequential scan would reach.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.zeros(len(starts), np.int64)
        weights = np.empty((len(starts), _LANE_TOKENS))
        for offset in range(-self._memory, min(_LANE_TOKENS, len(tokens))):
            step_weights, states = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(tokens)]
