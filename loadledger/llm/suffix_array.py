"""A suffix array over word IDs with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Marks the end of a text or an out-of-vocabulary word. It matches nothing, not even itself.
SENTINEL = 0


class Matches(NamedTuple):
    """The ``patterns`` whose first ``length`` words match, each with its range ``[low, high)`` of matching suffixes."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Positions in ``words``, sorted by suffix up to the next ``SENTINEL``. ``words`` must end with ``SENTINEL``."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.positions = _sort_suffixes(words)

    def search(self, text: np.ndarray) -> Iterator[Matches]:
        """Binary-search for every suffix of ``text``, extending matches one word per step until none remain.

        ``text`` must also end with ``SENTINEL``. Patterns are identified by their start position in ``text``.
        """
        patterns = np.flatnonzero(text != SENTINEL)
        low = np.zeros_like(patterns)
        high = np.full_like(patterns, len(self.positions))
        length = 0
        while len(patterns):
            word = text[patterns + length]
            low = self._first_from(word, length, low, high)
            high = self._first_from(word + 1, length, low, high)
            has_match = (low < high) & (word != SENTINEL)
            patterns = patterns[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield Matches(length, patterns, low, high)

    def _first_from(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of ``word`` at ``depth`` in each range of suffixes sharing a ``depth``-word prefix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.words[self.positions[middle] + depth] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only tied suffixes that have not reached their ``SENTINEL``."""
    is_sentinel = words == SENTINEL
    next_sentinel = np.flatnonzero(is_sentinel)[np.cumsum(is_sentinel) - is_sentinel]
    positions = np.flatnonzero(~is_sentinel)
    ranks = words.astype(np.int64)
    radix = max(len(words), int(words.max())) + 1
    tied, prefix_length = np.arange(len(positions)), 1
    while len(tied):
        unsorted = positions[tied]
        keys = ranks[unsorted] * radix + ranks[unsorted + prefix_length]
        order = np.argsort(keys)
        positions[tied] = ordered = unsorted[order]
        is_first = np.ones(len(tied) + 1, bool)
        is_first[1:-1] = np.diff(keys[order]) != 0
        ranks[ordered] = np.maximum.accumulate(np.where(is_first[:-1], tied, 0)) + 1
        prefix_length *= 2
        tied = tied[
            ~(is_first[:-1] & is_first[1:])
            & (ordered + prefix_length <= next_sentinel[ordered])
        ]
    return positions
