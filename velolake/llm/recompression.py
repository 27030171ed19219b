"""Recompression: a locally consistent parse that gives equal passages equal symbols at any offset.

Based on Jeż, "Recompression: a Simple and Powerful Technique for Word Equations" (2016). Words
are the initial symbols. Each round replaces every run of a repeated symbol with a new symbol, then
partitions the symbols into left and right sets and merges every adjacent left-right pair. A new
symbol's name is a hash of what it replaces, and one bit of that hash selects its set. Names are
therefore identical across tasks, so no symbol table has to be built and joined in each round.

Only the boundaries of a passage can parse differently between occurrences. To bound that effect
exactly, each symbol tracks its *context*: the range of words inspected to form it. Wherever those
words recur, the symbol recurs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from velolake.llm.arrays import hash_pairs, run_bounds

ROUNDS = 5
# Symbols spanning this many words rarely match by chance.
MIN_DISTINCTIVE_WORDS = 4

_NUMBER_BITS = 24
MAX_WORDS = 1 << (_NUMBER_BITS - 1)


class Symbols(NamedTuple):
    """Parallel arrays: symbol `i` spans the words `start[i]:end[i]`, with context `low[i]:high[i]`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return self._make(field[indices] for field in self)

    def span(self, first: np.ndarray, last: np.ndarray) -> "Symbols":
        """Merge each inclusive range `first` to `last` into one symbol, keeping the first name."""
        name, start, end, low, high = self
        return self._make(
            [name[first], start[first], end[last], low[first], high[last]]
        )

    def looking(self, lookbehind: np.ndarray, lookahead: np.ndarray) -> "Symbols":
        """Extend each context to include the previous or next symbol's, as selected by the masks."""
        previous_low = np.concatenate([self.start[:1] - 1, self.low[:-1]])
        next_high = np.concatenate([self.high[1:], self.end[-1:] + 1])
        low = np.where(lookbehind, previous_low, self.low)
        high = np.where(lookahead, next_high, self.high)
        return self._replace(low=low, high=high)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # The adjacent word is enough to detect a run boundary, unless that word could continue the run.
    lookbehind = (
        word_hashes.take(symbols.start - 1, mode="clip") == word_hashes[symbols.end - 1]
    )
    lookahead = word_hashes.take(symbols.end, mode="clip") == word_hashes[symbols.start]
    _, start, end, low, high = symbols.looking(lookbehind, lookahead)
    symbols = symbols._replace(
        low=np.minimum(low, start - 1), high=np.maximum(high, end + 1)
    )
    bounds = run_bounds(symbols.name)
    run_lengths = np.diff(bounds)
    merged_idx = np.flatnonzero(run_lengths > 1)
    runs = symbols.span(bounds[:-1], bounds[1:] - 1)
    runs.name[merged_idx] = hash_pairs(
        runs.name[merged_idx], run_lengths[merged_idx].astype(np.uint64)
    )
    return runs, merged_idx


def _compress_pairs(symbols: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name & (1 << bit) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    merged_idx = np.flatnonzero(is_pair_start[first])
    # Extend each symbol's context only towards the neighbour it could merge with.
    pairs = symbols.looking(~is_left, is_left).span(first, first + is_pair_start[first])
    pairs.name[merged_idx] = hash_pairs(
        pairs.name[merged_idx], symbols.name[first[merged_idx] + 1]
    )
    return pairs, merged_idx


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the word hashes as symbols, then the new symbols from each step of each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in range(ROUNDS):
        symbols, merged_idx = _compress_runs(symbols, word_hashes)
        yield symbols.take(merged_idx)
        symbols, merged_idx = _compress_pairs(symbols, level)
        yield symbols.take(merged_idx)


def _max_covering_key(start: np.ndarray, end: np.ndarray, keys: np.ndarray, size: int):
    """Return the maximum key of the ranges `start:end` covering each position below `size`.

    Uses a reverse sparse table: each range is split into two overlapping ranges of power-of-two
    length, which are then halved level by level.
    """
    levels = np.frexp(end - start)[1] - 1
    max_keys = np.zeros(size, keys.dtype)
    for level in range(levels.max(), -1, -1):
        width = 1 << level
        max_keys[width:] = np.maximum(max_keys[width:], max_keys[:-width])
        indices = np.flatnonzero(levels == level)
        np.maximum.at(max_keys, start[indices], keys[indices])
        np.maximum.at(max_keys, end[indices] - width, keys[indices])
    return max_keys


def find_window_cores(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and position of each window's *core*, given `window` to `MAX_WORDS` hashes.

    The core is chosen from the symbols whose context lies entirely within the window, preferring
    distinctive symbols and then the shortest context, so neighbouring windows usually share one.
    The choice depends only on the window's words, so equal windows have equal cores.
    """
    num_windows = len(word_hashes) - window + 1
    symbols = Symbols._make(map(np.concatenate, zip(*recompress(word_hashes))))
    first_window = np.maximum(symbols.high - window, 0)
    end_window = np.minimum(symbols.low + 1, num_windows)
    candidates = np.flatnonzero(first_window < end_window)
    name, start, end, low, high = symbols.take(candidates)
    distinctiveness = np.minimum(end - start, MIN_DISTINCTIVE_WORDS)
    priority = distinctiveness << 8 | 255 - np.minimum(high - low, 255)
    keys = (
        priority.astype(np.int64) << 24 | (name >> 40).view(np.int64)
    ) << _NUMBER_BITS | candidates
    core_idx = _max_covering_key(
        first_window[candidates], end_window[candidates], keys, num_windows
    ) & ((1 << _NUMBER_BITS) - 1)
    return symbols.name[core_idx], symbols.start[core_idx]
