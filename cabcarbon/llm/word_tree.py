"""Hierarchical softmax trees: one binary tree per language model symbol, with its words as leaves.

Word ids are ordered by symbol, then by descending count. Each internal node splits an id range into
halves of about equal mass, so the trees can be derived from run-length encoded counts without
storing the vocabulary.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabcarbon.llm.text import sizes_to_offsets, run_starts

_WORDS_PER_TRAVERSAL = 8192


class WordCodes(NamedTuple):
    """Input and output encodings for a batch of words. Each word has unique ``parts`` and path.

    ``parts`` are the embedding rows summed to represent a word. ``bounds`` holds the offsets of
    each word's path in the remaining arrays, which store each node's weight row, the branch taken
    (1 or -1), and the count-based prior log odds of branch 1.
    """

    symbols: np.ndarray
    parts: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    sides: np.ndarray
    biases: np.ndarray


class WordTree:
    """Per-symbol trees built from sorted runs of ``run_lengths`` words sharing a symbol and count.

    Every symbol must have at least one run. A symbol with n words uses O(sqrt(n)) weight rows: the
    sqrt(n) nodes that split its most frequent words each get a dedicated row, and the remaining
    nodes share another sqrt(n) rows round-robin.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        counts: np.ndarray,
        run_lengths: np.ndarray,
        smoothing: float,
    ) -> None:
        masses = (counts + smoothing) * run_lengths
        self._counts = counts
        self._bounds = sizes_to_offsets(run_lengths)
        self._edges = self._bounds.astype(float)
        self._mass_before = np.append(0, np.cumsum(masses))
        self.symbol_masses = np.bincount(symbols, masses)
        self.first_word = self._bounds[
            np.searchsorted(symbols, np.arange(symbols[-1] + 2))
        ]

        words_per_symbol = np.diff(self.first_word)
        self._roots = np.ceil(np.sqrt(words_per_symbol)).astype(np.int64)
        self._first_row = sizes_to_offsets(
            np.minimum(words_per_symbol - 1, 2 * self._roots)
        )
        self._base = math.isqrt(self.first_word[-1]) + 1
        self.fork_rows, self.digit_rows = int(self._first_row[-1]), 2 * self._base

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._bounds, word_ids, "right") - 1]

    def codes(self, word_ids: np.ndarray) -> WordCodes:
        """Encode each word as its symbol, the two digits of its id and its tree path."""
        symbols = np.searchsorted(self.first_word, word_ids, "right") - 1
        high, low = np.divmod(word_ids, self._base)
        digit_offset = len(self.symbol_masses)
        embedding_rows = np.stack(
            [symbols, digit_offset + low, digit_offset + self._base + high]
        )

        splits = range(_WORDS_PER_TRAVERSAL, len(word_ids), _WORDS_PER_TRAVERSAL)
        chunks = list(
            zip(
                *map(self._paths, np.split(word_ids, splits), np.split(symbols, splits))
            )
        )
        depths, *path_arrays = (
            np.concatenate(chunks.pop(0)) for _ in range(len(chunks))
        )
        symbols = symbols.astype(np.min_scalar_type(digit_offset))
        return WordCodes(
            symbols, embedding_rows, sizes_to_offsets(depths), *path_arrays
        )

    def _paths(self, word_ids: np.ndarray, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the words' path lengths and their flattened weight rows, branches and biases."""
        levels = list(self._descend(word_ids, symbols))
        depths = np.zeros(len(word_ids), np.int64)
        for active, *_ in levels:
            depths[active] += 1
        offsets = sizes_to_offsets(depths)
        path_arrays = [
            np.empty(offsets[-1], dtype) for dtype in (np.int32, np.int8, np.float32)
        ]
        for depth, (active, *level_arrays) in enumerate(levels):
            positions = offsets[active] + depth
            for path_array, values in zip(path_arrays, level_arrays):
                path_array[positions] = values
        return [depths, *path_arrays]

    def _descend(self, word_ids: np.ndarray, symbols: np.ndarray) -> Iterator[tuple]:
        """Yield, per level, the index, weight row, branch and bias of words not yet at a leaf."""
        active = np.arange(len(word_ids))
        start = self.first_word[symbols]
        end = self.first_word[symbols + 1]
        while (is_internal := end - start > 1).any():
            active = active[is_internal]
            start = start[is_internal]
            end = end[is_internal]
            # Compute the split once for each run of adjacent words at the same node.
            offsets = np.flatnonzero(run_starts(start))
            run_ids = np.repeat(
                np.arange(len(offsets)), np.diff(offsets, append=len(active))
            )
            nodes = self._forks(start[offsets], end[offsets], symbols[active[offsets]])
            split, row, bias = (values[run_ids] for values in nodes)
            is_right = word_ids[active] >= split
            yield active, row, 2 * is_right.astype(np.int8) - 1, bias
            start = np.where(is_right, split, start)
            end = np.where(is_right, end, split)

    def _forks(self, start: np.ndarray, end: np.ndarray, symbol: np.ndarray) -> tuple:
        """Return the split point, weight row and bias of the node covering each id range."""
        start_mass, end_mass = (
            np.interp(x, self._edges, self._mass_before) for x in (start, end)
        )
        median = np.interp((start_mass + end_mass) / 2, self._mass_before, self._edges)
        split = np.clip(np.rint(median).astype(np.int64), start + 1, end - 1)
        split_mass = np.interp(split, self._edges, self._mass_before)

        rank = split - self.first_word[symbol] - 1
        sqrt_n = self._roots[symbol]
        row = self._first_row[symbol] + np.where(
            rank < sqrt_n, rank, sqrt_n + rank % sqrt_n
        )
        bias = np.log((end_mass - split_mass) / (split_mass - start_mass)).astype(
            np.float32
        )
        return split, row.astype(np.int32), bias
