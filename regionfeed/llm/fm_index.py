"""An FM-index over a sequence of word ids (Ferragina and Manzini, FOCS 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array.
Searches and lookups are vectorized, so all phrases are processed together.
"""

import numpy as np

SAMPLE_STEP = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._words), dtype=int)]
        )
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & lower_mask
        )

    def route(self, positions: np.ndarray, is_one: np.ndarray) -> np.ndarray:
        """Map ``positions`` into the ones or zeros section of a stable, zeros-first partition."""
        ranks = self.rank(positions)
        return np.where(is_one, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A wavelet tree with one bit vector per level, least significant bit first.

    This leaves the leaves in symbol order, so a traversal ends at the number of smaller symbols
    plus the symbol's rank, which is exactly the LF-mapping step of backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            positions = bits.route(positions, symbols & (1 << level) != 0)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`sorted_rank` of the symbols stored at ``positions``."""
        for bits in self._levels:
            positions = bits.route(positions, bits.at(positions))
        return positions


class FmIndex:
    """A phrase search index over a sequence of positive integer symbols."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each phrase ``symbols[end - length : end]``.

        The range is empty if the phrase does not occur. Phrases with a symbol outside the text's
        range are skipped, and phrases with a common suffix share the search steps for that suffix.
        """
        n_unknown = np.append(0, np.cumsum((symbols <= 0) | (symbols > self._largest)))
        active = np.flatnonzero(n_unknown[ends] == n_unknown[ends - lengths])
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1, active] = self._size
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            step_symbols = symbols[ends[active] - step]
            # Suffixes of equal length have either identical or disjoint ranges.
            suffix_keys = bounds[0, active] * (self._largest + 1) + step_symbols
            _, unique_idx, inverse = np.unique(
                suffix_keys, return_index=True, return_inverse=True
            )
            new_bounds = self._preceding.sorted_rank(
                step_symbols[unique_idx], bounds[:, active[unique_idx]]
            )
            bounds[:, active] = new_bounds[:, inverse]
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of ``rows`` by walking back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            if not len(rows):
                break
            rows = self._preceding.sorted_position(rows)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    The first pass compares as many symbols as fit in a sort key. Later passes sort only the
    suffixes that are still tied, which are rare in natural language text.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 62 // symbol_bits
    padded = np.pad(text, (0, prefix_len)).astype(np.int64)
    keys = sum(
        padded[i : i + size] << (symbol_bits * (prefix_len - 1 - i))
        for i in range(prefix_len)
    )
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows, tied = np.arange(size), np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        prefix_len *= 2
    return suffix_array
