"""FM-index (Ferragina and Manzini, 2000) over the words of one shard, with batched queries."""

from __future__ import annotations

import numpy as np

from termwise.llm.texts import expand_runs, lengths_to_offsets

SAMPLE_RATE = 8


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position into the zeros or ones of a stable partition that puts zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Wavelet tree stored as one bit vector per level, least significant bit first.

    This bit order sorts the leaves by symbol. A traversal therefore yields a symbol's rank plus
    the count of all smaller symbols, which is exactly the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus the equal ones before its position."""
        for bit, level in enumerate(self._levels):
            positions = level.descend(positions, symbols >> bit & 1)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbols stored at the given positions."""
        for level in self._levels:
            positions = level.descend(positions, level[positions])
        return positions


class FmIndex:
    """Phrase index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and start. Short phrases are left-padded with zeros."""
        active = np.arange(len(phrases))
        row_ranges = np.repeat([[0], [self._rows]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            row_ranges = np.where(
                symbols > 0,
                self._preceding.sorted_rank(symbols, row_ranges),
                row_ranges,
            )
            has_match = row_ranges[0] < row_ranges[1]
            active = active[has_match]
            row_ranges = row_ranges[:, has_match]
        range_idx, offsets = expand_runs(row_ranges[1] - row_ranges[0])
        return active[range_idx], self._locate(row_ranges[0][range_idx] + offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping to a sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            steps += 1
        return starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The input must end with a unique zero sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(tied):
        sort_idx = np.argsort(keys)
        order[slots] = tied = tied[sort_idx]
        is_boundary = np.diff(keys[sort_idx], prepend=-1, append=-1) != 0
        rank[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * size + rank[tied + prefix_length]
        prefix_length *= 2
    return order
