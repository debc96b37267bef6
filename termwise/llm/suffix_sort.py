"""Suffix array construction using hash-based comparisons.

Polynomial prefix hashes allow any two substrings to be compared in constant time, so a binary
search finds the longest common prefix (LCP) of two suffixes. The next byte determines their order,
so each merge sort comparison takes logarithmic time. Adjacent suffixes in the result are then
compared byte by byte to verify the order, falling back to an exact sort after a hash collision.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

HASH_BASE = 0x9E3779B97F4A7C15

# Maps two arrays of start offsets and an array of length limits to longest common extensions.
CommonExtensionFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial substring hashes of a byte array, modulo 2**64. The base must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        powers, inverses = _compute_powers(base, 1 << len(data).bit_length())
        self._inverses = inverses[: len(data) + 1]
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=self._prefixes[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverses[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length, in order."""
        return (self._prefixes[length:] - self._prefixes[:-length]) * self._inverses[
            :-length
        ]

    def extension(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Find longest common extensions by binary search; a collision can overestimate one."""
        lengths = limits.copy()
        mismatches = np.flatnonzero(self.of(a, limits) != self.of(b, limits))
        a = a[mismatches]
        b = b[mismatches]
        limits = limits[mismatches]
        lcp = 0
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limits)
            lcp = np.where(
                self.of(a, candidate) == self.of(b, candidate), candidate, lcp
            )
        lengths[mismatches] = lcp
        return lengths


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of `data`, truncated to `lengths`, with group ids in ascending order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def sort(self, base: int = HASH_BASE) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's suffix array and each entry's LCP length with its predecessor.

        The LCP length is -1 for the first entry of a group.
        """
        exact_fn = _make_byte_extension_fn(self.data, int(self.lengths.max(initial=0)))
        non_first = np.flatnonzero(self.groups[1:] == self.groups[:-1]) + 1
        for extension_fn in (PrefixHashes(self.data, base).extension, exact_fn):
            order = self._mergesort(extension_fn)
            out_of_order, lcp = self._compare(
                order[non_first], order[non_first - 1], exact_fn
            )
            if not out_of_order.any():
                break
        lcp_array = np.full(len(order), -1)
        lcp_array[non_first] = lcp
        return order, lcp_array

    def _compare(
        self, a: np.ndarray, b: np.ndarray, extension_fn: CommonExtensionFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether `a` sorts strictly before `b` and the LCP length, for each suffix pair."""
        limits = np.minimum(self.lengths[a], self.lengths[b])
        lcp = extension_fn(self.starts[a], self.starts[b], limits)
        next_a, next_b = (
            self.data.take(self.starts[idx] + lcp, mode="clip") for idx in (a, b)
        )
        return (
            np.where(lcp < limits, next_a < next_b, self.lengths[a] < self.lengths[b]),
            lcp,
        )

    def _mergesort(self, extension_fn: CommonExtensionFn) -> np.ndarray:
        """Merge all run pairs at once, binary-searching the left run for each right-run entry."""
        order = np.arange(len(self.groups))
        group_pos = order - np.searchsorted(self.groups, self.groups)
        width = 1
        while len(right := np.flatnonzero(group_pos & width)):
            right_suffixes = order[right]
            run_pos = group_pos[right] % width
            low = right - run_pos - width
            high = right - run_pos
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                is_less, _ = self._compare(
                    right_suffixes[active], order[middle], extension_fn
                )
                high[active[is_less]] = middle[is_less]
                low[active[~is_less]] = middle[~is_less] + 1
            # Strictly increasing targets keep the result a permutation even if hashes collide.
            targets = np.maximum.accumulate(low) + run_pos
            merged = np.full(len(order), -1)
            merged[targets] = right_suffixes
            merged[merged < 0] = np.delete(order, right)
            order, width = merged, width * 2
        return order


def _make_byte_extension_fn(data: np.ndarray, max_length: int) -> CommonExtensionFn:
    windows = sliding_window_view(np.pad(data, (0, max_length + 1)), max_length + 1)

    def compute_extension(
        a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        mismatches = windows[a] != windows[b]
        mismatches[:, -1] = True
        return np.minimum(mismatches.argmax(axis=1), limits)

    return compute_extension


@lru_cache(maxsize=4)
def _compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` and of its modular inverse."""
    table = np.repeat(
        np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), count, axis=1
    )
    table[:, 0] = 1
    return np.cumprod(table, axis=1, out=table)
