"""Suffix array construction and binary search over the symbols of one size-bounded shard."""

import numpy as np

from ebbwatch.llm.arrays import splitmix64, run_start_mask
from ebbwatch.llm.words import RollingHasher


class PrefixEncoder:
    """Packs the first ``width`` symbols of a suffix into an order-preserving integer key.

    The width is the number of symbols that fit in ``bits``, clamped between 1 and ``depth``. Two
    digits are reserved: one below all ``symbols`` for padding past the end, and one above them for
    out-of-range symbols from another sequence.
    """

    def __init__(self, symbols: np.ndarray, depth: int, bits: int = 62) -> None:
        self._top_digit = int(symbols.max(initial=0)) + 2
        self._digit_bits = self._top_digit.bit_length()
        self.width = max(1, min(int(depth), bits // self._digit_bits))

    def of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the packed prefix of every suffix."""
        digits = np.minimum(symbols.astype(np.int64) + 1, self._top_digit)
        prefixes = digits.copy()
        for offset in range(1, self.width):
            prefixes <<= self._digit_bits
            prefixes[:-offset] |= digits[offset:]
        return prefixes

    def bounds(
        self, prefixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of keys that share each prefix's first ``lengths`` symbols."""
        free_bits = self._digit_bits * np.maximum(
            self.width - lengths, 0, dtype=np.int64
        )
        leading_digits = prefixes >> free_bits
        return leading_digits << free_bits, (leading_digits + 1) << free_bits


def sort_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` symbols, which must be small non-negative integers.

    Returns the suffix start positions in sorted order, and a rank per position. Two ranks are equal
    if and only if those symbols are. The initial sort uses as many symbols as fit in one integer,
    and each prefix doubling step then re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    tied = np.arange(size)
    encoder = PrefixEncoder(symbols, depth, bits=63 - size.bit_length())
    keys, order = np.divmod(np.sort(encoder.of(symbols) * size + tied), max(size, 1))
    ranks = np.zeros(size + 1, np.int64)
    starts, sorted_depth = order, encoder.width
    while True:
        is_run_start = run_start_mask(keys)
        ranks[starts] = 1 + np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if sorted_depth >= depth or not len(tied):
            return order, ranks[:size]
        step = min(sorted_depth, depth - sorted_depth)
        starts = order[tied]
        keys = ranks[starts] * (size + 1) + ranks[np.minimum(starts + step, size)]
        sort_indices = np.argsort(keys)
        starts = starts[sort_indices]
        keys = keys[sort_indices]
        order[tied] = starts
        sorted_depth += step


class Symbols:
    """A symbol sequence that supports longest common prefix (LCP) queries in logarithmic time."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.hash = RollingHasher(splitmix64(values + 1))

    def common_length(
        self,
        starts: np.ndarray,
        other: "Symbols",
        other_starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``limits``."""
        low = (self.values[starts] == other.values[other_starts]).astype(np.int64)
        high = low * np.minimum(limits, len(self.values) - starts)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = np.minimum((low[active] + high[active] + 1) // 2, 2 * low[active])
            is_match = self.hash(starts[active], middle) == other.hash(
                other_starts[active], middle
            )
            low[active[is_match]] = middle[is_match]
            high[active[~is_match]] = middle[~is_match] - 1
            active = active[low[active] < high[active]]
        return low


class SuffixArray:
    """A suffix array over a sequence that ends in a sentinel, which must not occur in any pattern.

    Patterns are substrings of a ``query`` sequence, given by ``starts`` and ``lengths`` from 1 to
    ``depth``. Each is first looked up among the packed suffix prefixes, which resolves most
    searches. The rest continue in a vectorised binary search.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.symbols = Symbols(symbols)
        self.order, _ = sort_suffixes(symbols, depth)
        self._heads = PrefixEncoder(symbols, depth)
        self._sorted_heads = self._heads.of(symbols)[self.order]

    def longest_matches(
        self, query: Symbols, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each pattern's longest matching prefix and one match position."""
        insertion_points = self._bisect(query, starts, lengths, after_matches=False)
        left, right = (
            self.order.take(indices, mode="clip")
            for indices in (insertion_points - 1, insertion_points)
        )
        left_lcp, right_lcp = (
            self.symbols.common_length(positions, query, starts, lengths)
            for positions in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )

    def occurrences(
        self, query: Symbols, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``order`` that holds all occurrences of each pattern."""
        return (
            self._bisect(query, starts, lengths, after_matches=False),
            self._bisect(query, starts, lengths, after_matches=True),
        )

    def _bisect(
        self,
        query: Symbols,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> np.ndarray:
        bounds = self._heads.bounds(self._heads.of(query.values)[starts], lengths)
        low, high = np.searchsorted(self._sorted_heads, np.column_stack(bounds)).T
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.order[middle]
            query_starts = starts[active]
            limits = lengths[active]
            lcp = self.symbols.common_length(suffix_starts, query, query_starts, limits)
            next_symbols = query.values.take(query_starts + lcp, mode="clip")
            is_smaller = self.symbols.values[suffix_starts + lcp] < next_symbols
            search_right = np.where(lcp == limits, after_matches, is_smaller)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low
