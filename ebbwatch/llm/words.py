"""Vectorised word tokenisation and hashing of words and word n-grams for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ebbwatch.llm.arrays import (
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_RANGE_BYTES = 32


class WordSplitRule(NamedTuple):
    """Tokenisation rule: split on spaces and ``separators``; ``fold_case`` lowercases ASCII."""

    separators: bytes = WHITESPACE
    fold_case: bool = False

    def normalise(self, content: bytes) -> bytes:
        """Replace each separator with a space, and lowercase ASCII if ``fold_case`` is set."""
        uppercase = string.ascii_uppercase.encode() if self.fold_case else b""
        spaces = b" " * len(self.separators)
        table = bytes.maketrans(self.separators + uppercase, spaces + uppercase.lower())
        return content.translate(table)


class WordBatch:
    """A tokenised batch of texts, with words indexed across the batch. Null texts have no words.

    ``content`` holds the normalised, space-terminated texts, and ``text_starts`` their byte
    offsets. ``starts`` and ``lengths`` give each word's byte range in ``content``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, rule: WordSplitRule) -> None:
        raw_bytes, byte_offsets = from_binary_array(texts, np.uint8)
        delimited = np.insert(raw_bytes, byte_offsets[1:], _SPACE)
        self.content = np.frombuffer(rule.normalise(delimited.tobytes()), np.uint8)
        self.text_starts = byte_offsets + np.arange(len(byte_offsets))
        word_boundaries = np.flatnonzero(np.diff(self.content != _SPACE, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.content, self.starts, self.lengths)

    def spelled(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the selected words, each with a trailing space, and their offsets."""
        lengths = self.lengths[indices] + 1
        return self.content[
            concat_ranges(self.starts[indices], lengths)
        ], lengths_to_offsets(lengths)


def hash_bytes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash per byte range. Short ranges are vectorised, eight bytes at a time."""
    padded = np.append(content, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = splitmix64(first_block) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_RANGE_BYTES, 8):
        remaining = lengths[pending] - offset
        next_block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(
            content[starts[i] : starts[i] + lengths[i]]
        )
    return hashes


class RollingHasher:
    """A polynomial rolling hash over a sequence of hashes, in constant time per window."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = _powers(_HASH_MULTIPLIER, len(hashes))
        self._sums = np.cumulative_sum(hashes * powers, include_initial=True)
        self._inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(hashes))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the position-independent hash of each window."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
