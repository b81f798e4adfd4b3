"""Words of many texts at once: where they stand and 64-bit hashes of words and word sequences.

Everything works on the UTF-8 bytes of a batch as numpy arrays.  Sequence
hashes are polynomials over well-mixed word hashes; two of them with
different seeds make a 128-bit fingerprint, for which a false match stays
unlikely among 10^13 sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

U64 = np.uint64
BLOCK_WORDS = 1 << 17

_bytes = np.arange(256)
#: Words end at ASCII white space only.
BETWEEN_SPACES = ~np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Words hold ASCII letters and digits and every character beyond ASCII.
LETTERS_AND_DIGITS = (_bytes >= 0x80) | np.isin(_bytes, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = values + U64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def _powers(n: int) -> np.ndarray:
    steps = np.full(n, 0xD1342543DE82EF95, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_byte_values = mix(np.arange(256, dtype=U64), 7)


@dataclass
class Words:
    """Words of a batch: byte range and row of each, and ``first[i]``: the first word of row i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``in_word`` holds; none crosses from one row to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words, values_of: np.ndarray = _byte_values) -> np.ndarray:
    """A hash of each word; ``values_of`` has a well-mixed value for each byte or character."""
    out = np.empty(len(words.starts), U64)
    for at in range(0, len(out), BLOCK_WORDS):
        starts, ends = words.starts[at : at + BLOCK_WORDS], words.ends[at : at + BLOCK_WORDS]
        lengths = ends - starts
        begin = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(begin, lengths)
        longest = 1 << int(lengths.max()).bit_length()
        values = values_of[data[within + np.repeat(starts, lengths)]] * _powers(longest)[within]
        out[at : at + BLOCK_WORDS] = mix(np.add.reduceat(values, begin))
    return out


def hash_sequences(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``n`` items; the last ``n - 1`` items start none."""
    if len(hashes) < n:
        return np.empty(0, U64)
    factor = int(mix(np.array([seed], U64), 11)[0]) | 1
    power, width = mix(hashes, seed + 1), 1
    total, done = np.zeros(len(hashes) + 1, U64), 0
    left = n
    while left:
        if left & 1:  # put the block of `width` items behind the `done` items so far
            scale = U64(pow(factor, width, 2**64))
            size = len(hashes) - done - width + 1
            total = power[:size] + scale * total[width : width + size] if done else power[:size]
            done += width
        left >>= 1
        if left:
            power = power[: len(power) - width] + U64(pow(factor, width, 2**64)) * power[width:]
            width *= 2
    return mix(total)


def sequence_starts(words: Words, n: int) -> np.ndarray:
    """For each start of ``hash_sequences``, whether all ``n`` words belong to one row."""
    rows = words.rows
    return rows[: len(rows) - n + 1] == rows[n - 1 :] if len(rows) >= n else np.empty(0, bool)
