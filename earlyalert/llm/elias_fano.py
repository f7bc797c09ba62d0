"""Elias-Fano codes: ascending integers in little space, with random access and successor search.

Every value is cut in two.  The lower bits are packed side by side.  The upper
parts ascend, so they are written in unary into one bit vector: the number of
zeros before the i-th one is the upper part of value i.  All calls take whole
numpy arrays of questions.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _select(words: np.ndarray, before: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Positions of the set bits with the given numbers; ``before`` counts those ahead of each word."""
    word = np.searchsorted(before, number, side="right") - 1
    bits, rest = words[word], number - before[word]
    at = np.zeros(len(number), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        half = np.bitwise_count((bits >> at) & np.uint64((1 << width) - 1))
        above = rest >= half
        rest = rest - half * above
        at += above * np.uint64(width)
    return word * 64 + at.astype(np.int64)


def _counts_before(words: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(words).astype(np.int64)
    return np.cumsum(counts) - counts


class EliasFano:
    """A coded sequence; :meth:`arrays` gives its parts, from which it can be made again."""

    def __init__(self, head: np.ndarray, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.head, self.low, self.high, self.ones, self.zeros = head, low, high, ones, zeros
        self.size, self.width = int(head[0]), int(head[1])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Code non-negative integers in ascending order; equal neighbours are allowed."""
        n = len(values)
        values = values.astype(np.uint64)
        largest = int(values[-1]) if n else 0
        width = max(0, (largest // max(n, 1)).bit_length() - 1)
        upper = (values >> np.uint64(width)).astype(np.int64)
        marks = np.zeros(-(-(n + (largest >> width) + 2) // 64) * 64, np.uint8)
        marks[upper + np.arange(n)] = 1
        high = np.packbits(marks, bitorder="little").view(np.uint64)

        low = np.zeros(n * width // 64 + 2, np.uint64)
        if n and width:
            rest = values & np.uint64((1 << width) - 1)
            start = np.arange(n, dtype=np.int64) * width
            word, shift = start >> 6, (start & 63).astype(np.uint64)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[firsts]] = np.bitwise_or.reduceat(rest << shift, firsts)
            over = np.flatnonzero((start & 63) + width > 64)  # one value a word at most runs on into the next
            low[word[over] + 1] |= rest[over] >> (np.uint64(64) - shift[over])
        return cls(np.array([n, width]), low, high, _counts_before(high), _counts_before(~high))

    def arrays(self) -> dict[str, np.ndarray]:
        return {"head": self.head, "low": self.low, "high": self.high, "ones": self.ones, "zeros": self.zeros}

    def _lower(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.uint64)
        start = at * self.width
        word, shift = start >> 6, (start & 63).astype(np.uint64)
        after = (self.low[word + 1] << _ONE) << (np.uint64(63) - shift)
        return ((self.low[word] >> shift) | after) & np.uint64((1 << self.width) - 1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        upper = _select(self.high, self.ones, at) - at
        return (upper << self.width) | self._lower(at).astype(np.int64)

    def successor(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place whose value is not below each given one, and whether it is equal.

        The upper part of a value names a short run of places; the search goes
        on inside that run, in the lower bits alone.
        """
        upper = value >> self.width
        inside = upper <= (len(self.high) * 64 - self.size - 2)
        upper = np.where(inside, upper, 0)
        begin = np.zeros(len(value), np.int64)
        later = upper > 0
        begin[later] = _select(~self.high, self.zeros, upper[later] - 1) + 1 - upper[later]
        end = np.minimum(_select(~self.high, self.zeros, upper) - upper, self.size)
        stop, wanted = end.copy(), (value & ((1 << self.width) - 1)).astype(np.uint64)
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) >> 1
            below = self._lower(middle) < wanted[open_]
            begin[open_] = np.where(below, middle + 1, begin[open_])
            end[open_] = np.where(below, end[open_], middle)
            open_ = open_[begin[open_] < end[open_]]
        equal = inside & (begin < stop)
        equal[equal] = self._lower(begin[equal]) == wanted[equal]
        return np.where(inside, begin, self.size), equal
