"""Golomb-Rice codes for sorted sets of integers, a few bits above the information content.

Gaps between neighbours are cut into a quotient, written in unary, and a
remainder of fixed width.  The two parts are stored one after the other, which
lets numpy code and decode whole sets at once.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, width: int) -> bytes:
    """Code strictly ascending values below ``2 ** width`` (at most 56 bits)."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    shift = max(0, int(np.log2(max(1, int(values[-1]) // n))))
    quotients = gaps >> shift
    unary = np.zeros(int(quotients.sum()) + n, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps & ((1 << shift) - 1)).astype(">u8").view(np.uint8).reshape(n, 8)
    binary = np.unpackbits(rest, axis=1)[:, 64 - shift :]
    head = np.array([n, len(unary)], "<u4").tobytes() + bytes([shift])
    return head + np.packbits(unary).tobytes() + np.packbits(binary).tobytes()


def decode(code: bytes) -> np.ndarray:
    """Values of a code made by :func:`encode`."""
    if not code:
        return np.zeros(0, np.int64)
    n, unary_bits = (int(x) for x in np.frombuffer(code, "<u4", 2))
    shift, middle = code[8], 9 + (unary_bits + 7) // 8
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code[9:middle], np.uint8), count=unary_bits))
    quotients = np.diff(stops, prepend=-1) - 1
    bits = np.zeros((n, 64), np.uint8)
    if shift:
        packed = np.unpackbits(np.frombuffer(code[middle:], np.uint8), count=n * shift)
        bits[:, 64 - shift :] = packed.reshape(n, shift)
    rest = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.int64)
    return np.cumsum((quotients << shift) + rest)
