"""Suffix arrays by two-stage sorting.

Of all suffixes, only those smaller than their successor (the suffix one byte
later) are sorted directly.  The others follow from them: scanning the array
from its start, bucket by bucket, every suffix puts its predecessor, if that is
larger than it, at the next free place in the bucket of its first byte.

Suffixes are ordered by their first ``depth`` bytes, which is all that finding
repeats of that length needs.
"""

from __future__ import annotations

import numpy as np


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the suffix one byte later; the last one is not."""
    n = len(text)
    changes = text[1:] != text[:-1]
    change = np.flatnonzero(changes)
    smaller = np.zeros(n, bool)
    if len(change):
        # within a run of one byte, the byte after the run decides
        following = np.concatenate(([0], np.cumsum(changes)))
        known = following < len(change)
        at = change[following[known]]
        smaller[known] = text[at] < text[at + 1]
    return smaller


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data``, ordered by their first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    smaller = smaller_than_successor(text)
    direct = np.flatnonzero(smaller)
    # a first rough order by eight bytes, which the full sort then takes up
    padded = np.frombuffer(data + bytes(8), np.uint8)
    heads = np.zeros(len(direct), np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | padded[direct + k]
    direct = direct[np.argsort(heads, kind="stable")].tolist()
    direct.sort(key=lambda i: data[i : i + depth])
    direct = np.array(direct, np.int64)

    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.empty(n, np.int64)
    direct_sizes = np.bincount(text[direct], minlength=256)
    at = 0
    for byte in np.flatnonzero(direct_sizes):  # the directly sorted ones close their bucket
        order[ends[byte] - direct_sizes[byte] : ends[byte]] = direct[at : at + direct_sizes[byte]]
        at += direct_sizes[byte]

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        placed = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        done = 0
        for byte in np.flatnonzero(counts):
            order[heads[byte] : heads[byte] + counts[byte]] = placed[done : done + counts[byte]]
            heads[byte] += counts[byte]
            done += counts[byte]

    if n:
        induce(np.array([n]))  # the empty suffix comes first of all
    for byte in np.flatnonzero(sizes):
        scanned = ends[byte] - sizes[byte]
        while scanned < heads[byte]:  # a bucket can induce more of itself
            part = order[scanned : heads[byte]].copy()
            scanned = heads[byte]
            induce(part)
        induce(order[ends[byte] - direct_sizes[byte] : ends[byte]].copy())
    return order


def common_prefix_reaches(data: bytes, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` agree in their first ``length`` bytes."""
    text = np.frombuffer(data, np.uint8)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(text) + 1, np.uint64)
    for k in range(8):
        words |= padded[k : k + len(words)] << np.uint64(8 * k)
    alive = np.flatnonzero((left + length <= len(text)) & (right + length <= len(text)))
    for offset in [*range(0, length - 7, 8), *([max(0, length - 8)] if length % 8 else [])]:
        same = words[left[alive] + offset] == words[right[alive] + offset]
        alive = alive[same]
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out
