"""An n-gram language model as a trie of Elias-Fano levels.

Level 1 has one node for each word.  The nodes of a deeper level are the
n-grams of that length, ordered by the node of their first words and then by
their last word.  Ascending pointers say where the successors of a node begin.
A last word is not named by its number but by its rank among the successors of
the shorter context, which is small; to keep a whole level ascending, each
node's successors are counted on from the last one of the node before.

Smoothed probabilities and the weights for backing off are stored as 16-bit
codes.  A model is a folder of arrays that are mapped into memory, not read.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np

from earlyalert.llm.elias_fano import EliasFano

# Codes for each power of ten; probabilities down to 1e-32 have one.
STEPS = 2048


def quantised(log10: np.ndarray) -> np.ndarray:
    """Codes of logarithms from -32 to 0."""
    return np.clip(np.rint(-log10 * STEPS), 0, 65535).astype(np.uint16)


def in_order(parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Order by parent, then by symbol."""
    return np.argsort(parent * (int(symbol.max(initial=0)) + 1) + symbol)


class NgramTrie:
    """``levels`` holds for each level: codes, back-off codes and, from level 2 on, pointers and successors."""

    def __init__(self, probabilities: np.ndarray):
        self.levels: list[dict] = [{"codes": quantised(np.log10(probabilities))}]

    def add_level(self, parent: np.ndarray, symbol: np.ndarray, probabilities: np.ndarray, backoff: np.ndarray) -> None:
        """Add n-grams sorted by ``parent``, a node of the level above, and ``symbol``, the rank of the last word.

        ``backoff`` has the share that each node of the level above leaves to the shorter context.
        """
        above = self.levels[-1]
        above["backoff"] = quantised(np.log10(backoff))
        sizes = np.bincount(parent, minlength=len(above["codes"]))
        ends = np.cumsum(sizes)
        last = np.zeros(len(sizes), np.int64)
        last[sizes > 0] = symbol[ends[sizes > 0] - 1] + 1
        base = np.cumsum(last) - last
        self.levels.append({
            "codes": quantised(np.log10(probabilities)),
            "pointers": EliasFano.encode(np.concatenate(([0], ends))),
            "successors": EliasFano.encode(base[parent] + symbol),
        })

    def find(self, level: int, parent: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node of each (parent, symbol) in a level and its rank below the parent, or -1 for both."""
        here = self.levels[level - 1]
        node = np.full(len(parent), -1)
        rank = node.copy()
        asked = np.flatnonzero((parent >= 0) & (symbol >= 0))
        asked = asked[in_order(parent[asked], symbol[asked])]  # neighbours in the trie are asked for together
        firsts = np.flatnonzero(np.diff(parent[asked], prepend=-1))
        times = np.diff(firsts, append=len(asked))
        begin, end = (here["pointers"].access(parent[asked[firsts]] + k) for k in (0, 1))
        base = np.zeros(len(firsts), np.int64)
        base[begin > 0] = here["successors"].access(begin[begin > 0] - 1) + 1
        begin, end, base = (np.repeat(x, times) for x in (begin, end, base))
        at, equal = here["successors"].successor(base + symbol[asked])
        found = equal & (at < end)
        node[asked[found]] = at[found]
        rank[asked[found]] = (at - begin)[found]
        return node, rank

    def codes(self, words: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Code of every word after the words before it; ``age`` counts those that belong to its text."""
        node = rank = words.astype(np.int64)
        out = self.levels[0]["codes"][node].astype(np.int64)
        for level in range(2, len(self.levels) + 1):
            context = np.concatenate(([-1], node[:-1]))
            context[age < level - 1] = -1
            node, rank = self.find(level, context, rank)
            known, missed = node >= 0, (node < 0) & (context >= 0)
            out[missed] += self.levels[level - 2]["backoff"][context[missed]]
            out[known] = self.levels[level - 1]["codes"][node[known]]
        return out

    def save(self, folder: str) -> None:
        """Write one file for each array of each level."""
        for number, level in enumerate(self.levels, 1):
            for name, part in level.items():
                for key, array in (part.arrays() if isinstance(part, EliasFano) else {"all": part}).items():
                    np.save(Path(folder, f"{number}-{name}-{key}.npy"), array)

    @classmethod
    def open(cls, folder: str) -> NgramTrie:
        """Map a saved model into memory."""
        trie, parts = cls.__new__(cls), {}
        for path in sorted(Path(folder).glob("*.npy")):
            number, name, key = path.stem.split("-")
            parts.setdefault(int(number), {}).setdefault(name, {})[key] = np.load(path, mmap_mode="r")
        trie.levels = [
            {name: part["all"] if "all" in part else EliasFano(**part) for name, part in parts[number].items()}
            for number in sorted(parts)
        ]
        return trie
