"""Seeded, partition-independent pseudo-random draws.

A draw is a hash of the seed and the row's identity, so the same input gives
the same values however it is partitioned or ordered.  The low 52 bits of a
64-bit xxHash give a uniform double in [0, 1).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK52 = (1 << 52) - 1
_SCALE52 = float(1 << 52)


def uniform01(seed: int, *identity: Column | str) -> Column:
    """Uniform double in [0, 1) determined by ``seed`` and the identity columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MASK52)).cast("double") / F.lit(_SCALE52)


def hash_id(*identity: Column | str) -> Column:
    """64-bit row id from identity columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    return F.xxhash64(*cols)


def shuffled_places(n: int, *seed: int) -> tuple[int, int]:
    """Factor and offset that send row number ``i`` to place ``(factor * i + offset) % n``, each place once.

    With rows numbered in the order of a random draw, this shuffles them anew for
    each ``seed`` without sorting.
    """
    rng = np.random.default_rng(seed)
    factor = int(rng.integers(1, n + 1))
    while math.gcd(factor, n) > 1:
        factor += 1
    return factor, int(rng.integers(n))
