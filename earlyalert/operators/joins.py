"""Join helpers: size-checked broadcast and key validation.

A side is broadcast only after a bounded count proves it holds at most
``max_rows`` rows (the count stops reading at ``max_rows + 1``).  Larger sides
fall back to a shuffle join, where adaptive query execution can still split
skewed partitions (for example the one home-page site that carries a tenth of
all click rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven to be bounded."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


class DuplicateKeyError(ValueError):
    """A column that must identify rows holds a repeated value."""


def require_unique(df: DataFrame, cols: list[str], what: str) -> None:
    """Fail when two rows of ``df`` share the values of ``cols``.

    The check is one aggregation with map-side combine, so a hot key never
    lands whole in one task.
    """
    dup = df.groupBy(*cols).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {cols} is not unique, e.g. {dup[0].asDict()}")


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when provably small."""
    return df.join(broadcast_if_small(dim, max_broadcast_rows), on=on, how=how)


def semi_join(
    df: DataFrame, keys: DataFrame, on: str | list[str], max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Keep rows of ``df`` whose key occurs in ``keys`` (no duplication)."""
    return df.join(broadcast_if_small(keys, max_broadcast_rows), on=on, how="left_semi")
