"""Exact global ranks and running sums without a single-partition window.

An unpartitioned window moves every row into one task.  Instead, rows are cut
into buckets along the order key (a monotone function of it), each bucket is
totalled, the small table of bucket totals gets an exclusive prefix sum, and
the offsets are added to a window partitioned by bucket.  The bucketed input
is persisted, since it is read twice (for the totals and for the ranks), so an
expensive upstream plan runs once.  Only bucket totals
(a bounded table) pass through a one-partition window; the data itself stays
spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 14


def _join_offsets(d: DataFrame, offsets: DataFrame, keys: list[str], grouped: bool) -> DataFrame:
    """Attach bucket offsets.

    Without partition columns the offsets table has at most ``n_buckets``
    rows, a bound known before running, so it is broadcast.  With partition
    columns its size grows with the number of groups; the join is left to
    adaptive execution, which broadcasts it only if its measured size is small.
    """
    return d.join(offsets if grouped else F.broadcast(offsets), on=keys, how="inner")


QUANTILE_BUCKETS = 1024


def quantile_buckets(df: DataFrame, order_col: str, n_buckets: int = QUANTILE_BUCKETS, out_col: str = "_bkt") -> DataFrame:
    """Monotone buckets of ``order_col`` with about equal row counts, for any value distribution.

    Split points are approximate quantiles (one bounded list reaches the
    Spark driver); a ``Bucketizer`` then places rows by binary search on the
    executors.  Nulls go to their own last bucket.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))
    inner = sorted({float(q) for q in qs if q is not None and q == q and abs(q) != float("inf")})
    if not inner:  # no rows, or no finite value: one bucket holds them all
        return df.withColumn(out_col, F.lit(0))
    splits = [float("-inf"), *inner, float("inf")]
    casted = df.withColumn("_q_in", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_q_in", outputCol="_q_out", handleInvalid="keep").transform(casted)
    return bucketed.withColumn(out_col, F.col("_q_out").cast("int")).drop("_q_in", "_q_out")


def _bucket_of_unit(col: Column, n_buckets: int) -> Column:
    """Bucket of a value in [0, 1]; 1.0 falls into the last bucket."""
    return F.least(F.greatest(F.floor(col * n_buckets), F.lit(0)), F.lit(n_buckets - 1)).cast(
        "int"
    )


def exact_rank(
    df: DataFrame,
    u_col: str,
    partition_cols: Sequence[str] = (),
    tie_cols: Sequence[str] = (),
    n_buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "_rank",
    size_col: str | None = "_group_size",
    by_quantiles: bool = False,
) -> DataFrame:
    """Add the 0-based rank of each row by ``(u_col, *tie_cols)`` within ``partition_cols``.

    ``u_col`` must lie in [0, 1] (for example a seeded uniform draw), which
    makes the buckets balanced.  ``size_col`` receives the row count of the
    row's partition group.  With ``by_quantiles`` the buckets follow
    approximate quantiles of ``u_col`` instead, for order keys that are not
    uniform (any numeric column then works).
    """
    pcols = list(partition_cols)
    if by_quantiles:
        d = quantile_buckets(df, u_col)
    else:
        d = df.withColumn("_bkt", _bucket_of_unit(F.col(u_col), n_buckets))
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    counts = d.groupBy(*pcols, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    wp = Window.partitionBy(*pcols) if pcols else Window.partitionBy()
    offsets = counts.select(
        *pcols,
        "_bkt",
        F.coalesce(
            F.sum("_bn").over(wp.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_bn").over(wp).alias("_gsize"),
    )
    joined = _join_offsets(d, offsets, [*pcols, "_bkt"], bool(pcols))
    w = Window.partitionBy(*pcols, "_bkt").orderBy(F.col(u_col), *[F.col(c) for c in tie_cols])
    out = joined.withColumn(rank_col, (F.col("_off") + F.row_number().over(w) - 1).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_gsize").cast("long"))
    return out.drop("_bkt", "_off", "_gsize", "_bn")


def running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    unit_value: Column | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ascending ``order_col`` order.

    ``df`` must hold one row per (partition, order value).  ``unit_value`` maps
    the order value monotonically into [0, 1] to pick its bucket; when it is
    omitted, buckets follow approximate quantiles of the order column, which
    keeps them balanced for any distribution.  Adds ``prefix + v`` for each
    value column (inclusive of the row itself).
    """
    pcols = list(partition_cols)
    if unit_value is None:
        d = quantile_buckets(df, order_col)
    else:
        d = df.withColumn("_bkt", _bucket_of_unit(unit_value, n_buckets))
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    totals = d.groupBy(*pcols, "_bkt").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    wp = Window.partitionBy(*pcols) if pcols else Window.partitionBy()
    wo = wp.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *pcols,
        "_bkt",
        *[F.coalesce(F.sum(f"_t_{v}").over(wo), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    joined = _join_offsets(d, offsets, [*pcols, "_bkt"], bool(pcols))
    w = (
        Window.partitionBy(*pcols, "_bkt")
        .orderBy(F.col(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = joined
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(w))
    return out.drop("_bkt", *[f"_o_{v}" for v in value_cols])
