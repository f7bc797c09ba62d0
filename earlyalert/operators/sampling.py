"""Exact-size seeded sampling and train/test splits, independent of partitioning.

Every row gets a uniform draw hashed from the seed and the row's identity;
rows are ranked by that draw with the bucketed exact rank (no single-task
window), and a row is chosen when its rank falls below the quota.  Because
draws depend only on identity, the result is the same for any partitioning
or row order, and every subset of the quota size is (pseudo-)equally likely.

Multisets (tables with identical rows) first get occurrence numbers through
``with_multiset_ids``, which collapses identical rows with a map-side
combined count and re-expands them in bounded chunks spread over tasks, so a
group of copies holding a third of the table is never expanded by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.functions.random import hash_id, uniform01
from earlyalert.operators.ranking import exact_rank

# Largest number of copies expanded by one task when re-expanding a multiset.
EXPAND_CHUNK = 50_000


def expand_counts(df: DataFrame, count_col: str, occurrence_col: str = "occurrence") -> DataFrame:
    """Expand each row into ``count_col`` rows numbered 0..count-1 in ``occurrence_col``.

    Rows are first cut into chunks of at most ``EXPAND_CHUNK`` copies and the
    chunks are redistributed, so very large counts expand in parallel.
    """
    m = F.col(count_col)
    chunks = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), (F.ceil(m / F.lit(EXPAND_CHUNK)) - 1).cast("long"))),
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    lo = F.col("_chunk") * EXPAND_CHUNK
    hi = F.least(m, lo + EXPAND_CHUNK) - 1
    return spread.withColumn(occurrence_col, F.explode(F.sequence(lo, hi))).drop("_chunk")


def with_multiset_ids(
    df: DataFrame, cols: Sequence[str] | None = None, id_col: str = "row_id"
) -> DataFrame:
    """Give every row of a multiset a stable 64-bit id; identical rows get distinct ids.

    The id hashes the row's values and its occurrence number among identical
    rows, so it does not depend on partitioning or order.
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    expanded = expand_counts(counted, "_m", "_occ")
    return expanded.withColumn(id_col, hash_id(*cols, "_occ")).drop("_m", "_occ")


def expand_points(points: DataFrame, cols: Sequence[str], m_col: str = "m", id_col: str = "row_id") -> DataFrame:
    """Expand distinct rows with multiplicity ``m_col`` into one row per copy, with stable ids."""
    expanded = expand_counts(points, m_col, "_occ")
    return expanded.withColumn(id_col, hash_id(*cols, "_occ")).drop(m_col, "_occ")


def exact_sample(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Exactly round(fraction * n) rows without replacement (half rounds to even)."""
    u = df.withColumn("_u", uniform01(seed, *id_cols))
    ranked = exact_rank(u, "_u", tie_cols=list(id_cols))
    k = F.bround(F.lit(float(fraction)) * F.col("_group_size"), 0)
    return ranked.where(F.col("_rank") < k).drop("_u", "_rank", "_group_size")


def random_split(
    df: DataFrame,
    test_fraction: float,
    seed: int,
    id_cols: Sequence[str],
    split_col: str = "split",
) -> DataFrame:
    """Label exactly ceil(test_fraction * n) rows 'test' and the rest 'train'."""
    u = df.withColumn("_u", uniform01(seed, *id_cols))
    ranked = exact_rank(u, "_u", tie_cols=list(id_cols))
    t = F.ceil(F.lit(float(test_fraction)) * F.col("_group_size"))
    return ranked.withColumn(
        split_col, F.when(F.col("_rank") < t, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_u", "_rank", "_group_size")


def stratified_quotas(df: DataFrame, test_fraction: float, label_col: str = "label") -> DataFrame:
    """Test quota per class: t = ceil(f * n) split by largest remainder (ties: smaller label first).

    Works on the class-count table (one row per class), so the one-partition
    windows here only ever see as many rows as there are classes.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    n = F.sum("n_class").over(everything)
    with_t = counts.withColumn("_n", n).withColumn(
        "_t", F.ceil(F.lit(float(test_fraction)) * F.col("_n")).cast("long")
    )
    prod = F.col("_t") * F.col("n_class")
    base = with_t.withColumn("_base", F.floor(prod / F.col("_n")).cast("long")).withColumn(
        "_rem", prod - F.col("_base") * F.col("_n")
    )
    left = F.col("_t") - F.sum("_base").over(everything)
    order = Window.partitionBy().orderBy(F.desc("_rem"), F.asc(label_col))
    return base.withColumn("_left", left).withColumn("_pos", F.row_number().over(order)).select(
        label_col,
        "n_class",
        (F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0))
        .cast("long")
        .alias("quota"),
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float,
    seed: int,
    id_cols: Sequence[str],
    label_col: str = "label",
    split_col: str = "split",
) -> DataFrame:
    """Per class, exactly its largest-remainder quota of rows go to 'test'.

    The input is read for the class quotas and for the ranks, so it is
    persisted first.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    quotas = stratified_quotas(df, test_fraction, label_col).select(label_col, "quota")
    u = df.withColumn("_u", uniform01(seed, *id_cols))
    ranked = exact_rank(u, "_u", partition_cols=[label_col], tie_cols=list(id_cols), size_col=None)
    # one row per class: labels are 0/1 class codes, so the quota table is tiny by construction
    joined = ranked.join(F.broadcast(quotas), label_col, "inner")
    return joined.withColumn(
        split_col, F.when(F.col("_rank") < F.col("quota"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_u", "_rank", "quota")
