"""Mix sources to target weights, to the word.

Every source gets a share of the mix by its weight.  Whole passes over a source
are taken first; the rest of its budget is a subset-sum problem over document
lengths.  Documents are counted by exact length, most of the rest is taken in
proportion from every length, and a bounded-knapsack program over the lengths
still available closes the remaining gap.  Which documents of a length are
taken is drawn by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.llm.text import WORD
from earlyalert.session import store

# Width of the last gap that the knapsack program closes, in units of the longest document.
GAP_DOCUMENTS = 2
# Draws fall into this many ranges, so that the documents of one length never need to be ranked in one task.
DRAW_RANGES = 4096


def close_gap(lengths: np.ndarray, counts: np.ndarray, gap: int) -> dict[int, int]:
    """How many documents of each length sum up to ``gap`` words, or as near below it as possible.

    Bounded knapsack over a bit set: bit ``s`` says that the sum ``s`` can be
    reached.  Counts are split into powers of two, and the sets before each
    step are kept to trace the choice back.
    """
    if gap <= 0:
        return {}
    mask = (1 << (gap + 1)) - 1
    sums, steps = 1, []
    for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
        count, bundle = min(count, gap // length), 1
        while count > 0:
            take = min(bundle, count)
            steps.append((sums, length, take))
            sums |= (sums << (length * take)) & mask
            count, bundle = count - take, bundle * 2
        if sums >> gap & 1:
            break
    at, chosen = sums.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words sum up to nearly ``budget``."""
    total = int((lengths * counts).sum())
    if not total or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    reach = GAP_DOCUMENTS * int(lengths.max())
    taken = np.array([c * max(0, budget - reach) // total for c in counts.tolist()], np.int64)
    gap = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):  # rounding left up to one document of each length
        more = min(int(counts[i] - taken[i]), max(0, gap - reach) // int(lengths[i]))
        taken[i] += more
        gap -= more * int(lengths[i])
    order = np.argsort(-(counts - taken), kind="stable")  # plentiful lengths first: few steps reach the gap
    chosen = close_gap(lengths[order], (counts - taken)[order], gap)
    return taken + np.array([chosen.get(int(n), 0) for n in lengths], np.int64)


def _plan(histogram: pd.DataFrame) -> pd.DataFrame:
    """For one source: documents of each length that get one copy more than the whole passes."""
    target, size = float(histogram["target"].iloc[0]), int(histogram["source_size"].iloc[0])
    passes = int(target // size) if size else 0
    words = histogram[histogram["size"] > 0]
    extra = fit_lengths(words["size"].to_numpy(np.int64), words["docs"].to_numpy(np.int64),
                        round(target - passes * size))
    return pd.DataFrame({"source": words["source"], "size": words["size"], "passes": passes, "extra": extra})


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Words that the mix takes from each source: (source, source_size, target).

    ``sizes`` has one row per source: (source, source_size).  Sources are
    ordered by code point, nulls last, and weigh ``weights`` in turn.  Together
    they take ``share`` of all words; no source takes more than ``max_copies``
    times its size, and what it leaves is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one small row per source
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = store(
        sizes.withColumn("weight", F.element_at(turn, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies))),
        "mix-sources",
    )
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        capped, open_weight = weighed.agg(
            F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - capped) / open_weight <= level:
            break
        level = (total - capped) / open_weight
    return weighed.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Words taken of every row: (doc_id, size, source_size, target, taken).

    ``size`` counts words, runs of characters other than ASCII white space.
    ``taken`` is ``size`` times the number of copies in the mix, which is at
    most ``max_copies``.  Null and blank texts have size 0 and take nothing;
    rows with a null source form a source of their own.  Rows that repeat id,
    source and length are told apart, so each is drawn at most once a pass.
    """
    rows = store(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"),
            F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "mix-rows",
    )
    histogram = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    targets = source_targets(
        histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")),
        weights, share, max_copies,
    )
    by_source = F.col("h.source").eqNullSafe(F.col("t.source"))
    plan = (
        histogram.alias("h").join(targets.alias("t"), by_source).select("h.*", "source_size", "target")
        .groupBy("source").applyInPandas(_plan, "source string, size long, passes int, extra long")
    )
    drawn = rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "range", F.shiftrightunsigned("draw", 52).cast("int")
    )
    per_range = drawn.groupBy("source", "size", "range").agg(F.count(F.lit(1)).alias("here"))
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))
    # documents that each range of draws gives to the extra pass: all, none, or the first few of one range
    quota = (
        per_range.withColumn("earlier", F.coalesce(F.sum("here").over(before), F.lit(0))).alias("r")
        .join(plan.alias("p"), same)
        .select("r.source", "r.size", "range", "passes",
                F.least("here", F.greatest(F.col("extra") - F.col("earlier"), F.lit(0))).alias("quota"),
                "here")
    )
    held = F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.size") == F.col("q.size")) & (F.col("d.range") == F.col("q.range"))
    chosen = drawn.alias("d").join(quota.alias("q"), held, "left").select("d.*", "passes", "quota", "here")
    whole = F.coalesce(F.col("quota"), F.lit(0)).isin(0) | (F.col("quota") == F.col("here"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("draw", "doc_id"))
    extra = F.when(F.col("quota") > 0, 1).otherwise(0)
    copies = chosen.where(whole).withColumn("extra", extra).unionByName(
        chosen.where(~whole).withColumn("extra", F.when(rank <= F.col("quota"), 1).otherwise(0))
    )
    taken = F.col("size") * (F.coalesce("passes", F.lit(0)) + F.col("extra"))
    return copies.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )
