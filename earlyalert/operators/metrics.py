"""Binary-classification metrics over scored rows, per group, as DataFrames.

Input rows carry group columns, an integer ``label`` (0/1) and a class-1
score ``p`` in [0, 1] (and, where needed, a 0/1 ``prediction``).  Counts are
single aggregations with map-side combine.  Curve metrics work on the table
of distinct scores per group; running sums over it use the bucketed prefix
sums of ``ranking.running_sums``, so a group with millions of distinct
scores is still spread over many tasks.  Undefined ratios (0/0) follow the
usual reporting convention: precision, recall and F1-score become 0, rates
and AUC become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.operators.ranking import running_sums


def _div0(a: Column, b: Column) -> Column:
    """a / b, with 0 when b is 0 (reporting convention for precision and recall)."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _divnull(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(a.cast("double") / b.cast("double"))


def confusion_counts(df: DataFrame, group_cols: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """One row per group with tn, fp, fn, tp."""
    lab, pred = F.col("label"), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count(F.when((lab == 0) & (pred == 0), 1)).alias("tn"),
        F.count(F.when((lab == 0) & (pred == 1), 1)).alias("fp"),
        F.count(F.when((lab == 1) & (pred == 0), 1)).alias("fn"),
        F.count(F.when((lab == 1) & (pred == 1), 1)).alias("tp"),
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Long form of ``confusion_counts``: all four (label, prediction) cells per group."""
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(c).alias("n"))
            for lab, pred, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(*group_cols, F.explode(cells).alias("c")).select(
        *group_cols,
        F.col("c.label").cast("int").alias("label"),
        F.col("c.prediction").cast("int").alias("prediction"),
        F.col("c.n").cast("long").alias("n"),
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    base = counts.select(
        *group_cols,
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), n.alias("n"),
        _div0(tn + tp, n).alias("acc"),
    )
    f0 = _div0(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = _div0(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.withColumn("f0", f0).withColumn("f1", f1)
    w0, w1 = _div0(F.col("s0"), F.col("n")), _div0(F.col("s1"), F.col("n"))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        row(
            "weighted avg",
            F.col("p0") * w0 + F.col("p1") * w1,
            F.col("r0") * w0 + F.col("r1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1,
            F.col("n"),
        ),
    )
    return base.select(*group_cols, F.explode(rows).alias("r")).select(*group_cols, "r.*")


def _normal_p(c: Column) -> Column:
    """Fold -0.0 into 0.0 so both are one score."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def score_table(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Distinct scores per group with their positive and negative counts."""
    return (
        df.withColumn("p", _normal_p(F.col("p")))
        .groupBy(*group_cols, "p")
        .agg(
            F.sum(F.col("label").cast("long")).alias("pos"),
            F.sum((1 - F.col("label")).cast("long")).alias("neg"),
        )
    )


def _unit(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def _with_cumulative(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adds cum_pos/cum_neg (inclusive, ascending p) and group totals P, N.

    ``group_cols`` must be non-empty (callers use a constant column for one group).
    """
    cum = running_sums(scores.withColumn("one", F.lit(1).cast("long")), group_cols, "p", ["pos", "neg", "one"])
    totals = scores.groupBy(*group_cols).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return cum.join(totals, list(group_cols), "inner")


def _grouped(fn):
    """Run ``fn`` with a constant group column when no group columns are given."""

    def wrapper(df: DataFrame, group_cols: Sequence[str] = (), *args, **kwargs) -> DataFrame:
        if group_cols:
            return fn(df, list(group_cols), *args, **kwargs)
        out = fn(df.withColumn("_all", F.lit(0)), ["_all"], *args, **kwargs)
        return out.drop("_all")

    wrapper.__doc__ = fn.__doc__
    wrapper.__name__ = fn.__name__
    return wrapper


@_grouped
def roc_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact ROC-AUC per group: P(positive scores above negative), ties counting half.

    Returns group columns, positives, negatives and auc (null when a class is absent).
    """
    cum = _with_cumulative(score_table(df, group_cols), group_cols)
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = cum.groupBy(*group_cols).agg(
        F.first("n_pos").alias("positives"), F.first("n_neg").alias("negatives"), F.sum(contrib).alias("_s")
    )
    return agg.select(
        *group_cols,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        _divnull(F.col("_s"), F.col("positives") * F.col("negatives")).alias("auc"),
    )


@_grouped
def roc_points(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """All ROC points per group: (threshold, fp, tp, P, N) for each distinct score.

    fp and tp count rows scoring at or above the threshold.  The +infinity
    start point is not included.
    """
    cum = _with_cumulative(score_table(df, group_cols), group_cols)
    return cum.select(
        *group_cols,
        F.col("p").alias("threshold"),
        "pos",
        "neg",
        (F.col("n_neg") - (F.col("cum_neg") - F.col("neg"))).alias("fp"),
        (F.col("n_pos") - (F.col("cum_pos") - F.col("pos"))).alias("tp"),
        "n_pos",
        "n_neg",
        (F.col("cum_one") - 1).alias("asc_rank"),
    )


@_grouped
def roc_curve(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC curve per group with collinear intermediate points dropped.

    Points run from the (+infinity, 0, 0) start through one point per
    distinct score in descending order.  A point other than the first and
    the last is dropped when fp and tp both have a zero second difference
    there, which is when the next lower score has the same positive and
    negative counts as the point's own score.  The neighbour is found by an
    equi-join on exact per-group ranks, not by a group-wide window.
    """
    gcols = list(group_cols)
    pts = roc_points(df, gcols)
    ranked = pts.withColumnRenamed("asc_rank", "_r")
    lower = ranked.select(
        *gcols, (F.col("_r") + 1).alias("_r"), F.col("pos").alias("_lpos"), F.col("neg").alias("_lneg")
    )
    with_next = ranked.join(lower, [*gcols, "_r"], "left")
    keep = (F.col("_r") == 0) | ~(
        (F.col("_lpos") == F.col("pos")) & (F.col("_lneg") == F.col("neg"))
    )
    kept = with_next.where(keep).select(*gcols, "threshold", "fp", "tp", "n_pos", "n_neg")
    groups = pts.select(*gcols, "n_pos", "n_neg").distinct()
    start = groups.select(
        *gcols,
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        "n_pos",
        "n_neg",
    )
    allp = kept.unionByName(start)
    return allp.select(
        *gcols,
        "threshold",
        _divnull(F.col("fp"), F.col("n_neg")).alias("fpr"),
        _divnull(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )


@_grouped
def youden_threshold(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Threshold maximising TPR - FPR per group, ties to the highest threshold.

    J is compared exactly as the integer tp * N - fp * P.  The +infinity
    start point is a candidate.  Dropping collinear points cannot change the
    choice (J is linear along a segment and the tie rule prefers its upper
    end), so every distinct score is a candidate.
    """
    gcols = list(group_cols)
    pts = roc_points(df, gcols).select(*gcols, "threshold", "fp", "tp", "n_pos", "n_neg")
    start = pts.select(*gcols, "n_pos", "n_neg").distinct().select(
        *gcols,
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        "n_pos",
        "n_neg",
    )
    cand = pts.unionByName(start).withColumn(
        "_j", F.col("tp") * F.col("n_neg") - F.col("fp") * F.col("n_pos")
    )
    best = cand.groupBy(*gcols).agg(
        F.max(F.struct("_j", "threshold", "fp", "tp", "n_pos", "n_neg")).alias("b")
    )
    return best.select(
        *gcols,
        F.col("b.threshold").alias("threshold"),
        (_divnull(F.col("b.tp"), F.col("b.n_pos")) - _divnull(F.col("b.fp"), F.col("b.n_neg"))).alias("j"),
        (F.col("b.n_neg") - F.col("b.fp")).cast("long").alias("tn"),
        F.col("b.fp").cast("long").alias("fp"),
        (F.col("b.n_pos") - F.col("b.tp")).cast("long").alias("fn"),
        F.col("b.tp").cast("long").alias("tp"),
    )


@_grouped
def approx_roc_auc(df: DataFrame, group_cols: Sequence[str], bins: int = 250) -> DataFrame:
    """ROC-AUC per group from a score histogram with about equal counts in its ``bins`` bins.

    Bins end at approximate quantiles of the group's own scores, so crowded
    scores are told apart.  A score that is itself a quantile, as frequent ones
    are, has a bin of its own.  Pairs within one bin count half, so the error is
    about ``1 / (2 * bins)`` at most.
    """
    edges = df.groupBy(*group_cols).agg(
        F.percentile_approx("p", [i / bins for i in range(1, bins)], F.lit(20 * bins)).alias("_edges")
    )
    within = lambda test: F.size(F.filter("_edges", test))
    hist = (
        df.join(F.broadcast(edges), list(group_cols))  # one row for each group
        .withColumn("_bin", within(lambda e: e < F.col("p")) + within(lambda e: e <= F.col("p")))
        .groupBy(*group_cols, "_bin")
        .agg(
            F.sum(F.col("label").cast("long")).alias("pos"),
            F.sum((1 - F.col("label")).cast("long")).alias("neg"),
        )
    )
    cum = running_sums(hist, group_cols, "_bin", ["pos", "neg"], F.col("_bin") / F.lit(2.0 * bins))
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("_s")
    )
    return agg.select(
        *group_cols,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        _divnull(F.col("_s"), F.col("positives") * F.col("negatives")).alias("auc_approx"),
    )


def log_loss(df: DataFrame, group_cols: Sequence[str], eps: float = 1e-15) -> DataFrame:
    """Mean cross-entropy per group with p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss"))


def accuracy(df: DataFrame, group_cols: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Share of rows where the prediction equals the label, per group."""
    return df.groupBy(*group_cols).agg(
        F.avg((F.col("label") == F.col(prediction)).cast("double")).alias("accuracy")
    )
