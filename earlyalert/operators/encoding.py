"""Feature encoders fitted on training rows: z-scores, one-hot and drop-first dummies.

Fitting reads one aggregate per encoder (means and population deviations, or
the distinct levels of a few categorical columns); only those statistics and
vocabularies reach the Spark driver.  Applying an encoder is a projection of
built-in expressions, so it stays inside whole-stage codegen.

``PopulationScaler`` is a ``pyspark.ml`` estimator, so it composes with
MLlib stages in a ``Pipeline`` and saves with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCols, HasOutputCols):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training deviations (0 replaced by 1)", TypeConverters.toListFloat)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale columns with the training mean and population deviation.

    A column whose deviation is 0 is scaled by 1.  Output columns default to
    the input names (values are replaced in place).
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = dataset.agg(*aggs).collect()[0]
        means = [float(row[2 * i] or 0.0) for i in range(len(cols))]
        scales = [float(row[2 * i + 1] or 0.0) or 1.0 for i in range(len(cols))]
        out = self.getOutputCols() if self.isDefined(self.outputCols) else cols
        model = PopulationScalerModel()
        model._set(inputCols=cols, outputCols=out, means=means, scales=scales)
        return model


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies (x - mean) / scale with statistics fitted by ``PopulationScaler``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        outs = self.getOutputCols()
        means = self.getOrDefault(self.means)
        scales = self.getOrDefault(self.scales)
        exprs = {
            o: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, o, m, s in zip(cols, outs, means, scales)
        }
        return dataset.withColumns(exprs)

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(
            zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales))
        )


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> PopulationScalerModel:
    """Fit a ``PopulationScaler`` on ``train`` for ``cols``."""
    return PopulationScaler(inputCols=list(cols)).fit(train)


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column, in code-point order.

    One aggregation over all columns; the result is the vocabulary, which is
    bounded by the number of categories, not by the rows.
    """
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in cols]).collect()[0]
    return {c: list(row[c] or []) for c in cols}


def one_hot_columns(vocab: dict[str, list[str]], sep: str = "_") -> list[tuple[str, str, str]]:
    """(output name, column, level) for every level of every column, in vocabulary order."""
    return [(f"{c}{sep}{v}", c, v) for c, levels in vocab.items() for v in levels]


def apply_one_hot(df: DataFrame, vocab: dict[str, list[str]], keep_inputs: bool = False) -> DataFrame:
    """One 0/1 column per known level; an unseen or null value is 0 in all of them."""
    exprs = {
        name: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
        for name, c, v in one_hot_columns(vocab)
    }
    out = df.withColumns(exprs)
    return out if keep_inputs else out.drop(*vocab.keys())


def dummy_levels(df: DataFrame, cols: Sequence[str], missing_level: str = "0") -> dict[str, list[str]]:
    """Levels of each column with ``missing_level`` first, then code-point order."""
    levels = category_levels(df, cols)
    return {
        c: ([missing_level] if missing_level in vs else []) + [v for v in vs if v != missing_level]
        for c, vs in levels.items()
    }


def apply_dummies(df: DataFrame, levels: dict[str, list[str]], sep: str = "_") -> DataFrame:
    """Drop-first dummy coding: one 0/1 column per level except the first of each column."""
    exprs = {
        f"{c}{sep}{v}": F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
        for c, vs in levels.items()
        for v in vs[1:]
    }
    return df.withColumns(exprs).drop(*levels.keys())


def dummy_level_counts(
    df: DataFrame, cols: Sequence[str], missing_level: str = "0", m_col: str | None = None
) -> DataFrame:
    """Rows per (column, level) for the drop-first dummies, with the dummy's name.

    With ``m_col`` a row of ``df`` stands for as many rows as that column says.

    One aggregation over a stacked (column, value) view; the first level of
    each column ('0' if present, else the smallest) gets no dummy.
    """
    stacked = df.select(
        (F.col(m_col) if m_col else F.lit(1)).alias("m"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])
        ).alias("s")
    ).select("m", "s.*")
    counts = stacked.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.sum("m").cast("long").alias("rows_with_level")
    )
    first = counts.groupBy("column_name").agg(
        F.min(F.struct((F.col("level") != F.lit(missing_level)).alias("k"), F.col("level"))).alias("f")
    ).select("column_name", F.col("f.level").alias("_first"))
    return (
        counts.join(first, "column_name", "inner")
        .where(F.col("level") != F.col("_first"))
        .select(
            F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("dummy"),
            "column_name",
            "level",
            "rows_with_level",
        )
    )
