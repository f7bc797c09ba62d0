"""Scalar column expressions: labels, day arithmetic, ratios and decision rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last course day (inclusive) that counts as "the first four weeks".
EARLY_CUTOFF_DAY = 28
# Day used as the end of an enrolment that was never cancelled.
OPEN_END_DAY = 1000
# Added to the active-day count so a student without active days gets density 0.
DENSITY_EPSILON = 1e-5


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_fail(final_result: Column | str = "final_result") -> Column:
    """1 when the final result is exactly 'Fail'; withdrawn, other and null give 0."""
    return F.when(_c(final_result) == "Fail", 1).otherwise(0).cast("int")


def label_at_risk(final_result: Column | str = "final_result") -> Column:
    """1 when the final result is 'Fail' or 'Withdrawn'; anything else gives 0."""
    return F.when(_c(final_result).isin("Fail", "Withdrawn"), 1).otherwise(0).cast("int")


def registration_days(
    date_registration: Column | str = "date_registration",
    date_unregistration: Column | str = "date_unregistration",
    open_end: int = OPEN_END_DAY,
) -> Column:
    """Enrolment length; an enrolment never cancelled ends on ``open_end``."""
    return (F.coalesce(_c(date_unregistration), F.lit(open_end)) - _c(date_registration)).cast(
        "int"
    )


def has_withdrawn(date_unregistration: Column | str = "date_unregistration") -> Column:
    """1 when the enrolment carries an unregistration day."""
    return _c(date_unregistration).isNotNull().cast("int")


def click_density(total: Column | str, active_days: Column | str) -> Column:
    """Clicks per active day, with a small epsilon so zero days give zero density."""
    return _c(total).cast("double") / (_c(active_days).cast("double") + F.lit(DENSITY_EPSILON))


def at_or_above(p: Column | str, threshold: float | Column) -> Column:
    """Inclusive threshold rule: predict 1 when p >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (_c(p) >= t).cast("int")


def argmax_binary(p: Column | str) -> Column:
    """Two-class argmax on the class-1 probability; a tie at 0.5 predicts 0."""
    return (_c(p) > F.lit(0.5)).cast("int")
