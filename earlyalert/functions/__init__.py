"""Column expressions shared by the plans."""

from earlyalert.functions.columns import (
    EARLY_CUTOFF_DAY,
    OPEN_END_DAY,
    argmax_binary,
    at_or_above,
    click_density,
    has_withdrawn,
    label_at_risk,
    label_fail,
    registration_days,
)
from earlyalert.functions.random import uniform01

__all__ = [
    "EARLY_CUTOFF_DAY",
    "OPEN_END_DAY",
    "argmax_binary",
    "at_or_above",
    "click_density",
    "has_withdrawn",
    "label_at_risk",
    "label_fail",
    "registration_days",
    "uniform01",
]
