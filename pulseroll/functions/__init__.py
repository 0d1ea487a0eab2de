"""Column expressions: calendar days, profile labels and metric aggregates."""

from pulseroll.functions.dates import (day_start, days_between, event_date, in_days,
                                       report_day, seconds_after_day_end)
from pulseroll.functions.labels import AGE_BOUNDS, AGE_LABELS, age_band, gender_label, settle
from pulseroll.functions.metrics import sum_or_zero, sums_or_zero

__all__ = [
    "AGE_BOUNDS", "AGE_LABELS", "age_band", "day_start", "days_between", "event_date",
    "gender_label", "in_days", "report_day", "seconds_after_day_end", "settle",
    "sum_or_zero", "sums_or_zero",
]
