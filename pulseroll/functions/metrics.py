"""Aggregate helpers for the activity metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(name: str) -> Column:
    """Sum that skips NULLs and gives 0 for a group with no values (pandas' rule)."""
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def sums_or_zero(names: Iterable[str]) -> list[Column]:
    return [sum_or_zero(n) for n in names]
