"""Profile settlement and labelling.

The default rules are those of the established daily reports: the feed's value wins
column by column; gender code 1 is 'male' and anything else, a missing code
included, is 'female'; ages fall into fixed bands where the first upper bound
that the age is below wins, and a missing age fails every comparison and lands
in the last band. Opt-in variants give missing values their own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bounds of the age bands and the band labels; the last label
# has no upper bound.
AGE_BOUNDS = (18, 25, 31, 46, 61)
AGE_LABELS = ("0-17", "18-24", "25-30", "31-45", "46-60", "60+")

MALE, FEMALE, UNKNOWN = "male", "female", "unknown"


def settle(primary: Column, fallback: Column) -> Column:
    """The primary side's value where present, else the fallback's."""
    return F.coalesce(primary, fallback)


def gender_label(code: Column, unknown: str | None = None) -> Column:
    """Gender code to label.

    With ``unknown=None`` (the default rule) 1 is 'male' and everything else is
    'female'. With a label, 0 is 'female' and any other code or NULL gets it.
    """
    if unknown is None:
        return F.when(code == 1, MALE).otherwise(FEMALE)
    return F.when(code == 1, MALE).when(code == 0, FEMALE).otherwise(unknown)


def age_band(age: Column, bounds: Sequence[int] = AGE_BOUNDS,
             labels: Sequence[str] = AGE_LABELS, unknown: str | None = None) -> Column:
    """Age in years to band label; the first bound the age is below wins.

    With ``unknown=None`` a NULL age lands in the last band.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    expr = F.when(age.isNull(), unknown) if unknown is not None else None
    for bound, label in zip(bounds, labels):
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    return expr.otherwise(labels[-1])
