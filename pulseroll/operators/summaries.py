"""Wide and long daily summaries.

Both summaries are derived from one *segment base*: the per-user activity rows
summed by (event_date, gender, os, age) with NULL os kept as a group. The base
is tiny (at most days x genders x OS values x age bands rows), so the expensive
per-user table is aggregated exactly once, with map-side partial aggregation,
and every summary after it is a small second stage.

* The wide summary drops the NULL-os groups of the base.
* Each long block sums the base by one dimension, dropping NULL values of that
  dimension only, so a NULL os still counts under gender and age. The three
  blocks are computed in a single pass through ``unpivot`` (one Expand).

Metrics are integer sums, so summing the base again equals summing the per-user
rows directly; NULL metrics count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.metrics import sums_or_zero
from pulseroll.operators.ordering import with_position

_METRICS = list(schemas.METRICS)


def segment_base(activity: DataFrame) -> DataFrame:
    """Sum the per-user rows by day and all dimensions, NULL os kept as a group."""
    return activity.groupBy("event_date", *schemas.DIMS).agg(*sums_or_zero(_METRICS))


def segment_daily(base: DataFrame) -> DataFrame:
    """Wide summary: one row per day x gender x os x age band, NULL os left out."""
    return (
        base.where(F.col("os").isNotNull())
        .groupBy(*schemas.SEGMENT_KEY)
        .agg(*sums_or_zero(_METRICS))
        .select(*schemas.SEGMENT_DAILY.fieldNames())
    )


def summary_by_dimension(base: DataFrame, dim: str) -> DataFrame:
    """Long summary of one dimension: metric is its name, metric_value its value."""
    if dim not in schemas.DIMS:
        raise ValueError(f"unknown dimension {dim!r}")
    return (
        base.where(F.col(dim).isNotNull())
        .groupBy("event_date", F.col(dim).alias("metric_value"))
        .agg(*sums_or_zero(_METRICS))
        .select("event_date", F.lit(dim).alias("metric"), "metric_value", *_METRICS)
    )


def dimension_daily(base: DataFrame, dims: Sequence[str] = schemas.DIMS) -> DataFrame:
    """Long summary: the blocks of ``dims`` stacked, with no grand total.

    Equivalent to ``GROUPING SETS ((event_date, gender), (event_date, os),
    (event_date, age))`` with NULL values dropped per set.
    """
    long = base.unpivot(["event_date", *_METRICS], list(dims), "metric", "metric_value")
    return (
        long.where(F.col("metric_value").isNotNull())
        .groupBy(*schemas.DIMENSION_KEY)
        .agg(*sums_or_zero(_METRICS))
        .select(*schemas.DIMENSION_DAILY.fieldNames())
    )


def dimension_daily_ordered(long: DataFrame, dims: Sequence[str] = schemas.DIMS) -> DataFrame:
    """The long summary in display order with a 1-based ``position``.

    Blocks come in the order of ``dims``; within a block rows are ordered by day
    and then ``metric_value`` by Unicode code point.
    """
    block = F.array_position(F.array(*[F.lit(d) for d in dims]), F.col("metric"))
    keyed = long.withColumn("_block", block)
    ordered = with_position(keyed, ["event_date", "_block", "metric_value"], "position")
    return ordered.drop("_block")
