"""Distributed row numbering.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned by the ordering key, each partition's size is
counted (one small row per partition), and a row's position is its rank within
its partition plus the sizes of all earlier partitions. Every stage stays
parallel, and only the per-partition counts are ever gathered. The partitioned
rows are stored once: range bounds come from a sample, so computing them again
could cut the rows elsewhere than they were counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseroll.storage import staged


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``name`` column following ``order_by`` (ascending).

    ``order_by`` should be a unique key, so that positions are deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [F.col(c) for c in order_by]
    ranged = staged(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()),
                    "ordered")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
