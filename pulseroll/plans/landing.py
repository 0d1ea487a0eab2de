"""Landing the event tables partitioned by UTC event date.

Daily runs that read a landed table prune to their day's partition instead of
relying on row-group statistics. The first landing keeps every row: repeats,
NULLs and far-off dates included. Later ones name the days that they replace.

Beside each table lies a small one with the time at which the last row of each day was
loaded. It tells which days have got late rows, without reading any events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.sinks.tables import append_one_file, read_partitioned, rebalanced, write_partitioned
from pulseroll.sources.tables import on_days

SERVICES = {"feed": schemas.FEED_ACTIONS, "message": schemas.MESSAGE_ACTIONS}


def landed_path(root: str, service: str) -> str:
    return f"{root.rstrip('/')}/{service}_actions"


def _note_latest(spark: SparkSession, root: str, service: str, days: list[dt.date] | None) -> None:
    """Add the landed days' latest ``loaded_at``; a day landed again gets a newer entry."""
    rows = read_landed(spark, root, service)
    if days is not None:
        rows = rows.where(F.col("event_date").isin(days))
    latest = rows.groupBy("event_date").agg(F.max("loaded_at").alias("latest"), F.current_timestamp().alias("noted"))
    append_one_file(latest, f"{root.rstrip('/')}/{service}_latest")


def latest_loads(spark: SparkSession, root: str) -> DataFrame:
    """When the last row of each day and service was loaded."""
    out = [spark.read.parquet(f"{root.rstrip('/')}/{service}_latest").groupBy("event_date")
           .agg(F.max_by("latest", "noted").alias("loaded_at")).select(F.lit(service).alias("service"), "event_date", "loaded_at")
           for service in SERVICES]
    return out[0].unionByName(out[1])


def land_by_user(events: DataFrame, table: str, service: str, buckets: int = 64) -> None:
    """Write one event table as the catalog table ``table``, by day and in ``buckets`` by user.

    Sums per user over such a table need no exchange of events. All events of a user's day
    are in one file, which one task reads, so choose :func:`land` where single accounts make
    much of a day's events.
    """
    conformed = schemas.conform(events, SERVICES[service], f"{service}_actions")
    (conformed.withColumn("event_date", event_date("time")).repartition(buckets, "user_id")
     .write.partitionBy("event_date").bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(table))


def land(events: DataFrame, root: str, service: str, days: Iterable[dt.date] | None = None
         ) -> None:
    """Write one event table under ``root`` partitioned by its UTC ``event_date``.

    With ``days``, exactly these days are replaced by all rows that ``events`` has for
    them, so ``events`` must be the complete table and not only its late rows; a day
    without rows becomes empty. Without ``days`` every row is landed, which fails if
    the table has been landed before.
    """
    conformed = schemas.conform(events, SERVICES[service], f"{service}_actions")
    path = landed_path(root, service)
    if days is None:
        rows = conformed.withColumn("event_date", event_date("time"))
        rebalanced(rows, "event_date").write.partitionBy("event_date").parquet(path)
        _note_latest(events.sparkSession, root, service, None)
        return
    days = sorted(set(days))
    rows = on_days(conformed, days)
    write_partitioned(rows, path)
    filled = {r[0] for r in rows.select("event_date").distinct().collect()}
    emptied = (read_landed(events.sparkSession, root, service).select("event_date")
               .where(F.col("event_date").isin([d for d in days if d not in filled])).distinct().collect())
    for row in emptied:
        (rows.limit(0).drop("event_date").write.mode("overwrite")
         .parquet(f"{path}/event_date={row['event_date'].isoformat()}"))
    _note_latest(events.sparkSession, root, service, days)


def land_events(feed: DataFrame, messages: DataFrame, root: str,
                days: Iterable[dt.date] | None = None) -> None:
    """Land both event tables; see :func:`land`."""
    days = None if days is None else list(days)
    land(feed, root, "feed", days)
    land(messages, root, "message", days)


def read_landed(spark: SparkSession, root: str, service: str) -> DataFrame:
    """A landed event table, with its ``event_date`` partition column."""
    return read_partitioned(spark, landed_path(root, service), SERVICES[service])


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per service and event date."""
    out = [read_landed(spark, root, s).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
           .select(F.lit(s).alias("service"), "event_date", "rows") for s in SERVICES]
    return out[0].unionByName(out[1])
