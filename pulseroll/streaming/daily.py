"""Keeping daily tables current as events stream in (Structured Streaming).

The exact daily metrics need distinct counts and joins between aggregates, and no late row
may be dropped, which Spark's streaming state cannot express without watermarks. So the
state is kept in tables of sums that can be added up (:class:`Sums`): likes and views per
user and profile, messages per sender, profile and recipient, late rows per day. Each
micro-batch is handled in ``foreachBatch``:

1. The batch's events are summed, and added to the sums stored for their days.
2. The result is stored as a version of its own, named by the batch. A batch that is
   replayed after a stop starts from the same earlier versions, so it counts once.
3. Each maintained table is computed for those days from the sums, and the days are
   replaced in it.

No event is read twice, and no stored sums of other days are read. The tables equal the
batch results over all events, whatever the number of batches, the order of late rows, or
restarts. Events without a ``time`` belong to no day and are left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.operators import activity, quality, summaries
from pulseroll.sinks import tables as sink
from pulseroll.sinks.tables import TableSpec

SERVICES = {"feed": schemas.FEED_ACTIONS, "message": schemas.MESSAGE_ACTIONS}
BATCH = "ingest_batch"
VERSION = T.StructType([T.StructField("event_date", T.DateType(), True),
                        T.StructField(BATCH, T.LongType(), True)])


@dataclass(frozen=True)
class Sums:
    """Sums of events that add up: rows with equal keys are merged by adding ``added`` and
    taking the largest of ``largest``. ``of`` computes them from events of both services,
    which carry ``service`` and ``event_date``."""

    name: str
    of: Callable[[DataFrame], DataFrame]
    added: tuple[str, ...]
    largest: tuple[str, ...] = ()

    def merged(self, sums: DataFrame) -> DataFrame:
        keys = [c for c in sums.columns if c not in self.added + self.largest]
        return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.added],
                                       *[F.max(c).alias(c) for c in self.largest])


FEED_SUMS = Sums("feed_sums", lambda events: activity.feed_user_daily(events.where("service = 'feed'")), schemas.FEED_METRICS)
MESSAGE_SUMS = Sums("message_sums", lambda events: activity.message_pairs_daily(events.where("service = 'message'")), ("messages",))
LATE_SUMS = Sums("late_sums", lambda events: quality.late_arrivals(events, F.col("service")), ("rows", "late_rows"),
                 ("max_lateness_seconds",))


@dataclass(frozen=True)
class Maintained:
    """A maintained table, the sums it needs, and how to compute its rows from them."""

    table: TableSpec
    needs: tuple[Sums, ...]
    refresh: Callable[..., DataFrame]


def event_stream(spark: SparkSession, path: str, service: str, glob: str | None = None,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of one event table's Parquet files as they appear under ``path``."""
    reader = spark.readStream.schema(SERVICES[service]).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


class _Versions:
    """The stored sums of one kind, with one version per day and batch."""

    def __init__(self, spark: SparkSession, root: str, kind: Sums) -> None:
        self.spark, self.kind, self.path = spark, kind, f"{root.rstrip('/')}/{kind.name}"
        self.made: set[tuple[dt.date, int]] = set()

    def _place(self, day: dt.date, batch_id: int):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/event_date={day.isoformat()}/{BATCH}={batch_id}")

    def add(self, events: DataFrame, days: list[dt.date], batch_id: int) -> DataFrame:
        """Add the batch's events to the sums of their days; returns the new sums."""
        new = self.kind.of(events)
        fields = [f for f in new.schema.fields if f.name != schemas.PARTITION]
        new.limit(0).withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(schemas.PARTITION, BATCH).parquet(self.path)
        stored = sink.read_partitioned(self.spark, self.path, T.StructType(fields), VERSION)
        earlier = stored.where(F.col(schemas.PARTITION).isin(days) & (F.col(BATCH) < batch_id))
        versions = sorted((row[0], row[1]) for row in earlier.select(schemas.PARTITION, BATCH).distinct().collect())
        latest = dict(versions)
        # The batches before this one are finished, so of their versions only the latest is needed.
        for day, version in versions:
            if version != latest[day] and (day, version) in self.made:
                old = self._place(day, version)
                old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
                self.made.discard((day, version))
        if latest:
            chosen = F.struct(schemas.PARTITION, BATCH).isin(*[F.struct(F.lit(day), F.lit(version).cast("long")) for day, version in latest.items()])
            new = new.unionByName(earlier.where(F.col(BATCH).isin(list(set(latest.values()))) & chosen).drop(BATCH))
        version = self.kind.merged(new).withColumn(BATCH, F.lit(batch_id).cast("long"))
        sink.write_partitioned(version, self.path, [schemas.PARTITION, BATCH])
        self.made |= {(day, batch_id) for day in days}
        stored = sink.read_partitioned(self.spark, self.path, T.StructType(fields), VERSION)
        return stored.where(F.col(schemas.PARTITION).isin(days) & (F.col(BATCH) == batch_id)).drop(BATCH)


def _union_shape(streams: dict[str, DataFrame]) -> DataFrame:
    """Both services' rows in one shape, tagged by ``service``."""
    names: list[str] = []
    for schema in SERVICES.values():
        names += [f.name for f in schema.fields if f.name not in names]
    types = {f.name: f.dataType for s in SERVICES.values() for f in s.fields}
    out = None
    for service, df in streams.items():
        have = set(df.columns)
        shaped = df.select(F.lit(service).alias("service"),
                           *[F.col(n) if n in have else F.lit(None).cast(types[n]).alias(n)
                             for n in names])
        out = shaped if out is None else out.unionByName(shaped)
    return out


def maintain(spark: SparkSession, streams: dict[str, DataFrame], state: str,
             outputs: list[Maintained], checkpoint: str, available_now: bool = True,
             processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming query that keeps ``outputs`` current, with its sums in ``state``."""
    for m in outputs:
        sink.create_if_missing(spark, m.table)
    stored = {kind.name: _Versions(spark, state, kind) for m in outputs for kind in m.needs}

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = (batch.where(F.col("time").isNotNull()).withColumn("event_date", event_date("time"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            days = sorted(r["event_date"] for r in events.select("event_date").distinct().collect())
            if not days:
                return
            sums = {name: versions.add(events, days, batch_id) for name, versions in stored.items()}
        finally:
            events.unpersist()
        for m in outputs:
            sink.replace_days(spark, m.table, m.refresh(*[sums[kind.name] for kind in m.needs]), days)

    writer = (_union_shape(streams).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


LATE_ARRIVALS = T.StructType([
    T.StructField("service", T.StringType(), False),
    T.StructField("event_date", T.DateType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("late_rows", T.LongType(), False),
    T.StructField("max_lateness_seconds", T.LongType(), True),
])


def _base(feed: DataFrame, pairs: DataFrame) -> DataFrame:
    return summaries.segment_base(activity.user_activity_daily(feed, activity.message_user_daily_of_pairs(pairs)))


def maintained_feed_users(table: TableSpec) -> Maintained:
    """Likes and views per user and profile."""
    return Maintained(table, (FEED_SUMS,), lambda feed: feed)


def maintained_message_users(table: TableSpec) -> Maintained:
    """Messenger metrics of users who both sent and received."""
    return Maintained(table, (MESSAGE_SUMS,), activity.message_user_daily_of_pairs)


def maintained_segments(table: TableSpec) -> Maintained:
    """The wide summary."""
    return Maintained(table, (FEED_SUMS, MESSAGE_SUMS), lambda feed, pairs: summaries.segment_daily(_base(feed, pairs)))


def maintained_dimensions(table: TableSpec) -> Maintained:
    """The long summary."""
    return Maintained(table, (FEED_SUMS, MESSAGE_SUMS), lambda feed, pairs: summaries.dimension_daily(_base(feed, pairs)))


def maintained_late_arrivals(table: TableSpec) -> Maintained:
    """Late rows per service and day."""
    return Maintained(table, (LATE_SUMS,), lambda late: late)
