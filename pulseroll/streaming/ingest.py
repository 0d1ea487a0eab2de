"""Streaming ingest of landing lines with exactly-once, redelivery-proof output.

Each micro-batch (``foreachBatch``) parses its lines with the batch parser,
keeps one row per distinct valid event with its earliest ``received_at``, and
drops events already stored by an earlier batch, which are found by a join
with the stored events of the same event days only (a copy has the
same ``time``, hence the same day partition). Files come in the order in which they
appeared, so a copy may have been received before the stored event; it is then stored too,
and reading takes the earliest time. New events and quarantined lines
are written under partitions of their batch id, so a replayed batch overwrites
exactly what it wrote before and nothing is lost or doubled across restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.plans.ingest import FEED_EVENTS, MESSAGE_EVENTS, QUARANTINE, same_event, stored_events
from pulseroll.sinks import tables as sink
from pulseroll.sources import landing

BATCH = "ingest_batch"
EVENT_PARTS = T.StructType([T.StructField("event_date", T.DateType(), True),
                            T.StructField(BATCH, T.LongType(), True)])
QUARANTINE_PARTS = T.StructType([T.StructField(BATCH, T.LongType(), True)])


def line_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of landing-line Parquet files as they appear under ``path``."""
    reader = spark.readStream.schema(schemas.LANDED_EVENTS).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"feed": f"{root}/feed_events", "message": f"{root}/message_events",
            "quarantine": f"{root}/quarantine"}


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """All stored events in one shape, each with the earliest time that it was received."""
    p = paths(root)
    feed = sink.read_partitioned(spark, p["feed"], FEED_EVENTS, EVENT_PARTS)
    message = sink.read_partitioned(spark, p["message"], MESSAGE_EVENTS, EVENT_PARTS)
    return _earliest(stored_events(feed, message))


def _earliest(events: DataFrame) -> DataFrame:
    return events.groupBy(*landing.EVENT_COLUMNS).agg(F.min("received_at").alias("received_at"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return sink.read_partitioned(spark, paths(root)["quarantine"], QUARANTINE,
                                 QUARANTINE_PARTS).drop(BATCH)


def _stored_for(spark: SparkSession, root: str, days: list, before_batch: int) -> DataFrame:
    p = paths(root)
    parts = []
    for name, schema in (("feed", FEED_EVENTS), ("message", MESSAGE_EVENTS)):
        parts.append(sink.read_partitioned(spark, p[name], schema, EVENT_PARTS)
                     .where(F.col("event_date").isin(days) & (F.col(BATCH) < before_batch)))
    return stored_events(*parts)


def _init(spark: SparkSession, root: str) -> None:
    p = paths(root)
    for name, schema, parts in (("feed", FEED_EVENTS, EVENT_PARTS),
                                ("message", MESSAGE_EVENTS, EVENT_PARTS),
                                ("quarantine", QUARANTINE, QUARANTINE_PARTS)):
        full = T.StructType([*schema.fields, *parts.fields])
        spark.createDataFrame([], full).write.mode("append").parquet(p[name])


def ingest_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of ``lines`` into event and quarantine tables under ``root``."""
    _init(spark, root)
    p = paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = (landing.valid_events(parsed).withColumn("event_date", event_date("time"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
            days = sorted(r["event_date"] for r in valid.select("event_date").distinct().collect())
            if days:
                seen = _earliest(_stored_for(spark, root, days, batch_id)).alias("s")
                earlier = F.col("s.received_at").isNull() | (F.col("n.received_at") < F.col("s.received_at"))
                new = (valid.alias("n").join(seen, same_event("n", "s"), "left").where(earlier).select("n.*")
                       .withColumn(BATCH, F.lit(batch_id).cast("long")))
                for name, shape in (("feed", landing.feed_events),
                                    ("message", landing.message_events)):
                    out = shape(new).withColumn("event_date", event_date("time")).withColumn(
                        BATCH, F.lit(batch_id).cast("long"))
                    sink.write_partitioned(out, p[name], ["event_date", BATCH])
            valid.unpersist()
            quarantined = landing.quarantined_lines(parsed).withColumn(
                BATCH, F.lit(batch_id).cast("long"))
            sink.write_partitioned(quarantined, p["quarantine"], BATCH)
        finally:
            parsed.unpersist()

    writer = (lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
