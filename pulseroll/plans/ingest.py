"""Ingest of landing files: typed feed and message events, a quarantine and a ledger.

Every run takes the files that no run has taken before and only adds to what is stored: its
events go to partitions of their own, and no stored file is read beyond the days that the
new events fall on, or written again. The ledger gets one row per file, in a single file
that is written last. A run counts from then on; what a stopped run leaves behind is never
read, and the next run takes its files again.

An event that is stored already is not added again. If a copy was received earlier, the copy
is stored with ``revises`` set, and reading takes the earlier time.

Frequent runs leave many small files. :func:`compact_events` writes the days that have too many
anew, as a batch of its own, and then notes in one file which batches it replaces. Readers
go by these notes, so they find each event once at any time. Replaced files stay for readers
that have begun.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.schemas import PARTITION
from pulseroll.sinks.tables import append_one_file, rebalanced
from pulseroll.sources import landing
from pulseroll.sources.tables import read_feed_actions, read_message_actions
from pulseroll.storage import staged


def _event_table(actions: T.StructType) -> T.StructType:
    kept = [f for f in actions.fields if f.name != "loaded_at"]
    return T.StructType([*kept, T.StructField("received_at", T.TimestampType())])


FEED_EVENTS, MESSAGE_EVENTS = _event_table(schemas.FEED_ACTIONS), _event_table(schemas.MESSAGE_ACTIONS)
TABLES = {landing.FEED: FEED_EVENTS, landing.MESSAGE: MESSAGE_EVENTS}
QUARANTINE = T.StructType([
    *schemas.LANDED_EVENTS.fields[:2],
    T.StructField("payload", T.StringType(), True),
    T.StructField("reason", T.StringType(), True)])
LEDGER = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("run", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in ("lines", "invalid_lines", "new_events", "known_events", "earlier_copies")],
    T.StructField("batch", T.StringType())])

COMPACTED = T.StructType([
    T.StructField("service", T.StringType()), T.StructField(PARTITION, T.DateType()), T.StructField("batch", T.StringType()),
    T.StructField("replaced", T.ArrayType(T.StringType()))])

#: Up to so many files are told apart from the others by a broadcast list.
BROADCAST_FILES = 1_000_000


def same_event(left: str, right: str) -> Column:
    """Whether the events of two aliased tables are equal, NULLs included."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in landing.EVENT_COLUMNS])


def stored_events(feed: DataFrame, message: DataFrame, *more: str) -> DataFrame:
    """Stored feed and message events in one shape, service tagged."""
    cols = [*landing.EVENT_COLUMNS, "received_at", *more]
    f = feed.select(F.lit("feed").alias("service"), "*",
                    F.lit(None).cast("bigint").alias("reciever_id"))
    m = message.select(F.lit("message").alias("service"), "*",
                       F.lit(None).cast("bigint").alias("post_id"),
                       F.lit(None).cast("string").alias("action"))
    return f.select(*cols).unionByName(m.select(*cols))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder's rows; none if nothing was written to it yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per file taken, with the run that took it and what it brought."""
    return _read(spark, f"{root.rstrip('/')}/ledger", LEDGER)


def _finished(spark: SparkSession, root: str) -> dict[str, int]:
    """Batches of finished runs, with their numbers of revising copies."""
    sums = read_ledger(spark, root).groupBy("batch").agg(F.sum("earlier_copies"))
    return {row[0]: row[1] for row in sums.collect()}


def _parts(spark: SparkSession, root: str, service: str, batches: list[str]) -> DataFrame:
    schema = T.StructType([*TABLES[service].fields, T.StructField("revises", T.BooleanType()),
                           T.StructField(PARTITION, T.DateType()), T.StructField("batch", T.StringType())])
    events = _read(spark, f"{root.rstrip('/')}/{service}_events", schema)
    notes = _read(spark, f"{root.rstrip('/')}/compacted", COMPACTED).where(F.col("service") == service).collect()
    known = F.col("batch").isin(batches + [row["batch"] for row in notes])
    replaced = {(row[PARTITION], batch) for row in notes for batch in row["replaced"]}
    if not replaced:
        return events.where(known)
    return events.where(known & ~F.struct(PARTITION, "batch").isin(*[F.struct(F.lit(day), F.lit(batch)) for day, batch in replaced]))


def _earliest(events: DataFrame) -> DataFrame:
    """Each event once, with the earliest time that a copy was received."""
    keys = [c for c in events.columns if c not in ("received_at", "revises", "batch")]
    return events.groupBy(*keys).agg(F.min("received_at").alias("received_at"))


def read_events(spark: SparkSession, root: str, service: str) -> DataFrame:
    """The stored events of one service, with their ``event_date``."""
    batches = _finished(spark, root)
    events = _parts(spark, root, service, list(batches))
    columns = [*TABLES[service].fieldNames(), PARTITION]
    return (_earliest(events) if any(batches.values()) else events).select(*columns)


def read_all_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored events of both services in one shape."""
    return stored_events(*[read_events(spark, root, service) for service in landing.SERVICES])


def read_actions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored events as the event tables that the daily job reads."""
    feed, messages = (read_events(spark, root, service).withColumnRenamed("received_at", "loaded_at")
                      for service in landing.SERVICES)
    return read_feed_actions(spark, feed), read_message_actions(spark, messages)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All invalid lines of the files taken, with reasons."""
    schema = T.StructType([*QUARANTINE.fields, T.StructField("batch", T.StringType())])
    lines = _read(spark, f"{root.rstrip('/')}/quarantine", schema)
    return lines.where(F.col("batch").isin(list(_finished(spark, root)))).drop("batch")


def _with_stored(events: DataFrame, root: str, batches: list[str]) -> DataFrame:
    """The events with ``stored_at``, the earliest time stored for an equal event. Only
    the days of the events are read."""
    if not batches:
        return events.withColumn("stored_at", F.lit(None).cast("timestamp"))
    spark = events.sparkSession
    days = [row[0] for row in events.select(PARTITION).distinct().collect()]
    old = _earliest(stored_events(*[_parts(spark, root, service, batches).where(F.col(PARTITION).isin(days))
                                    for service in landing.SERVICES]))
    old = old.withColumnRenamed("received_at", "stored_at")
    return events.alias("n").join(old.alias("s"), same_event("n", "s"), "left").select("n.*", "stored_at")


def ingest_files(spark: SparkSession, lines: DataFrame, root: str, before: dt.datetime | None = None) -> int:
    """Take the files of ``lines`` that no earlier run has taken; returns how many.

    A file is all lines with one ``file_name`` and arrives when its first line is received.
    With ``before``, only files that arrived before it are taken. An event counts as new for
    the first file that has it, by arrival and then by name, unless it is stored already.
    """
    root = root.rstrip("/")
    lines = schemas.conform(lines, schemas.LANDED_EVENTS, "landed_events")
    ledger = read_ledger(spark, root)
    last = ledger.agg(F.max("run")).first()[0] or 0
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("arrived"), F.count("*").alias("lines"))
    if before is not None:
        files = files.where(F.col("arrived") < F.lit(before))
    files = staged(files.join(ledger.select("file_name"), "file_name", "left_anti") if last else files, "files")
    count = files.count()
    if not count:
        return 0
    chosen = F.broadcast(files) if count <= BROADCAST_FILES else files
    parsed = (landing.parse_lines(lines.join(chosen.select("file_name", "arrived"), "file_name"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    copies = parsed.where("reason IS NULL").groupBy("file_name", "arrived", *landing.EVENT_COLUMNS).agg(F.min("received_at").alias("received_at"))
    events = (copies.groupBy(*landing.EVENT_COLUMNS)
              .agg(F.min("received_at").alias("received_at"), F.min(F.struct("arrived", "file_name")).alias("first"))
              .withColumn(PARTITION, event_date("time")))
    events = _with_stored(events, root, list(_finished(spark, root)) if last else []).persist(StorageLevel.MEMORY_AND_DISK)
    batch = uuid.uuid4().hex
    known, earlier = F.col("stored_at").isNotNull(), F.col("received_at") < F.col("stored_at")

    def add(service: str) -> None:
        added = events.where((F.col("service") == service) & (~known | earlier)).withColumn("revises", known)
        names = [*TABLES[service].fieldNames(), "revises", PARTITION]
        (rebalanced(added.select(*names, F.lit(batch).alias("batch")), PARTITION)
         .write.mode("append").partitionBy(PARTITION, "batch").parquet(f"{root}/{service}_events"))

    def set_aside() -> None:
        (rebalanced(landing.quarantined_lines(parsed).withColumn("batch", F.lit(batch)))
         .write.mode("append").partitionBy("batch").parquet(f"{root}/quarantine"))

    try:
        with ThreadPoolExecutor(3) as pool:
            for done in [pool.submit(add, service) for service in landing.SERVICES] + [pool.submit(set_aside)]:
                done.result()
        zero = F.lit(0).cast("long")
        of_file = [parsed.groupBy("file_name").agg(F.count_if(F.col("reason").isNotNull()).alias("invalid_lines")),
                   copies.groupBy("file_name").agg(F.count("*").alias("events")),
                   events.groupBy("first.file_name").agg(F.count_if(~known).alias("new_events"), F.count_if(known & earlier).alias("earlier_copies"))]
        counted = reduce(lambda a, b: a.join(b, "file_name", "left"), of_file, files)
        new = F.coalesce("new_events", zero)
        taken = counted.select("file_name", F.lit(last + 1).alias("run"), "lines", "invalid_lines", new.alias("new_events"),
                               (F.coalesce("events", zero) - new).alias("known_events"), F.coalesce("earlier_copies", zero).alias("earlier_copies"),
                               F.lit(batch).alias("batch"))
        append_one_file(taken, f"{root}/ledger")
    finally:
        events.unpersist()
        parsed.unpersist()
    return count


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """Each service's stored days with their number of events, files and batches."""
    batches = list(_finished(spark, root))
    days = [_parts(spark, root, service, batches).groupBy(F.lit(service).alias("service"), PARTITION)
            .agg(F.count_if(~F.col("revises")).alias("events"), F.count_distinct("_metadata.file_path").alias("files"),
                 F.collect_set("batch").alias("batches")) for service in landing.SERVICES]
    return days[0].unionByName(days[1])


def compact_events(spark: SparkSession, root: str, events_per_file: int = 1_000_000) -> int:
    """Merge the files of stored days that have more than one and another for each
    ``events_per_file`` events; returns the number of days written anew."""
    root = root.rstrip("/")
    files = (F.lit(1) + F.floor(F.col("events") / events_per_file)).cast("int")
    wanted = stored_days(spark, root).withColumn("parts", files).where("files > parts").collect()
    batches, batch = list(_finished(spark, root)), uuid.uuid4().hex
    for service in landing.SERVICES:
        parts = {row[PARTITION]: row["parts"] for row in wanted if row["service"] == service}
        if not parts:
            continue
        sizes = F.broadcast(spark.createDataFrame(list(parts.items()), T.StructType([
            T.StructField(PARTITION, T.DateType()), T.StructField("parts", T.IntegerType())])))
        events = _earliest(_parts(spark, root, service, batches).where(F.col(PARTITION).isin(list(parts)))).join(sizes, PARTITION)
        names = [*TABLES[service].fieldNames(), F.lit(False).alias("revises"), PARTITION, F.lit(batch).alias("batch")]
        (events.repartition(PARTITION, F.pmod(F.xxhash64(*TABLES[service].fieldNames()), "parts")).select(*names)
         .write.mode("append").partitionBy(PARTITION, "batch").parquet(f"{root}/{service}_events"))
    if wanted:
        notes = [(row["service"], row[PARTITION], batch, row["batches"]) for row in wanted]
        spark.createDataFrame(notes, COMPACTED).coalesce(1).write.mode("append").parquet(f"{root}/compacted")
    return len(wanted)
