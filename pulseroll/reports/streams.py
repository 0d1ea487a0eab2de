"""Streaming reports: each runs a streaming query over the source folder's files
until everything available is processed, then returns the maintained table.

A table may be a single file or a folder of files. New files added to a folder
keep the tables current when the query runs with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseroll import schemas
from pulseroll.sinks import tables as sink
from pulseroll.sinks.tables import TableSpec
from pulseroll.storage import fresh_database, fresh_location
from pulseroll.streaming import daily as streaming
from pulseroll.streaming import ingest as stream_ingest


FILES_PER_BATCH = 1000


def _files(spark: SparkSession, source_dir: str, table: str) -> dict[str, str | int | None]:
    """Where a table's files are: in its own folder, or one named file among others."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{table}.parquet")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    place = ({"path": path.toString(), "glob": None} if system.getFileStatus(path).isDirectory()
             else {"path": source_dir, "glob": f"{table}.parquet"})
    return {**place, "max_files_per_trigger": FILES_PER_BATCH}


def _run(spark: SparkSession, source_dir: str, label: str, services: tuple[str, ...],
         table_name: str, schema: StructType, maintained: Callable[[TableSpec], streaming.Maintained]) -> DataFrame:
    db = fresh_database(spark, label)
    table = TableSpec(f"{db}.{table_name}", schema)
    streams = {s: streaming.event_stream(spark, service=s, **_files(spark, source_dir, f"{s}_actions"))
               for s in services}
    query = streaming.maintain(spark, streams, fresh_location(spark, f"{label}_sums"), [maintained(table)],
                               fresh_location(spark, f"{label}_checkpoint"))
    query.awaitTermination()
    return sink.read(spark, table)


def stream_feed_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user daily likes and views maintained from the feed event stream."""
    return _run(spark, source_dir, "stream_feed", ("feed",), "feed_user_daily",
                schemas.FEED_USER_DAILY, streaming.maintained_feed_users)


def stream_message_user_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user daily messenger metrics maintained from the message event stream."""
    return _run(spark, source_dir, "stream_message", ("message",), "message_user_daily",
                schemas.MESSAGE_USER_DAILY, streaming.maintained_message_users)


def stream_segment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide summary of every day maintained from both event streams."""
    return _run(spark, source_dir, "stream_segment", ("feed", "message"), "segment_daily",
                schemas.SEGMENT_DAILY, streaming.maintained_segments)


def stream_dimension_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long summary of every day maintained from both event streams."""
    return _run(spark, source_dir, "stream_dimension", ("feed", "message"), "dimension_daily",
                schemas.DIMENSION_DAILY, streaming.maintained_dimensions)


def stream_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arrival counts per service and day maintained from both event streams."""
    df = _run(spark, source_dir, "stream_late", ("feed", "message"), "late_arrivals",
              streaming.LATE_ARRIVALS, streaming.maintained_late_arrivals)
    return df.select("service", "event_date", "rows", "late_rows", "max_lateness_seconds")


def stream_ingest_landed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing lines parsed continuously into distinct valid events."""
    root = fresh_location(spark, "stream_ingest")
    lines = stream_ingest.line_stream(spark, **_files(spark, source_dir, "landed_events"))
    query = stream_ingest.ingest_stream(spark, lines, root,
                                        fresh_location(spark, "stream_ingest_checkpoint"))
    query.awaitTermination()
    return stream_ingest.read_events(spark, root)
