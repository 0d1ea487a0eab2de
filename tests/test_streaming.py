"""Streaming maintenance: many batches, late rows and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os

from helpers import feed_rows, plain, rows_of, ts
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseroll.operators import activity, quality, summaries
from pulseroll.reports import daily
from pulseroll.sinks import tables as sink
from pulseroll.sinks.tables import TableSpec
from pulseroll.sources.tables import all_days
from pulseroll.storage import fresh_database, fresh_location
from pulseroll.streaming import daily as streaming
from pulseroll.streaming import ingest as stream_ingest
from pulseroll.reports import landing as landing_reports
from pulseroll import schemas


def _split_by_loaded_at(df, folder, parts):
    """Write ``df`` as ``parts`` files in loaded_at order, returning their folders.

    The ordering window runs in one task; it is used on small test tables only.
    """
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _staged_copy(spark, src, dest):
    """Move each pre-written part under the streamed folder, one file at a time."""
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dest, f"{os.path.basename(src)}-{name}"))


def test_segment_stream_with_restart_equals_batch(spark, odd):
    feed, messages = daily.events(spark, odd)
    staging = fresh_location(spark, "stream_stage")
    feed_parts = _split_by_loaded_at(feed, os.path.join(staging, "feed"), 3)
    msg_parts = _split_by_loaded_at(messages, os.path.join(staging, "message"), 3)
    feed_in = os.path.join(staging, "feed_in")
    msg_in = os.path.join(staging, "message_in")
    os.makedirs(feed_in)
    os.makedirs(msg_in)
    db = fresh_database(spark, "stream_test")
    table = TableSpec(f"{db}.segment_daily", schemas.SEGMENT_DAILY)
    users = TableSpec(f"{db}.message_user_daily", schemas.MESSAGE_USER_DAILY)
    landing, checkpoint = fresh_location(spark, "sums"), fresh_location(spark, "ckpt")

    def run():
        streams = {"feed": streaming.event_stream(spark, feed_in, "feed"),
                   "message": streaming.event_stream(spark, msg_in, "message")}
        q = streaming.maintain(spark, streams, landing,
                               [streaming.maintained_segments(table), streaming.maintained_message_users(users)],
                               checkpoint)
        q.awaitTermination()

    for part in (0, 1):
        _staged_copy(spark, feed_parts[part], feed_in)
        _staged_copy(spark, msg_parts[part], msg_in)
    run()
    _staged_copy(spark, feed_parts[2], feed_in)
    _staged_copy(spark, msg_parts[2], msg_in)
    run()
    run()
    f, m = all_days(feed), all_days(messages)
    base = summaries.segment_base(activity.user_activity_daily(
        activity.feed_user_daily(f), activity.message_user_daily(m)))
    assert rows_of(sink.read(spark, table)) == rows_of(summaries.segment_daily(base))
    assert rows_of(sink.read(spark, users)) == rows_of(activity.message_user_daily(m))


def test_replayed_batch_counts_once(spark, scratch):
    """Made-up events in two batches; the second is stopped after its sums were stored."""
    day = "2025-03-01 10:00:00"
    kind = streaming._Versions(spark, scratch, streaming.FEED_SUMS)
    first, second = (feed_rows(spark, rows).withColumn("service", F.lit("feed")).withColumn("event_date", F.to_date(F.lit("2025-03-01")))
                     for rows in ([(1, "like", day, 1, 20, "iOS")] * 2, [(1, "like", day, 1, 20, "iOS"), (2, "view", day, 0, 30, None)]))
    days = [dt.date(2025, 3, 1)]
    kind.add(first, days, 0)
    kind.add(second, days, 1)
    for versions in (kind, streaming._Versions(spark, scratch, streaming.FEED_SUMS)):
        got = {(r["user_id"], r["likes"], r["views"]) for r in versions.add(second, days, 1).collect()}
        assert got == {(1, 3, 0), (2, 0, 1)}
    kind.add(second, days, 2)
    kind.add(first, days, 3)
    assert sorted(os.listdir(f"{scratch}/feed_sums/event_date=2025-03-01")) == ["ingest_batch=2", "ingest_batch=3"]


def test_late_arrivals_stream_equals_batch(spark, small):
    df = streaming_report(spark, small)
    feed, messages = daily.events(spark, small)
    assert rows_of(df) == rows_of(quality.late_arrivals_by_day(feed, messages))


def streaming_report(spark, folder):
    from pulseroll.reports import streams
    return streams.stream_late_arrivals(spark, folder)


def test_ingest_stream_in_batches_equals_batch_ingest(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "landed_events.parquet"))
    staging = fresh_location(spark, "ingest_stage")
    parts = _split_by_loaded_at(lines.withColumnRenamed("received_at", "loaded_at"),
                                os.path.join(staging, "lines"), 3)
    folder = os.path.join(staging, "in")
    os.makedirs(folder)
    root, checkpoint = fresh_location(spark, "ingest_root"), fresh_location(spark, "ckpt")

    def run():
        stream = spark.readStream.schema(
            schemas.T.StructType([*[f for f in schemas.LANDED_EVENTS.fields
                                    if f.name != "received_at"],
                                  schemas.T.StructField("loaded_at", schemas.T.TimestampType())])
        ).option("maxFilesPerTrigger", 1).parquet(folder).withColumnRenamed("loaded_at",
                                                                             "received_at")
        stream_ingest.ingest_stream(spark, stream, root, checkpoint).awaitTermination()

    _staged_copy(spark, parts[0], folder)
    run()
    _staged_copy(spark, parts[1], folder)
    _staged_copy(spark, parts[2], folder)
    run()
    expected = landing_reports.ingest_landed_events(spark, odd)
    assert rows_of(stream_ingest.read_events(spark, root)) == rows_of(expected)
    quarantined = stream_ingest.read_quarantine(spark, root)
    batch_q = landing_reports.quarantine_landed_events(spark, odd)
    assert rows_of(quarantined) == rows_of(batch_q)


def test_copy_received_earlier_comes_later(spark, scratch):
    """A made-up event in two files; the one that appears second was received first."""
    folder, payload = os.path.join(scratch, "in"), '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00"}'
    for name, received in (("a", "2025-03-05 00:00:00"), ("b", "2025-03-02 00:00:00"), ("c", "2025-03-04 00:00:00")):
        line = spark.createDataFrame([(name, 1, ts(received), payload)], schemas.LANDED_EVENTS)
        line.coalesce(1).write.mode("append").parquet(folder)
        lines = stream_ingest.line_stream(spark, folder)
        stream_ingest.ingest_stream(spark, lines, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    (event,) = stream_ingest.read_events(spark, f"{scratch}/out").collect()
    assert plain(event["received_at"]) == plain(ts("2025-03-02 00:00:00"))


def test_tables_stored_as_folders(spark, small, scratch):
    """A folder of several files gives the rows that the single file gives."""
    from pulseroll.reports import streams

    for table in ("feed_actions", "message_actions", "landed_events"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for report in (streams.stream_feed_user_daily, streams.stream_late_arrivals, streams.stream_ingest_landed_events):
        one, several = report(spark, small), report(spark, scratch)
        assert one.count() > 0 and one.exceptAll(several).isEmpty()
        assert one.count() == several.count()
