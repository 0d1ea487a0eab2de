"""The daily job, backfill, request replay and late-day reprocessing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from helpers import plain, rows_of
from pyspark.sql import functions as F

from pulseroll.operators import summaries
from pulseroll.plans import daily as job
from pulseroll.plans.activity import segment_base
from pulseroll.plans.landing import land_events, latest_loads
from pulseroll.reports import daily
from pulseroll.sinks import tables as sink
from pulseroll.sources.tables import read_run_requests
from pulseroll.storage import fresh_summary_tables


def test_run_daily_twice_leaves_one_copy(spark, small):
    feed, messages = daily.events(spark, small)
    wide, long = fresh_summary_tables(spark, "jobs")
    first = rows_of(job.run_daily(spark, feed, messages, wide, long, "2025-03-16"))
    second = rows_of(job.run_daily(spark, feed, messages, wide, long, "2025-03-16"))
    expected = rows_of(summaries.segment_daily(segment_base(feed, messages, dt.date(2025, 3, 15))))
    assert first == second == expected
    assert rows_of(sink.read(spark, wide)) == expected


def test_replay_follows_a_plain_model(spark, small):
    feed, messages = daily.events(spark, small)
    requests = read_run_requests(spark, os.path.join(small, "run_requests.parquet"))
    wide, long = fresh_summary_tables(spark, "replay_test")
    result = job.replay_run_requests(spark, feed, messages, requests, wide, long)
    # Plain model: per day, the number of stored copies after each request.
    copies: dict[dt.date, int] = {}
    ordered = sorted(requests.collect(), key=lambda r: (r["requested_at"], r["run_id"]))
    for r in ordered:
        day = r["as_of"] - dt.timedelta(days=1)
        mode = (r["mode"] or "replace_day").strip().lower()
        copies[day] = 1 if mode == "replace_day" else copies.get(day, 0) + 1
    days = sorted(copies)
    segment = summaries.segment_daily(segment_base(feed, messages, None, days=days))
    expected = Counter()
    for row in segment.collect():
        if copies[row["event_date"]]:
            expected[tuple(row)] = copies[row["event_date"]]
    got = {tuple(r)[:-1]: r["copies"] for r in result.collect()}
    assert got == dict(expected)


def test_backfill_then_rerun_changes_nothing(spark, small):
    feed, messages = daily.events(spark, small)
    wide, long = fresh_summary_tables(spark, "backfill_test")
    first = rows_of(job.backfill_days(spark, feed, messages, wide, long, "2025-03-10", "2025-03-12",
                                      days_per_pass=2))
    again = rows_of(job.backfill_days(spark, feed, messages, wide, long, "2025-03-10", "2025-03-12"))
    expected = rows_of(summaries.segment_daily(segment_base(feed, messages, "2025-03-10",
                                                            "2025-03-12")))
    assert first == again == expected
    long_rows = sink.read(spark, long).where(F.col("event_date") == dt.date(2025, 3, 11))
    assert long_rows.count() > 0


def test_reprocess_is_repeatable(spark, small):
    feed, messages = daily.events(spark, small)
    wide, long = fresh_summary_tables(spark, "reprocess_test")
    cutoff = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)
    first = rows_of(job.reprocess_late_days(spark, feed, messages, wide, long, cutoff))
    second = rows_of(job.reprocess_late_days(spark, feed, messages, wide, long, cutoff))
    assert first == second
    assert rows_of(sink.read(spark, wide)) == first


def test_late_days_are_found_from_latest_loads(spark, odd, scratch):
    feed, messages = daily.events(spark, odd)
    land_events(feed, messages, scratch)
    day = dt.date(2025, 3, 11)
    in_time = "loaded_at < TIMESTAMP '2025-03-12 00:00:00Z'"
    land_events(feed.where(in_time), messages.where(in_time), scratch, [day])
    rows = [(r["time"], r["loaded_at"]) for table in (feed, messages) for r in table.select("time", "loaded_at").collect()]
    for cutoff in (dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 20)):
        expected = {time.date() for time, loaded in map(lambda r: (plain(r[0]), plain(r[1])), rows)
                    if loaded >= max(cutoff, dt.datetime.combine(time.date() + dt.timedelta(days=1), dt.time()))}
        got = {r[0] for r in job.late_days(latest_loads(spark, scratch), cutoff.replace(tzinfo=dt.timezone.utc)).collect()}
        assert expected and got == expected - {day}


def test_small_tables_are_computed_by_many_tasks(spark):
    stored = job.in_few_files(spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id()), "test")
    assert len(stored.inputFiles()) == 1
    assert (stored.count(), stored.select("task").distinct().count()) == (100, 4)
