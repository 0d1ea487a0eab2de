"""Reports on figures that change after they were published, against SQL over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import feed_rows, ts
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.operators.revisions import late_data_revisions
from pulseroll.reports import daily, trends
from pulseroll.reports._sql import reference_sql
from pulseroll.sources.tables import all_days

RANGE = {"first": daily.FIRST_DAY.isoformat(), "last": daily.LAST_DAY.isoformat()}


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("feed_actions", "message_actions"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def long_summary(con, where):
    rows = con.sql(reference_sql("dimension_daily", feed_source=f"(SELECT * FROM feed_actions WHERE {where})",
                                 message_source=f"(SELECT * FROM message_actions WHERE {where})", **RANGE)).fetchall()
    return {(*row[:3], name): value for row in rows for name, value in zip(schemas.METRICS, row[3:])}


def test_late_data_revisions(spark, odd):
    con = connect(odd)
    published = long_summary(con, "loaded_at < date_trunc('day', time) + INTERVAL 1 DAY")
    current = long_summary(con, "true")
    expected = set()
    for key in published.keys() | current.keys():
        before, now = published.get(key, 0), current.get(key, 0)
        if before != now:
            expected.add((*key, before, now, now - before))
    rows = [tuple(row) for row in trends.late_data_revisions(spark, odd).collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected


def test_dominant_account_effect(spark, odd):
    con, dominant = connect(odd), set()
    for table in ("feed_actions", "message_actions"):
        rows = con.sql(f"SELECT CAST(time AS DATE), user_id, count(*) FROM {table} GROUP BY ALL").fetchall()
        total = {day: sum(n for other, _, n in rows if other == day) for day, _, _ in rows}
        dominant |= {(day, user) for day, user, n in rows if user is not None and n > 0.05 * total[day]}
    listed = ", ".join(f"(DATE '{day}', {user})" for day, user in sorted(dominant))
    published = long_summary(con, "true")
    remaining = long_summary(con, f"user_id IS NULL OR (CAST(time AS DATE), user_id) NOT IN ({listed})")
    expected = {(*key, published.get(key, 0), remaining.get(key, 0)) for key in published.keys() | remaining.keys()
                if published.get(key, 0) != remaining.get(key, 0)}
    rows = [tuple(row) for row in trends.dominant_account_effect(spark, odd).collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected


def test_days_without_late_rows_are_not_revised(spark):
    feed = feed_rows(spark, [(1, "like", "2025-03-01 10:00:00", 1, 20, "iOS"), (1, "view", "2025-03-02 10:00:00", 1, 20, None)])
    messages = spark.createDataFrame([], schemas.MESSAGE_ACTIONS)
    assert late_data_revisions(all_days(feed), all_days(messages)).isEmpty()
    late = feed.withColumn("loaded_at", F.when(F.col("action") == "view", F.lit(ts("2025-03-03 00:00:00"))).otherwise(F.col("loaded_at")))
    rows = {tuple(r)[1:] for r in late_data_revisions(all_days(late), all_days(messages)).collect()}
    assert rows == {("gender", "male", "views", 0, 1, 1), ("age", "18-24", "views", 0, 1, 1)}
