"""Label, band and calendar-day expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.functions.dates import event_date, in_days, report_day
from pulseroll.functions.labels import age_band, gender_label
from pulseroll.schemas import conform

AGES = [(-1, "0-17"), (17, "0-17"), (18, "18-24"), (24, "18-24"), (25, "25-30"),
        (30, "25-30"), (31, "31-45"), (45, "31-45"), (46, "46-60"), (60, "46-60"),
        (61, "60+"), (None, "60+")]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGES], "age int")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == [b for _, b in AGES]


def test_age_unknown_label(spark):
    df = spark.createDataFrame([(None,), (120,)], "age int")
    got = [r[0] for r in df.select(age_band(F.col("age"), unknown="unknown")).collect()]
    assert got == ["unknown", "60+"]


def test_gender_labels(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "g int")
    default = [r[0] for r in df.select(gender_label(F.col("g"))).collect()]
    unknown = [r[0] for r in df.select(gender_label(F.col("g"), "unknown")).collect()]
    assert default == ["male", "female", "female", "female"]
    assert unknown == ["male", "female", "unknown", "unknown"]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_event_date_ignores_session_zone(spark, session_zone):
    instants = [dt.datetime(2025, 3, 15, 0, 0, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 3, 15, 23, 59, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 3, 14, 20, 59, 59, tzinfo=dt.timezone.utc),
                dt.datetime(2025, 3, 14, 21, 0, tzinfo=dt.timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t in instants], "time timestamp")
        utc = [r[0] for r in df.select(event_date("time")).collect()]
        moscow = [r[0] for r in df.select(event_date("time", "Europe/Moscow")).collect()]
        picked = df.where(in_days("time", dt.date(2025, 3, 15))).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    d14, d15 = dt.date(2025, 3, 14), dt.date(2025, 3, 15)
    assert utc == [d15, d15, d14, d14]
    assert moscow == [d15, dt.date(2025, 3, 16), d14, d15]
    assert picked == 2


def test_report_day_is_the_day_before():
    assert report_day(dt.date(2025, 3, 16)) == dt.date(2025, 3, 15)
    assert report_day("2025-03-01") == dt.date(2025, 2, 28)


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_times_without_a_zone_are_utc(spark, session_zone):
    """Both sides of the hours that a zone skips or repeats, and a time before 1970."""
    texts = ["2025-03-09 01:59:59.5", "2025-03-09 02:30:00", "2025-11-02 01:30:00", "2025-11-02 08:30:00", "1969-07-20 20:17:40"]
    expected = [dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc).timestamp() for t in texts]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        rows = rows.select("i", F.col("t").cast("timestamp_ntz").alias("received_at"), F.col("t").cast("date").alias("day"))
        read = conform(rows, T.StructType([T.StructField("i", T.IntegerType()), T.StructField("received_at", T.TimestampType())]))
        got = [r[0] for r in read.orderBy("i").select(F.unix_micros("received_at")).collect()]
        days = conform(rows, T.StructType([T.StructField("day", T.TimestampType())])).select(F.unix_seconds("day") % 86_400)
        assert got == [int(e * 1_000_000) for e in expected]
        assert {r[0] for r in days.collect()} == {0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
