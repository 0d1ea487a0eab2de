"""Output tables: create, append, replace a day, replace several days."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.operators.ordering import with_position
from pulseroll.sinks import tables as sink
from pulseroll.storage import fresh_summary_tables

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def wide_rows(spark, rows):
    full = [(d, g, "iOS", "0-17", *([n] * 6)) for d, g, n in rows]
    return spark.createDataFrame(full, schemas.SEGMENT_DAILY)


@pytest.fixture
def wide(spark):
    table, _ = fresh_summary_tables(spark, "sinks")
    sink.create_if_missing(spark, table)
    return table


def stored(spark, table):
    return sorted((r["event_date"], r["gender"], r["likes"]) for r in sink.read(spark, table).collect())


def test_create_twice_keeps_rows_and_schema(spark, wide):
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 1)]))
    sink.create_if_missing(spark, wide)
    assert stored(spark, wide) == [(D1, "male", 1)]
    assert sink.read(spark, wide).columns == schemas.SEGMENT_DAILY.fieldNames()


def test_append_twice_doubles(spark, wide):
    rows = wide_rows(spark, [(D1, "male", 1)])
    sink.append(spark, wide, rows)
    sink.append(spark, wide, rows)
    assert [r["copies"] for r in sink.copies(sink.read(spark, wide)).collect()] == [2]


def test_replace_day_is_idempotent_and_local(spark, wide):
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 1), (D2, "male", 1), (D2, "male", 1)]))
    fresh = wide_rows(spark, [(D2, "female", 5)])
    sink.replace_day(spark, wide, fresh, D2)
    sink.replace_day(spark, wide, fresh, D2)
    assert stored(spark, wide) == [(D1, "male", 1), (D2, "female", 5)]


def test_replace_with_empty_day_clears_it(spark, wide):
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 1), (D2, "male", 2)]))
    sink.replace_day(spark, wide, wide_rows(spark, []), D2)
    assert stored(spark, wide) == [(D1, "male", 1)]


def test_replace_days_writes_and_clears(spark, wide):
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 1), (D2, "male", 2), (D3, "male", 3)]))
    sink.replace_days(spark, wide, wide_rows(spark, [(D1, "female", 7), (D3, "female", 9)]),
                      [D1, D2])
    assert stored(spark, wide) == [(D1, "female", 7), (D3, "male", 3)]


def test_reader_finds_the_old_or_the_new_day(spark, wide):
    """Days are replaced over and over, two at a time, while the table is read."""
    sink.replace_days(spark, wide, wide_rows(spark, [(d, g, 0) for d in (D1, D2) for g in ("male", "female")]), [D1, D2])

    def load(day):
        for n in range(1, 5):
            sink.replace_day(spark, wide, wide_rows(spark, [(day, g, n) for g in ("male", "female")]), day)

    with ThreadPoolExecutor(2) as pool:
        loads = [pool.submit(load, day) for day in (D1, D2)]
        while not all(one.done() for one in loads):
            seen = sink.read(spark, wide).groupBy("event_date").agg(F.min("likes"), F.max("likes"), F.count("*")).collect()
            assert len(seen) == 2 and all(low == high and rows == 2 for _, low, high, rows in seen)
        for one in loads:
            one.result()
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 9)]))
    assert stored(spark, wide) == [(D1, "female", 4), (D1, "male", 4), (D1, "male", 9), (D2, "female", 4), (D2, "male", 4)]


def test_null_values_are_refused(spark, wide):
    bad = wide_rows(spark, [(D1, "male", 1)]).withColumn("os", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        sink.append(spark, wide, bad)
    assert stored(spark, wide) == []


def test_replace_days_needs_no_session_setting(spark, wide, monkeypatch):
    """Several days are replaced while the session is set to clear whole tables, and the
    setting is left alone."""
    key = "spark.sql.sources.partitionOverwriteMode"
    sink.append(spark, wide, wide_rows(spark, [(D1, "male", 1), (D2, "male", 2), (D3, "male", 3)]))
    monkeypatch.setattr(type(spark.conf), "set", lambda *_: pytest.fail("a setting was changed"))
    before = spark.conf.get(key)
    sink.replace_days(spark, wide, wide_rows(spark, [(D1, "female", 7), (D2, "female", 8)]), [D1, D2])
    assert stored(spark, wide) == [(D1, "female", 7), (D2, "female", 8), (D3, "male", 3)]
    assert spark.conf.get(key) == before == "STATIC"


def test_positions_have_no_gaps(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("key"), F.uuid().alias("other"))
    got = with_position(rows, ["key"], partitions=8)
    ranks = got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(ranks) == (1, 1_000_000, 1_000_000)
    pairs = got.where("position % 100000 = 0").orderBy("position").collect()
    keys = sorted(i * 7919 % 1_000_003 for i in range(1_000_000))
    assert [r["key"] for r in pairs] == [keys[r["position"] - 1] for r in pairs]


def test_one_file_is_computed_by_many_tasks(spark, scratch):
    rows = spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id())
    sink.append_one_file(rows, scratch)
    stored = spark.read.parquet(scratch)
    assert len(stored.inputFiles()) == 1
    assert stored.count() == 100
    assert stored.select("task").distinct().count() == 4
