"""Scratch tables: what they leave on disk."""

import os
import time

from pyspark.sql import functions as F

from pulseroll.storage import discard, staged


def shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in manager.getAllFiles().mkString("\n").split("\n") if os.path.basename(name).startswith("shuffle_")}


def test_staged_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    table = staged(counts, "counts")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, counts.collect())) == [(i, 100) for i in range(10)]


def test_discard_removes_only_the_given_table(spark):
    first, second = staged(spark.range(3), "first"), staged(spark.range(4), "second")
    folders = [os.path.dirname(table.inputFiles()[0].removeprefix("file://")) for table in (first, second)]
    discard(first)
    assert [os.path.exists(folder) for folder in folders] == [False, True]
    assert second.count() == 4
