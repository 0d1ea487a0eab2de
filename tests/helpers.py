"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseroll import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD hh:mm:ss'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed_rows(spark: SparkSession, rows) -> DataFrame:
    """Feed events from (user_id, action, time, gender, age, os) tuples."""
    full = [(u, 1000 + i, a, ts(t), g, age, os_, ts(t)) for i, (u, a, t, g, age, os_)
            in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def message_rows(spark: SparkSession, rows) -> DataFrame:
    """Message events from (user_id, reciever_id, time, gender, age, os) tuples."""
    full = [(u, r, ts(t), g, age, os_, ts(t)) for (u, r, t, g, age, os_) in rows]
    return spark.createDataFrame(full, schemas.MESSAGE_ACTIONS)


def as_set(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)
