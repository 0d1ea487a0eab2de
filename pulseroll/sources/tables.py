"""Event-table sources and the day slice.

A source is either a DataFrame, a catalog table name, or a path to a Parquet
file or folder. Sources are read lazily and conformed to the declared schema,
so column pruning and the day filter still reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll import schemas
from pulseroll.functions.dates import UTC, as_date, event_date, in_days

Source = DataFrame | str


def _looks_like_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet") or "://" in source


def read_source(spark: SparkSession, source: Source, schema: T.StructType,
                name: str = "input", partitioned: bool = False) -> DataFrame:
    """Read ``source`` and conform it to ``schema`` (columns by name, declared types)."""
    if isinstance(source, DataFrame):
        df = source
    elif _looks_like_path(source):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return schemas.conform(df, schema, name, partitioned)


def read_feed_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Feed events: one row per view, like or other action.

    An ``event_date`` column must be the UTC date of ``time``, as in tables that are stored
    by day. Filters on days then open the files of these days only.
    """
    return read_source(spark, source, schemas.FEED_ACTIONS, "feed_actions", partitioned=True)


def read_message_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Messenger events: one row per message sent. On ``event_date`` see feed events."""
    return read_source(spark, source, schemas.MESSAGE_ACTIONS, "message_actions", partitioned=True)


def read_landed_events(spark: SparkSession, source: Source) -> DataFrame:
    """Raw landing lines, one JSON payload per line."""
    return read_source(spark, source, schemas.LANDED_EVENTS, "landed_events")


def read_run_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Requested runs of the daily job."""
    return read_source(spark, source, schemas.RUN_REQUESTS, "run_requests")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a source folder holding one ``<name>.parquet`` each."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_event_date(events: DataFrame, zone: str = UTC, time_col: str = "time") -> DataFrame:
    """Add ``event_date``, the calendar date of ``time`` in ``zone``."""
    return events.withColumn("event_date", event_date(time_col, zone))


def _spanned(events: DataFrame, first: dt.date | str, last: dt.date | str | None, zone: str,
             time_col: str) -> Column:
    """Events of the days from ``first`` to ``last``. Where they are stored by UTC date, files
    of other dates are left out; days of another zone reach into the dates next to them."""
    chosen = in_days(time_col, first, last, zone)
    if schemas.PARTITION not in events.columns:
        return chosen
    around = dt.timedelta(days=0 if zone == UTC else 1)
    dates = F.lit(as_date(first) - around), F.lit(as_date(last if last is not None else first) + around)
    return chosen & F.col(schemas.PARTITION).between(*dates)


def day_slice(events: DataFrame, first: dt.date | str, last: dt.date | str | None = None,
              zone: str = UTC, time_col: str = "time") -> DataFrame:
    """Events whose ``time`` falls on a day from ``first`` to ``last`` in ``zone``.

    The filter is an instant range on the raw column, so it is pushed into the
    Parquet scan; ``event_date`` is then derived per row so that several days can
    be processed in one pass with every grouping keyed by day.
    """
    return with_event_date(events.where(_spanned(events, first, last, zone, time_col)), zone, time_col)


def all_days(events: DataFrame, zone: str = UTC, time_col: str = "time") -> DataFrame:
    """Every event with its ``event_date``, far-off clock-skewed dates included."""
    return with_event_date(events, zone, time_col)


def day_runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Sorted distinct ``days`` merged into runs of consecutive dates ``(first, last)``."""
    runs: list[tuple[dt.date, dt.date]] = []
    for d in sorted(set(days)):
        if runs and (d - runs[-1][1]).days == 1:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def on_days(events: DataFrame, days: list[dt.date], zone: str = UTC,
            time_col: str = "time") -> DataFrame:
    """Events on any of the dates ``days``, with ``event_date``.

    Consecutive dates are merged into instant ranges and OR-ed, so the filter
    still reaches the Parquet scan.
    """
    runs = day_runs(days)
    if not runs:
        return with_event_date(events.where(F.lit(False)), zone, time_col)
    cond = None
    for first, last in runs:
        c = _spanned(events, first, last, zone, time_col)
        cond = c if cond is None else cond | c
    return with_event_date(events.where(cond), zone, time_col)
