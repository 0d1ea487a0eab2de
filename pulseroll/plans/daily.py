"""The daily job and the jobs built on it: backfills, request replays and
reprocessing of days that received late rows.

A run resolves its report day once, computes the segment base for that day in
one pass over both event tables, persists that small base, and writes both
summaries from it. ``replace_day`` (the default) makes every write idempotent,
so a retry, a rerun or a restart after a stop at any point converges to one
copy of the day; ``append`` gives plain loads, where a rerun duplicates the day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseroll.functions.dates import as_date, days_between, report_day
from pulseroll.functions.dates import event_date as utc_date
from pulseroll.operators import summaries
from pulseroll.operators.ordering import with_position
from pulseroll.plans.activity import DEFAULT, ActivityOptions, segment_base
from pulseroll.sinks import tables as sink
from pulseroll.sinks.tables import TableSpec
from pulseroll.storage import staged

REPLACE_DAY, APPEND = "replace_day", "append"
MODES = (REPLACE_DAY, APPEND)


def create_summary_tables(spark: SparkSession, wide: TableSpec, long: TableSpec) -> None:
    """Create both summary tables unless they exist; repeating it is harmless."""
    sink.create_if_missing(spark, wide)
    sink.create_if_missing(spark, long)


def _write(spark: SparkSession, spec: TableSpec, df: DataFrame, day: dt.date, mode: str) -> None:
    if mode == REPLACE_DAY:
        sink.replace_day(spark, spec, df, day)
    elif mode == APPEND:
        sink.append(spark, spec, df.where(F.col("event_date") == F.lit(day)))
    else:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")


def side_by_side(*loads: Callable[[], None]) -> None:
    """Run independent loads at the same time; all end before the first error is raised."""
    with ThreadPoolExecutor(len(loads)) as pool:
        running = [pool.submit(load) for load in loads]
    for load in running:
        load.result()


def write_days(spark: SparkSession, base: DataFrame, wide: TableSpec, long: TableSpec,
               days: Iterable[dt.date], mode: str = REPLACE_DAY) -> None:
    """Write both summaries of each of ``days`` from a persisted segment ``base``.

    Replacing writes all days in one job per table and clears days without rows;
    appending writes day by day. The tables are written side by side.
    """
    days = sorted(set(days))
    segment, dimension = summaries.segment_daily(base), summaries.dimension_daily(base)
    if mode == REPLACE_DAY:
        side_by_side(lambda: sink.replace_days(spark, wide, segment, days),
                     lambda: sink.replace_days(spark, long, dimension, days))
        return
    for day in days:
        side_by_side(lambda: _write(spark, wide, segment, day, mode),
                     lambda: _write(spark, long, dimension, day, mode))


def run_daily(spark: SparkSession, feed: DataFrame, messages: DataFrame, wide: TableSpec,
              long: TableSpec, as_of: dt.date | str | None = None, mode: str = REPLACE_DAY,
              options: ActivityOptions = DEFAULT) -> DataFrame:
    """Build both summaries of the day before ``as_of`` and write them to the tables.

    ``as_of`` defaults to the current UTC date. Returns the wide table's rows of
    the report day as stored after the run.
    """
    day = report_day(as_of)
    create_summary_tables(spark, wide, long)
    base = segment_base(feed, messages, day, day, options).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_days(spark, base, wide, long, [day], mode)
    finally:
        base.unpersist()
    return sink.read(spark, wide).where(F.col("event_date") == F.lit(day))


def backfill_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, wide: TableSpec,
                  long: TableSpec, first: dt.date | str, last: dt.date | str,
                  days_per_pass: int = 31, options: ActivityOptions = DEFAULT) -> DataFrame:
    """Replace every report day from ``first`` to ``last`` in both tables.

    Days are computed ``days_per_pass`` at a time, each pass one scan of the
    events of its days, and each day on its own (every key includes the day).
    Days without events are cleared. Rerunning the whole range, or rerunning
    after a stop, leaves the same tables. Returns the wide rows of the range.
    """
    create_summary_tables(spark, wide, long)
    days = days_between(first, last)
    for i in range(0, len(days), days_per_pass):
        chunk = days[i:i + days_per_pass]
        base = segment_base(feed, messages, chunk[0], chunk[-1], options)
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_days(spark, base, wide, long, chunk)
        finally:
            base.unpersist()
    first_d, last_d = as_date(first), as_date(last)
    return sink.read(spark, wide).where(F.col("event_date").between(first_d, last_d))


def normalized_mode(mode: F.Column) -> F.Column:
    """A request's write mode trimmed and lower-cased; NULL means ``replace_day``."""
    return F.coalesce(F.lower(F.regexp_replace(mode, r"^\s+|\s+$", "")), F.lit(REPLACE_DAY))


def resolve_run_requests(requests: DataFrame) -> DataFrame:
    """Each requested run with its report day, normalized mode and order of application.

    ``position`` numbers requests from 1 by ascending ``requested_at``, ties by
    ``run_id``.
    """
    resolved = requests.select(
        "run_id", "as_of", F.date_sub("as_of", 1).alias("report_day"),
        normalized_mode(F.col("mode")).alias("mode"), "requested_at",
    )
    return with_position(resolved, ["requested_at", "run_id"]).select(
        "run_id", "as_of", "report_day", "mode", "position")


def in_few_files(table: DataFrame, label: str) -> DataFrame:
    """A small table that is read many times, stored in few files. Many tasks compute it."""
    return staged(sink.rebalanced(table), label)


def replay_run_requests(spark: SparkSession, feed: DataFrame, messages: DataFrame,
                        requests: DataFrame, wide: TableSpec, long: TableSpec,
                        options: ActivityOptions = DEFAULT) -> DataFrame:
    """Apply requested runs in request order, each with its own write mode.

    Both summaries of every requested day are computed in one pass and
    stored; each request then writes its day from them. Returns the final wide
    table as distinct rows with ``copies``.
    """
    create_summary_tables(spark, wide, long)
    resolved = resolve_run_requests(requests)
    plan = [(r["position"], r["report_day"], r["mode"])
            for r in resolved.select("position", "report_day", "mode").collect()]
    plan.sort()
    for _, _, mode in plan:
        if mode not in MODES:
            raise ValueError(f"unknown write mode {mode!r} in run requests")
    if plan:
        days = sorted({d for _, d, _ in plan})
        base = segment_base(feed, messages, None, options=options, days=days)
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            segment = in_few_files(summaries.segment_daily(base), "segments")
            dimension = in_few_files(summaries.dimension_daily(base), "dimensions")
        finally:
            base.unpersist()
        _apply_in_order(spark, plan, segment, dimension, wide, long)
    return sink.copies(sink.read(spark, wide))


def _apply_in_order(spark: SparkSession, plan: list, segment: DataFrame, dimension: DataFrame,
                    wide: TableSpec, long: TableSpec) -> None:
    """Apply (position, day, mode) requests in order, each writing its day to both tables."""
    for _, day, mode in sorted(plan):
        side_by_side(lambda: _write(spark, wide, segment, day, mode),
                     lambda: _write(spark, long, dimension, day, mode))


def late_days(latest: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The days of :func:`late_touched_days`, from the latest ``loaded_at`` of each day alone."""
    next_midnight = F.timestamp_seconds((F.unix_date("event_date").cast("long") + 1) * 86_400)
    late = F.col("loaded_at") >= F.greatest(F.lit(cutoff), next_midnight)
    return latest.where(late).select("event_date").distinct()


def late_touched_days(feed: DataFrame, messages: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Days (UTC) with a late row whose ``loaded_at`` is at or after ``cutoff``.

    A row is late when it landed at or after 00:00 UTC of the day after its day,
    i.e. after the scheduled run for its day had read its data.
    """
    def touched(events: DataFrame) -> DataFrame:
        d = utc_date("time")
        next_midnight = F.timestamp_seconds((F.unix_date(d).cast("long") + 1) * 86_400)
        return (events.where(F.col("loaded_at") >= F.lit(cutoff))
                .where(F.col("loaded_at") >= next_midnight)
                .select(d.alias("event_date")))

    return touched(feed).union(touched(messages)).distinct()


def reprocess_late_days(spark: SparkSession, feed: DataFrame, messages: DataFrame,
                        wide: TableSpec, long: TableSpec, cutoff: dt.datetime,
                        options: ActivityOptions = DEFAULT, latest: DataFrame | None = None) -> DataFrame:
    """Replace, in both tables, exactly the days touched by late rows since ``cutoff``.

    With ``latest``, the time at which each stored day's last row was loaded, only these days
    are read; without it, all events are searched for late rows. Returns the wide rows of the touched days, computed from all rows of those
    days. Running it again with the same cutoff changes nothing.
    """
    create_summary_tables(spark, wide, long)
    touched = late_touched_days(feed, messages, cutoff) if latest is None else late_days(latest, cutoff)
    days = sorted(r["event_date"] for r in touched.collect() if r["event_date"] is not None)
    if days:
        base = segment_base(feed, messages, None, options=options, days=days)
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_days(spark, base, wide, long, days)
        finally:
            base.unpersist()
    return sink.read(spark, wide).where(F.col("event_date").isin(days))
