"""Calendar-day expressions that do not depend on the session time zone.

A day is a calendar date in a named zone (UTC by default). Events are
assigned to days by their instant, and day slices are selected with a
half-open instant range ``[start of first day, start of day after last)``
that Catalyst pushes into the Parquet scan as ``PushedFilters``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC = "UTC"
_SECONDS_PER_DAY = 86_400


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(day: dt.date | str, zone: str = UTC) -> dt.datetime:
    """The instant at which ``day`` begins in ``zone``, as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone))


def days_between(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def unix_day(ts: Column, zone: str = UTC) -> Column:
    """Days since 1970-01-01 of the local calendar date of instant ``ts`` in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant,
    and ``unix_seconds`` reads it back without consulting the session zone, so
    the result is the same under any ``spark.sql.session.timeZone``.
    """
    shifted = ts if zone in (UTC, "Etc/UTC", "Z") else F.from_utc_timestamp(ts, zone)
    secs = F.unix_seconds(shifted)
    # Exact floor division: the numerator is a whole multiple of a day.
    return ((secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int")


def event_date(ts: Column | str, zone: str = UTC) -> Column:
    """Local calendar date of the instant ``ts`` in ``zone`` (``toDate``)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(unix_day(col, zone))


def utc_instant(col: Column, kind: T.DataType) -> Column:
    """The instant of a date (its midnight) or of a time without a zone, taken as UTC.

    A cast would take them in the session's zone. The time since the epoch is the same
    wall-clock difference in any zone, so it is counted instead.
    """
    if kind == T.DateType():
        return F.timestamp_seconds(F.unix_date(col).cast("long") * _SECONDS_PER_DAY)
    since = (col - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("decimal(20,6)")
    return F.timestamp_micros((since * 1_000_000).cast("long"))


def in_days(ts: Column | str, first: dt.date | str, last: dt.date | str | None = None,
            zone: str = UTC) -> Column:
    """Predicate: ``ts`` falls on a day from ``first`` to ``last`` (inclusive) in ``zone``.

    Expressed as an instant range on the raw column so that it reaches the scan.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    end_day = as_date(last if last is not None else first) + dt.timedelta(days=1)
    return (col >= F.lit(day_start(first, zone))) & (col < F.lit(day_start(end_day, zone)))


def report_day(as_of: dt.date | str | None = None) -> dt.date:
    """The report day of a run: the day before ``as_of`` (``yesterday()``).

    ``as_of`` defaults to the current UTC date and is resolved once per run, so
    both services and both outputs of a run always share one day.
    """
    base = as_date(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    return base - dt.timedelta(days=1)


def seconds_after_day_end(ts: Column | str, day: Column | str) -> Column:
    """Whole seconds (rounded down) from 00:00 UTC of the day after ``day`` to ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(day) if isinstance(day, str) else day
    next_midnight = (F.unix_date(d).cast("long") + 1) * _SECONDS_PER_DAY
    micros = F.unix_micros(col) - next_midnight * 1_000_000
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long")
