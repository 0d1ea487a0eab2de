"""Composed plans from event tables to the per-user table and the summaries.

:class:`ActivityOptions` gathers the rule switches. The defaults reproduce the
established daily rules; every other setting is an explicit, opt-in correction.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pulseroll.functions.dates import UTC
from pulseroll.operators import activity, summaries
from pulseroll.sources.tables import all_days, day_slice, on_days


@dataclass(frozen=True)
class ActivityOptions:
    """How the per-user table is built.

    zone: calendar zone of the day boundaries.
    messages_how: 'inner' keeps only users who both sent and received (default);
        'full' keeps every sender and recipient.
    unknown_gender / unknown_age: label for codes the default rules fold into
        'female' / '60+' (None keeps the default rule).
    deduplicate: drop redelivered identical rows from both event tables first.
    approx_rsd: relative standard deviation for approximate distinct peers.
    """

    zone: str = UTC
    messages_how: str = "inner"
    unknown_gender: str | None = None
    unknown_age: str | None = None
    deduplicate: bool = False
    approx_rsd: float | None = None


DEFAULT = ActivityOptions()


def _prepare(events: DataFrame, options: ActivityOptions) -> DataFrame:
    # Deduplication compares whole rows, so it must see them before event_date is added.
    return events.dropDuplicates() if options.deduplicate else events


def slice_events(feed: DataFrame, messages: DataFrame, first: dt.date | str | None,
                 last: dt.date | str | None = None, options: ActivityOptions = DEFAULT,
                 days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both event tables restricted to the report days, with ``event_date``.

    ``first``/``last`` select a contiguous range (pushed into the scan); ``days``
    selects an explicit list of dates; with neither, every day is kept.
    """
    feed, messages = _prepare(feed, options), _prepare(messages, options)
    if days is not None:
        return on_days(feed, days, options.zone), on_days(messages, days, options.zone)
    if first is None:
        return all_days(feed, options.zone), all_days(messages, options.zone)
    return (day_slice(feed, first, last, options.zone),
            day_slice(messages, first, last, options.zone))


def user_activity(feed: DataFrame, messages: DataFrame, first: dt.date | str | None,
                  last: dt.date | str | None = None, options: ActivityOptions = DEFAULT,
                  days: list[dt.date] | None = None) -> DataFrame:
    """The per-user table for the selected days."""
    f, m = slice_events(feed, messages, first, last, options, days)
    feed_daily = activity.feed_user_daily(f)
    message_daily = activity.message_user_daily(m, options.messages_how, options.approx_rsd)
    return activity.user_activity_daily(feed_daily, message_daily,
                                        options.unknown_gender, options.unknown_age)


def segment_base(feed: DataFrame, messages: DataFrame, first: dt.date | str | None,
                 last: dt.date | str | None = None, options: ActivityOptions = DEFAULT,
                 days: list[dt.date] | None = None) -> DataFrame:
    """The summed segment base that both summaries derive from."""
    return summaries.segment_base(user_activity(feed, messages, first, last, options, days))


def segment_daily(feed: DataFrame, messages: DataFrame, first: dt.date | str | None,
                  last: dt.date | str | None = None,
                  options: ActivityOptions = DEFAULT) -> DataFrame:
    return summaries.segment_daily(segment_base(feed, messages, first, last, options))


def dimension_daily(feed: DataFrame, messages: DataFrame, first: dt.date | str | None,
                    last: dt.date | str | None = None,
                    options: ActivityOptions = DEFAULT) -> DataFrame:
    return summaries.dimension_daily(segment_base(feed, messages, first, last, options))
