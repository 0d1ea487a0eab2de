"""Per-user tables and summaries of a report day, and their variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseroll.operators import activity, summaries
from pulseroll.plans.activity import ActivityOptions, segment_base, slice_events, user_activity
from pulseroll.sources.tables import read_feed_actions, read_message_actions, table_path

DAY = dt.date(2025, 3, 15)
FIRST_DAY = dt.date(2025, 3, 1)
LAST_DAY = dt.date(2025, 3, 28)


def events(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two event tables of ``source_dir``, conformed to their declared schemas."""
    return (read_feed_actions(spark, table_path(source_dir, "feed_actions")),
            read_message_actions(spark, table_path(source_dir, "message_actions")))


def feed_user_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Likes and views per user and logged profile on ``day``."""
    feed, messages = events(spark, source_dir)
    f, _ = slice_events(feed, messages, day)
    return activity.feed_user_daily(f)


def messages_sent_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Messages sent and distinct recipients per sender and profile on ``day``."""
    feed, messages = events(spark, source_dir)
    _, m = slice_events(feed, messages, day)
    return activity.messages_sent_daily(m)


def messages_received_daily(spark: SparkSession, source_dir: str,
                            day: dt.date = DAY) -> DataFrame:
    """Messages received and distinct senders per recipient on ``day``."""
    feed, messages = events(spark, source_dir)
    _, m = slice_events(feed, messages, day)
    return activity.messages_received_daily(m)


def message_user_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Messenger metrics of users who both sent and received on ``day``."""
    feed, messages = events(spark, source_dir)
    _, m = slice_events(feed, messages, day)
    return activity.message_user_daily(m, "inner")


def message_user_daily_full(spark: SparkSession, source_dir: str,
                            day: dt.date = DAY) -> DataFrame:
    """Messenger metrics of every sender and recipient on ``day``."""
    feed, messages = events(spark, source_dir)
    _, m = slice_events(feed, messages, day)
    return activity.message_user_daily(m, "full")


def message_edges_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directed sender-to-recipient edges of every day with message counts."""
    feed, messages = events(spark, source_dir)
    _, m = slice_events(feed, messages, None)
    return activity.message_edges_daily(m)


def user_activity_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Per-user rows of ``day`` with the settled, labelled profile and no user id."""
    feed, messages = events(spark, source_dir)
    return user_activity(feed, messages, day)


def _segment(spark: SparkSession, source_dir: str, first: dt.date, last: dt.date,
             options: ActivityOptions = ActivityOptions()) -> DataFrame:
    feed, messages = events(spark, source_dir)
    return summaries.segment_daily(segment_base(feed, messages, first, last, options))


def _dimension(spark: SparkSession, source_dir: str, first: dt.date, last: dt.date,
               options: ActivityOptions = ActivityOptions()) -> DataFrame:
    feed, messages = events(spark, source_dir)
    return summaries.dimension_daily(segment_base(feed, messages, first, last, options))


def segment_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Wide summary of ``day`` by gender x os x age band."""
    return _segment(spark, source_dir, day, day)


def summary_by_gender(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Long-form summary of ``day`` by gender."""
    feed, messages = events(spark, source_dir)
    return summaries.summary_by_dimension(segment_base(feed, messages, day), "gender")


def summary_by_os(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Long-form summary of ``day`` by operating system."""
    feed, messages = events(spark, source_dir)
    return summaries.summary_by_dimension(segment_base(feed, messages, day), "os")


def summary_by_age(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Long-form summary of ``day`` by age band."""
    feed, messages = events(spark, source_dir)
    return summaries.summary_by_dimension(segment_base(feed, messages, day), "age")


def dimension_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Long summary of ``day``: the gender, os and age blocks stacked."""
    return _dimension(spark, source_dir, day, day)


def dimension_daily_range(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                          last: dt.date = LAST_DAY) -> DataFrame:
    """Long summaries of every day from ``first`` to ``last``, in one pass."""
    return _dimension(spark, source_dir, first, last)


def dimension_daily_ordered(spark: SparkSession, source_dir: str,
                            day: dt.date = DAY) -> DataFrame:
    """Long summary of ``day`` in display order with a ``position`` column."""
    return summaries.dimension_daily_ordered(_dimension(spark, source_dir, day, day))


def segment_daily_all_messages(spark: SparkSession, source_dir: str,
                               day: dt.date = DAY) -> DataFrame:
    """Wide summary counting every user's messenger activity (no inner-join loss)."""
    return _segment(spark, source_dir, day, day, ActivityOptions(messages_how="full"))


def segment_daily_unknown_labels(spark: SparkSession, source_dir: str,
                                 day: dt.date = DAY) -> DataFrame:
    """Wide summary with 'unknown' for missing or unexpected gender and missing age."""
    options = ActivityOptions(unknown_gender="unknown", unknown_age="unknown")
    return _segment(spark, source_dir, day, day, options)


def segment_daily_deduplicated(spark: SparkSession, source_dir: str,
                               day: dt.date = DAY) -> DataFrame:
    """Wide summary after removing redelivered identical rows from both tables."""
    return _segment(spark, source_dir, day, day, ActivityOptions(deduplicate=True))


def segment_daily_in_zone(spark: SparkSession, source_dir: str, day: dt.date = DAY,
                          zone: str = "Europe/Moscow") -> DataFrame:
    """Wide summary with calendar days taken in ``zone``."""
    return _segment(spark, source_dir, day, day, ActivityOptions(zone=zone))


def approx_dimension_daily(spark: SparkSession, source_dir: str, day: dt.date = DAY,
                           rsd: float = 0.01) -> DataFrame:
    """Long summary of ``day`` with approximate (HyperLogLog++) distinct peers."""
    return _dimension(spark, source_dir, day, day, ActivityOptions(approx_rsd=rsd))
