"""Data-quality and audit reports over the event tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.operators import active_users, quality, summaries
from pulseroll.plans.activity import segment_base, slice_events
from pulseroll.reports.daily import FIRST_DAY, LAST_DAY, events
from pulseroll.sinks.tables import read_partitioned, write_partitioned
from pulseroll.storage import fresh_location


def _write_quarantine(spark: SparkSession, failing: DataFrame, schema, label: str) -> DataFrame:
    path = fresh_location(spark, label)
    write_partitioned(failing.withColumn("event_date", event_date("time")), path)
    fields = [*schema.fields, schemas.T.StructField("reason", schemas.T.StringType(), True)]
    return read_partitioned(spark, path, schemas.T.StructType(fields)).drop("event_date")


def validate_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows failing a check, with the first reason, written to a quarantine table."""
    feed, _ = events(spark, source_dir)
    return _write_quarantine(spark, quality.validate_feed_actions(feed),
                             schemas.FEED_ACTIONS, "feed_quarantine")


def validate_message_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message rows failing a check, with the first reason, written to a quarantine table."""
    _, messages = events(spark, source_dir)
    return _write_quarantine(spark, quality.validate_message_actions(messages),
                             schemas.MESSAGE_ACTIONS, "message_quarantine")


def deduplicate_feed_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """A clean copy of the feed events without redelivered identical rows.

    The copy is stored partitioned by UTC event date, so later daily reads prune.
    """
    feed, _ = events(spark, source_dir)
    path = fresh_location(spark, "feed_deduplicated")
    write_partitioned(quality.deduplicate(feed).withColumn("event_date", event_date("time")),
                      path)
    return read_partitioned(spark, path, schemas.FEED_ACTIONS).drop("event_date")


def duplicate_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per service and UTC day."""
    return quality.duplicate_events_by_day(*events(spark, source_dir))


def late_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed after their day's scheduled run, per service and UTC day."""
    return quality.late_arrivals_by_day(*events(spark, source_dir))


def profile_conflicts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with more than one logged profile in a day, per service."""
    return quality.profile_conflicts_daily(*events(spark, source_dir))


def inner_join_message_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and senders lost per day by keeping only users who sent and received."""
    _, messages = events(spark, source_dir)
    return quality.inner_join_message_loss(messages)


def reconcile_summaries(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                        last: dt.date = LAST_DAY) -> DataFrame:
    """Wide and long summaries of each day of the range cross-checked metric by metric."""
    feed, messages = events(spark, source_dir)
    base = segment_base(feed, messages, first, last)
    f, m = slice_events(feed, messages, first, last)
    return quality.reconcile_summaries(summaries.segment_daily(base),
                                       summaries.dimension_daily(base),
                                       f.select("event_date").union(m.select("event_date")))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users per UTC day: feed, senders, receivers and overall."""
    return active_users.daily_active_users(*events(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per UTC day (HyperLogLog++)."""
    return active_users.approx_daily_active_users(*events(spark, source_dir), rsd=rsd)


def land_events_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both event tables partitioned by UTC event date; rows stored per day."""
    from pulseroll.plans.landing import land_events, landed_counts

    feed, messages = events(spark, source_dir)
    root = fresh_location(spark, "landed")
    land_events(feed, messages, root)
    return landed_counts(spark, root)
