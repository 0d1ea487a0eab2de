"""Reports over many days, run on a folder holding one ``<table>.parquet`` per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.operators import active_users, habits, profiles, revisions, summaries, trends
from pulseroll.plans.activity import segment_base, slice_events
from pulseroll.reports.daily import FIRST_DAY, LAST_DAY, dimension_daily_range, events
from pulseroll.sinks.tables import read_partitioned, write_partitioned
from pulseroll.sources.tables import all_days, day_slice, read_source, table_path
from pulseroll.storage import fresh_location, staged


def weekly_segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly wide and long summaries, both written as tables and returned stacked.

    They are summed from the daily ones, so that weekly and daily figures agree.
    """
    base = staged(segment_base(*events(spark, source_dir), None), "segment-base")
    wide = staged(trends.weekly(summaries.segment_daily(base)), "weekly-segments")
    long = staged(trends.weekly(summaries.dimension_daily(base)), "weekly-dimensions")
    both = (wide.withColumn("summary", F.lit("wide"))
            .unionByName(long.withColumn("summary", F.lit("long")), allowMissingColumns=True))
    return both.select("week_start", "summary", *schemas.DIMS, "metric", "metric_value", *schemas.METRICS)


def top_os_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw os strings of each day by number of rows, to decide how to normalise them."""
    return trends.os_variants(*events(spark, source_dir))


def flag_unusual_days(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                      last: dt.date = LAST_DAY) -> DataFrame:
    """Figures of the long summary far from those of the week before, to notice failed loads."""
    return trends.unusual_days(dimension_daily_range(spark, source_dir, first, last), first, last)


def _earlier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which users were active before the stored events begin."""
    return read_source(spark, table_path(source_dir, "active_days"), schemas.ACTIVE_DAYS, "active_days")


def retention_by_segment(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 1, 4),
                         last: dt.date = LAST_DAY) -> DataFrame:
    """Share of each day's active users who are active again 1, 7 and 28 days later."""
    feed, messages = (day_slice(table, first, last) for table in events(spark, source_dir))
    return trends.retention(feed, messages, _earlier(spark, source_dir).where(F.col("event_date").between(F.lit(first), F.lit(last))), last)


def late_data_revisions(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                        last: dt.date = LAST_DAY) -> DataFrame:
    """Figures of the long summary that late events changed after their day was reported."""
    return revisions.late_data_revisions(*slice_events(*events(spark, source_dir), first, last))


def rolling_active_users(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                         last: dt.date = LAST_DAY) -> DataFrame:
    """Users active in the last day, week and four weeks, in total and by label.

    Each day's users are stored by label. Later days read that table, not the events.
    """
    path = fresh_location(spark, "users-by-label")
    feed, messages = (all_days(table) for table in events(spark, source_dir))
    users = active_users.users_by_label(feed, messages, _earlier(spark, source_dir))
    write_partitioned(users, path)
    stored = read_partitioned(spark, path, users.drop("event_date").schema)
    return active_users.rolling_active_users(stored, first, last)


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's profile over time, as stored in a table of spans."""
    return staged(profiles.profile_history(*events(spark, source_dir)), "profile-history")


def segment_daily_one_profile(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                              last: dt.date = LAST_DAY) -> DataFrame:
    """Wide summaries in which a user with several profiles in a day counts once."""
    days = slice_events(*events(spark, source_dir), first, last)
    return profiles.segment_daily_one_profile(*days, profile_history(spark, source_dir))


def dominant_account_effect(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                            last: dt.date = LAST_DAY, share: float = 0.05) -> DataFrame:
    """How far accounts with more than a share of a day's events change its figures."""
    days = slice_events(*events(spark, source_dir), first, last)
    dominant = staged(revisions.dominant_accounts(*days, share), "dominant-accounts")
    return revisions.dominant_account_effect(*days, dominant)


def user_sessions(spark: SparkSession, source_dir: str, pause: int = 1800) -> DataFrame:
    """Each user's visits, as stored in a table of their own."""
    return staged(habits.user_sessions(*events(spark, source_dir), pause), "visits")


def weekly_user_growth(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 1, 6),
                       last: dt.date = dt.date(2025, 3, 23)) -> DataFrame:
    """New, kept, returned and lost users of each week."""
    feed, messages = (day_slice(table, first, last).select("event_date", "user_id") for table in events(spark, source_dir))
    active = feed.union(messages).union(_earlier(spark, source_dir).select("event_date", "user_id"))
    return habits.weekly_user_growth(active, first, last)


def post_engagement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, likes and reach of every post on each day, ranked by reach."""
    return habits.post_engagement_daily(all_days(events(spark, source_dir)[0]))
