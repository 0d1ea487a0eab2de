"""Profiles over time, and summaries that count a user once a day under one profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.functions.labels import age_band, gender_label
from pulseroll.operators import activity, summaries

_PROFILE = list(schemas.PROFILE)


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """Missing values filled in from before, and only rows that change the profile kept,
    each within its group."""
    order = Window.partitionBy(*within).orderBy("time")
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in _PROFILE})
    now = F.struct(*_PROFILE)
    return filled.withColumn("before", F.lag(now).over(order)).where(~now.eqNullSafe(F.col("before"))).drop("before")


def profile_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Spans of time in which a user's profile stays the same, without gaps.

    Each of gender, os and age is the value last logged, whatever else is null. Of values
    logged at the same time the feed's goes before the messenger's, then the greatest. Rows
    without a user or time are left out. Runs of equal profiles are shortened day by day
    first, so that the spans of a very busy account are joined from few rows.
    """
    rows = reduce(DataFrame.unionByName, [
        events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
        .select("user_id", "time", F.lit(rank).alias("rank"), *_PROFILE)
        for rank, events in enumerate((messages, feed))])
    # Dealt by user and day, rows are sorted once for both the values of each moment and the changes.
    logged = (rows.withColumn("day", event_date("time")).repartition("user_id", "day")
              .groupBy("user_id", "day", "time").agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct("rank", c))).alias(c) for c in _PROFILE])
              .select("user_id", "day", "time", *[F.col(c)[c].alias(c) for c in _PROFILE]))
    by_day = _changes(logged, "user_id", "day")
    spans = _changes(by_day, "user_id")
    following = F.lead("time").over(Window.partitionBy("user_id").orderBy("time"))
    return spans.select("user_id", F.col("time").alias("valid_from"), following.alias("valid_to"), *_PROFILE)


def profiles_at_day_end(history: DataFrame, users: DataFrame) -> DataFrame:
    """``users`` (``event_date``, ``user_id`` and more) with the profile that is valid when the
    day ends. Only the last profile of each day takes part, not every span."""
    last = (history.groupBy("user_id", event_date("valid_from").alias("event_date"))
            .agg(F.max_by(F.struct(*_PROFILE), "valid_from").alias("profile")))
    both = users.withColumn("asked", F.lit(True)).unionByName(last.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    until = Window.partitionBy("user_id").orderBy("event_date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("profile", F.last("profile", ignorenulls=True).over(until))
            .where("asked").select(*users.columns, "profile.*"))


def segment_daily_one_profile(feed: DataFrame, messages: DataFrame, history: DataFrame) -> DataFrame:
    """The wide summary with each user counted once a day, under the profile valid at its end.

    Events carry their ``event_date``. Message metrics count only for users who both sent and
    received that day.
    """
    def of_user(events: DataFrame) -> DataFrame:
        return events.withColumns({c: F.lit(None).cast(events.schema[c].dataType) for c in _PROFILE})

    sent = activity.message_user_daily(of_user(messages)).drop(*_PROFILE)
    users = (activity.feed_user_daily(of_user(feed)).drop(*_PROFILE).where(F.col("user_id").isNotNull())
             .join(sent, ["event_date", "user_id"], "full"))
    labels: dict[str, Column] = {"gender": gender_label(F.col("gender")), "age": age_band(F.col("age"))}
    return summaries.segment_daily(summaries.segment_base(profiles_at_day_end(history, users).withColumns(labels)))
