"""Reports over many days: weekly sums, unusual figures, returning users and os spellings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import as_date, event_date
from pulseroll.functions.labels import age_band, gender_label, settle
from pulseroll.functions.metrics import sums_or_zero

_METRICS = list(schemas.METRICS)
_USER_DAY = ["event_date", "user_id"]


def weekly(daily: DataFrame) -> DataFrame:
    """A daily summary summed over ISO weeks; ``week_start`` is the week's Monday."""
    keys = [c for c in daily.columns if c not in ("event_date", *_METRICS)]
    return (daily.groupBy(F.trunc("event_date", "week").alias("week_start"), *keys)
            .agg(*sums_or_zero(_METRICS)))


def os_variants(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every logged os string of each UTC day with its rows in both tables and its rank."""
    def counted(events: DataFrame, service: str) -> DataFrame:
        return events.select(event_date("time").alias("event_date"), "os", F.lit(service).alias("service"))

    rows = (counted(feed, "feed").unionByName(counted(messages, "message")).groupBy("event_date", "os")
            .agg(F.count_if(F.col("service") == "feed").alias("feed_rows"),
                 F.count_if(F.col("service") == "message").alias("message_rows"),
                 F.count("*").alias("total_rows")))
    by_rows = Window.partitionBy("event_date").orderBy(F.desc("total_rows"))
    return rows.withColumn("rank", F.rank().over(by_rows).cast("long"))


def unusual_days(long: DataFrame, first: dt.date, last: dt.date, share: float = 0.5, least: int = 10,
                 window: int = 7) -> DataFrame:
    """Each figure of the long summary beside its mean over the ``window`` days before.

    A series without a row on a day counts as 0 there. ``unusual`` figures differ from the
    mean by more than ``share`` of it and by at least ``least``. Every daily row is counted
    towards its own day and the days after it that look back on it, so one aggregation does.
    """
    start = as_date(first) + dt.timedelta(days=window)
    spread = (long.unpivot(list(schemas.DIMENSION_KEY), _METRICS, "metric_name", "figure")
              .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(window))))
              .withColumn("event_date", F.date_add("event_date", F.col("later")))
              .where(F.col("event_date").between(F.lit(start), F.lit(as_date(last)))))
    own = F.col("later") == 0
    sums = spread.groupBy(*schemas.DIMENSION_KEY, "metric_name").agg(
        F.sum(F.when(own, F.col("figure")).otherwise(0)).alias("value"),
        F.sum(F.when(own, 0).otherwise(F.col("figure"))).alias("before"))
    # Compared as whole numbers, so that limits are met exactly.
    apart = F.abs(F.col("value") * window - F.col("before"))
    return sums.select(*schemas.DIMENSION_KEY, "metric_name", "value", (F.col("before") / window).alias("expected"),
                       ((apart > F.col("before") * share) & (apart >= least * window)).alias("unusual"))


def retention(feed: DataFrame, messages: DataFrame, active_days: DataFrame, last: dt.date,
              after: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per day and segment: distinct active users and the share active again later.

    All inputs carry ``event_date``. A user is active on a day with a feed event, a sent
    message or a row of ``active_days``. Shares are NULL where the later day lies after ``last``.
    """
    def profiles(events: DataFrame) -> DataFrame:
        return events.where("user_id is not null").select(*_USER_DAY, *schemas.PROFILE).distinct()

    sent = profiles(messages).select(*_USER_DAY, *[F.col(c).alias(f"m_{c}") for c in schemas.PROFILE])
    settled = profiles(feed).join(sent, _USER_DAY, "full").select(
        *_USER_DAY, *[settle(F.col(c), F.col(f"m_{c}")).alias(c) for c in schemas.PROFILE])
    shown = (settled.unionByName(profiles(active_days))
             .select(*_USER_DAY, gender_label(F.col("gender")).alias("gender"), "os", age_band(F.col("age")).alias("age"))
             .distinct())
    # Each active day marks the earlier days that it is a return to.
    marks = shown.select(*_USER_DAY).distinct().select(
        "user_id", "event_date", F.explode(F.array(*map(F.lit, after))).alias("after"))
    returns = (marks.select("user_id", F.date_sub("event_date", F.col("after")).alias("event_date"), "after")
               .groupBy(*_USER_DAY).agg(F.collect_set("after").alias("returns")))
    users = F.count("*")
    shares = [F.when(F.date_add("event_date", n) <= F.lit(as_date(last)),
                     F.count_if(F.array_contains("returns", n)) / users).alias(f"share_{n}d") for n in after]
    return (shown.where("os is not null").join(returns, _USER_DAY, "left")
            .groupBy("event_date", *schemas.DIMS).agg(users.alias("active_users"), *shares))
