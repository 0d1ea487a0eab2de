"""How people use the app: visits, weekly growth and what they read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseroll.functions.dates import event_date
from pulseroll.operators.activity import LIKE, VIEW

COUNTS = ("likes", "views", "messages_sent")


def _joined(parts: DataFrame, pause: int, *within: str) -> DataFrame:
    """Parts of visits joined where the next begins at most ``pause`` seconds after the last ends.

    A visit's sums are the differences of running sums at the ends of visits, so the parts are
    sorted once and no task holds a table of its visits.
    """
    order = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    before, so_far = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    ended = F.max("ended_at").over(before)
    begins = ended.isNull() | (F.unix_micros("started_at") - F.unix_micros(ended) > pause * 1_000_000)
    ends = (parts.withColumn("begins", begins)
            .withColumns({"first": F.last(F.when(F.col("begins"), F.col("started_at")), ignorenulls=True).over(so_far),
                          "last": F.max("ended_at").over(so_far), "ends": F.lead("begins", 1, True).over(order),
                          **{c: F.sum(c).over(so_far) for c in COUNTS}})
            .where("ends"))
    return ends.select(*within, F.col("first").alias("started_at"), F.col("last").alias("ended_at"),
                       *[(F.col(c) - F.lag(c, 1, 0).over(order)).alias(c) for c in COUNTS])


def user_sessions(feed: DataFrame, messages: DataFrame, pause: int = 1800) -> DataFrame:
    """Each user's visits: rows of both tables that follow each other by at most ``pause``
    seconds. Messages belong to their sender; rows without a user or time are left out.

    Rows are joined within each day first, so that a very busy account's visits are put
    together from few rows.
    """
    def rows(events: DataFrame, **counts: Column) -> DataFrame:
        return events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()).select(
            "user_id", "time", *[F.coalesce(counts[c].cast("long"), F.lit(0)).alias(c) if c in counts else F.lit(0).cast("long").alias(c) for c in COUNTS])

    both = (rows(feed, likes=F.col("action") == LIKE, views=F.col("action") == VIEW)
            .unionByName(rows(messages, messages_sent=F.col("reciever_id").isNotNull())))
    moments = (both.groupBy("user_id", "time").agg(*[F.sum(c).alias(c) for c in COUNTS])
               .select("user_id", event_date("time").alias("day"), F.col("time").alias("started_at"), F.col("time").alias("ended_at"), *COUNTS))
    of_day = _joined(moments, pause, "user_id", "day").drop("day")
    return _joined(of_day.repartition("user_id"), pause, "user_id")


def weekly_user_growth(active: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each week from Monday ``first`` to Sunday ``last``: active users, those new, kept
    and returned, and those lost since the week before. ``active`` has ``event_date`` and
    ``user_id``."""
    monday = F.date_trunc("week", "event_date").cast("date").alias("week_start")
    weeks = (active.where(F.col("event_date").between(F.lit(first), F.lit(last)) & F.col("user_id").isNotNull())
             .select("user_id", monday).distinct())
    order = Window.partitionBy("user_id").orderBy("week_start")
    near = weeks.select("week_start", F.lag("week_start").over(order).alias("before"), F.lead("week_start").over(order).alias("after"))
    kept = F.col("before") == F.date_sub("week_start", 7)
    following = F.date_add("week_start", 7)
    flags = {"active_users": F.lit(True), "new_users": F.col("before").isNull(), "kept_users": kept, "returned_users": ~kept}

    def row(week: Column, **counts: Column) -> Column:
        return F.struct(week.alias("week_start"), *[F.coalesce(counts.get(c, F.lit(False)), F.lit(False)).cast("long").alias(c) for c in (*flags, "lost_users")])

    lost = F.coalesce(F.col("after") != following, F.lit(True))
    every = active.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAY"))).alias("week_start"))
    rows = near.select(F.inline(F.array(row(F.col("week_start"), **flags), row(following, lost_users=lost))))
    return (rows.unionByName(every.select(F.inline(F.array(row(F.col("week_start")))))).where(F.col("week_start") <= F.lit(last))
            .groupBy("week_start").agg(*[F.sum(c).alias(c) for c in (*flags, "lost_users")]))


def post_engagement_daily(feed: DataFrame) -> DataFrame:
    """Views, likes and their distinct users of every post and day, with the post's rank by
    viewers. Events carry their ``event_date``; those without a post are left out.

    Ranks come from the number of posts with each number of viewers, so no task holds a day.
    """
    users = (feed.where(F.col("post_id").isNotNull()).groupBy("event_date", "post_id", "user_id")
             .agg(F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") == LIKE).alias("likes")))
    known = F.col("user_id").isNotNull()
    posts = users.groupBy("event_date", "post_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(known & (F.col("views") > 0)).alias("viewers"), F.count_if(known & (F.col("likes") > 0)).alias("likers"))
    more = Window.partitionBy("event_date").orderBy(F.desc("viewers")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (posts.groupBy("event_date", "viewers").agg(F.count("*").alias("posts"))
             .select("event_date", "viewers", (F.coalesce(F.sum("posts").over(more), F.lit(0)) + 1).alias("rank")))
    return posts.join(ranks, ["event_date", "viewers"]).select("event_date", "post_id", "views", "likes", "viewers", "likers", "rank")
