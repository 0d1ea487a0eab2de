"""Distinct active users per day, exact or approximate, and over the days before.

Each (day, user, role) triple is reduced to one row per (day, user) with a
flag per role, then counted per day: two aggregations with map-side partial
aggregation, so a heavy account costs one row per task. The approximate
version replaces both stages with mergeable HyperLogLog++ sketches in a
single aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import event_date
from pulseroll.functions.labels import age_band, gender_label

ROLES = ("feed_users", "senders", "receivers")

#: About so many rows of users are compared by one task.
ROWS_A_TASK = 500_000


def _ids(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per event and role. NULL ids stay, so that every day with events is there."""
    def role(col: str, name: str) -> Column:
        return F.struct(F.col(col).alias("id"), F.lit(name).alias("role"))

    day = event_date("time").alias("event_date")
    both = F.inline(F.array(role("user_id", "senders"), role("reciever_id", "receivers")))
    return (feed.select(day, F.col("user_id").alias("id"), F.lit("feed_users").alias("role"))
            .unionByName(messages.select(day, both)))


def daily_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per UTC day: distinct feed users, senders, receivers and their union."""
    flags = (_ids(feed, messages).groupBy("event_date", "id")
             .agg(*[F.max(F.col("role") == r).alias(r) for r in ROLES]))
    known = F.col("id").isNotNull()
    return flags.groupBy("event_date").agg(
        *[F.count_if(F.col(r) & known).alias(r) for r in ROLES],
        F.count("id").alias("active_users"))


def approx_daily_active_users(feed: DataFrame, messages: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """As :func:`daily_active_users`, estimated with HyperLogLog++ (relative SD ``rsd``)."""
    ids = _ids(feed, messages)
    return ids.groupBy("event_date").agg(
        *[F.approx_count_distinct(F.when(F.col("role") == r, F.col("id")), rsd).alias(r)
          for r in ROLES],
        F.approx_count_distinct("id", rsd).alias("active_users"))


def _dealt(rows: DataFrame, *by: str) -> DataFrame:
    """Rows with equal values ``by`` together, in more parts the more rows there are, so that what
    a task holds doesn't grow with the table or depend on the session's number of partitions."""
    return rows.repartition(rows.count() // ROWS_A_TASK + 1, *by)


def users_by_label(*shown: DataFrame) -> DataFrame:
    """Distinct users per day and label, from tables of users with their profiles.

    ``metric`` is a profile's dimension and ``metric_value`` its label, or both are 'all'.
    A user with two labels in a day has a row for each. Rows without a user are left out.
    """
    columns = ("event_date", "user_id", *schemas.DIMS)
    rows = reduce(DataFrame.unionByName, [table.select(*columns) for table in shown])
    labels = {"gender": gender_label(F.col("gender")), "os": F.col("os"), "age": age_band(F.col("age")), "all": F.lit("all")}
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), label.alias("metric_value")) for name, label in labels.items()])
    known = _dealt(rows.where(F.col("user_id").isNotNull()), "event_date", "user_id")
    return (known.distinct().select("event_date", "user_id", F.inline(pairs))
            .where(F.col("metric_value").isNotNull()).distinct())


def rolling_active_users(users: DataFrame, first: dt.date, last: dt.date, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each day and label, the users active in the last so many days, from
    :func:`users_by_label`.

    An active day counts from itself until the span is over or the user's next active day
    begins. So each one adds a user on one day and takes it off on another, and running sums
    give exact distinct counts.
    """
    of_user = Window.partitionBy("metric", "metric_value", "user_id").orderBy("event_date")
    near = users.where(F.col("event_date").between(F.lit(first - dt.timedelta(days=max(spans) - 1)), F.lit(last)))
    following = _dealt(near, "user_id").withColumn("next", F.lead("event_date").over(of_user))
    names = [f"users_{n}d" for n in spans]

    def change(day: Column, by: dict[str, int]) -> Column:
        return F.struct(F.greatest(day, F.lit(first)).alias("event_date"), *[F.lit(by.get(name, 0)).alias(name) for name in names])

    changes = [change(F.col("event_date"), dict.fromkeys(names, 1))]
    changes += [change(F.least(F.date_add("event_date", n), F.col("next")), {name: -1}) for n, name in zip(spans, names)]
    moved = (following.select("metric", "metric_value", F.inline(F.array(*changes))).where(F.col("event_date") <= F.lit(last))
             .groupBy("event_date", "metric", "metric_value").agg(*[F.sum(name).alias(name) for name in names]))
    every_day = moved.select("metric", "metric_value").distinct().select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"), "*", *[F.lit(0).cast("long").alias(name) for name in names])
    until = Window.partitionBy("metric", "metric_value").orderBy("event_date")
    total = moved.unionByName(every_day).groupBy("event_date", "metric", "metric_value").agg(*[F.sum(name).alias(name) for name in names])
    return total.withColumns({name: F.sum(name).over(until) for name in names}).where(F.col(names[-1]) > 0)
