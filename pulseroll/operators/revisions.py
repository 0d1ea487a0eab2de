"""Published figures beside what they would be from other events of the same day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import seconds_after_day_end
from pulseroll.operators import activity, summaries


def compare_figures(feed: DataFrame, messages: DataFrame, **versions: str) -> DataFrame:
    """Figures of the long summary that differ between two versions of it.

    Each version names a column of the events that tells which of them it counts. Both are
    computed in one pass: ``event_date`` becomes a pair of day and version, and as the
    operators only group and join by it, the versions never mix. A figure without a row
    counts as 0.
    """
    def tagged(events: DataFrame) -> DataFrame:
        pairs = F.array(*[F.when(F.col(counted), F.struct(F.col("event_date").alias("day"), F.lit(name).alias("version")))
                          for name, counted in versions.items()])
        return events.withColumn("event_date", F.explode(F.filter(pairs, lambda pair: pair.isNotNull())))

    feed, messages = tagged(feed), tagged(messages)
    users = activity.user_activity_daily(activity.feed_user_daily(feed), activity.message_user_daily(messages))
    long = summaries.dimension_daily(summaries.segment_base(users))

    def figure(metric: str, version: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event_date.version") == version, F.col(metric))), F.lit(0)).alias(version)

    figures = [F.struct(F.lit(m).alias("metric_name"), *[figure(m, version) for version in versions]) for m in schemas.METRICS]
    one, other = versions
    return (long.groupBy(F.col("event_date.day").alias("event_date"), "metric", "metric_value").agg(F.array(*figures).alias("figures"))
            .select("event_date", "metric", "metric_value", F.inline("figures")).where(F.col(one) != F.col(other)))


def late_data_revisions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Figures that differ between what the scheduled run of their day could read and all
    events of the day. Events carry their ``event_date``."""
    in_time = seconds_after_day_end("loaded_at", "event_date") < 0
    tables = [events.withColumns({"in_time": in_time, "all": F.lit(True)}) for events in (feed, messages)]
    return compare_figures(*tables, published="in_time", current="all").withColumn("change", F.col("current") - F.col("published"))


def dominant_accounts(feed: DataFrame, messages: DataFrame, share: float = 0.05) -> DataFrame:
    """Accounts that make more than a share of a day's rows of either table, with their
    largest share. Rows without an account count in the day's total only."""
    found = []
    for events in (feed, messages):
        rows = events.groupBy("event_date", "user_id").agg(F.count("*").alias("rows"))
        total = rows.groupBy("event_date").agg(F.sum("rows").alias("total"))
        found.append(rows.where(F.col("user_id").isNotNull()).join(total, "event_date")
                     .select("event_date", "user_id", (F.col("rows") / F.col("total")).alias("share")).where(F.col("share") > share))
    return reduce(DataFrame.unionByName, found).groupBy("event_date", "user_id").agg(F.max("share").alias("share"))


def dominant_account_effect(feed: DataFrame, messages: DataFrame, dominant: DataFrame) -> DataFrame:
    """Figures that would differ without the rows of each day's :func:`dominant_accounts`.

    A day has fewer than two divided by the share of them, so they are broadcast.
    """
    marked = F.broadcast(dominant.select("event_date", "user_id", F.lit(True).alias("dominant")))
    tables = [events.join(marked, ["event_date", "user_id"], "left").withColumns({"others": F.col("dominant").isNull(), "all": F.lit(True)})
              for events in (feed, messages)]
    return compare_figures(*tables, published="all", remaining="others")
