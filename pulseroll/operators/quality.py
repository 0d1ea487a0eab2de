"""Data-quality checks on the event tables.

These jobs report on the inputs; they never filter what the summaries use.
Each is a single aggregation (or a projection) keyed by service and day, so
they scale like the daily job itself. Whole-row comparisons group by every
column, which hashes rows across all tasks however skewed a single user is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.dates import event_date, seconds_after_day_end
from pulseroll.operators import activity

FEED, MESSAGE = "feed", "message"

# Unicode white space (the White_Space property), written as one character
# class that Java and RE2 regular expressions read alike.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Bounds of the plausibility checks.
MAX_SECONDS_AHEAD = 86_400            # time at most 1 day after loaded_at
MAX_SECONDS_BEHIND = 30 * 86_400      # time at most 30 days before loaded_at
MIN_AGE, MAX_AGE = 0, 120
GENDER_CODES = (0, 1)
ACTIONS = ("like", "view")


def _bad_time() -> Column:
    gap = F.unix_micros(F.col("time")) - F.unix_micros(F.col("loaded_at"))
    return (gap > MAX_SECONDS_AHEAD * 1_000_000) | (gap < -MAX_SECONDS_BEHIND * 1_000_000)


def _profile_checks() -> list[tuple[str, Column]]:
    gender, age, os_ = F.col("gender"), F.col("age"), F.col("os")
    return [
        ("bad_gender", gender.isNull() | ~gender.isin(*GENDER_CODES)),
        ("bad_age", age.isNull() | (age < MIN_AGE) | (age > MAX_AGE)),
        ("bad_os", os_.isNull() | (os_ == "")
         | os_.rlike(f"^{WHITE_SPACE}") | os_.rlike(f"{WHITE_SPACE}$")),
    ]


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else NULL."""
    expr = None
    for name, cond in checks:
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def feed_checks() -> list[tuple[str, Column]]:
    return [
        ("null_user_id", F.col("user_id").isNull()),
        ("null_post_id", F.col("post_id").isNull()),
        ("bad_time", _bad_time()),
        ("bad_action", F.col("action").isNull() | ~F.col("action").isin(*ACTIONS)),
        *_profile_checks(),
    ]


def message_checks() -> list[tuple[str, Column]]:
    return [
        ("null_user_id", F.col("user_id").isNull()),
        ("null_reciever_id", F.col("reciever_id").isNull()),
        ("bad_time", _bad_time()),
        *_profile_checks(),
    ]


def _failing(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    reason = first_failure(checks)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def validate_feed_actions(feed: DataFrame) -> DataFrame:
    """Every feed row failing a check, unchanged, with the first failing ``reason``."""
    return _failing(schemas.conform(feed, schemas.FEED_ACTIONS, "feed_actions"), feed_checks())


def validate_message_actions(messages: DataFrame) -> DataFrame:
    """Every message row failing a check, unchanged, with the first failing ``reason``."""
    conformed = schemas.conform(messages, schemas.MESSAGE_ACTIONS, "message_actions")
    return _failing(conformed, message_checks())


def deduplicate(events: DataFrame) -> DataFrame:
    """One copy of each distinct row, all columns compared, NULLs equal to NULLs."""
    return events.distinct()


def _tagged(feed: DataFrame, messages: DataFrame) -> list[tuple[str, DataFrame]]:
    return [(FEED, feed), (MESSAGE, messages)]


def duplicate_events_by_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per service and UTC day: rows, distinct rows and rows repeating an earlier one."""
    out = []
    for service, df in _tagged(feed, messages):
        per_row = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("event_date", event_date("time")))
        out.append(per_row.groupBy("event_date").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(service).alias("service"), "event_date", "rows", "distinct_rows"))
    both = out[0].unionByName(out[1])
    return both.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_arrivals_by_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per service and UTC day: rows, rows landed after the day's scheduled run, and
    the greatest lateness in whole seconds (NULL when none is late)."""
    out = []
    for service, df in _tagged(feed, messages):
        out.append(late_arrivals(df.withColumn("event_date", event_date("time")), service))
    return out[0].unionByName(out[1])


def late_arrivals(events: DataFrame, service: str | Column) -> DataFrame:
    """Late-arrival counts of events that carry ``event_date`` (UTC)."""
    lateness = seconds_after_day_end("loaded_at", "event_date")
    late = lateness >= 0
    svc = F.lit(service) if isinstance(service, str) else service
    return (events.groupBy(svc.alias("service"), "event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))


def profile_conflicts_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users showing two or more distinct (gender, os, age) combinations in a UTC day."""
    out = []
    for service, df in _tagged(feed, messages):
        profiles = (df.where(F.col("user_id").isNotNull())
                    .select(event_date("time").alias("event_date"), "user_id", *schemas.PROFILE)
                    .distinct()
                    .groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("profiles"))
                    .where(F.col("profiles") >= 2))
        out.append(profiles.select(F.lit(service).alias("service"), "event_date", "user_id",
                                   "profiles"))
    return out[0].unionByName(out[1])


def inner_join_message_loss(messages: DataFrame) -> DataFrame:
    """Per UTC day: messages and senders in total and kept by the inner-join extract."""
    m = messages.withColumn("event_date", event_date("time"))
    totals = m.groupBy("event_date").agg(
        F.count_if(F.col("user_id").isNotNull() & F.col("reciever_id").isNotNull())
        .alias("messages_total"),
        F.count_distinct("user_id").alias("senders_total"))
    kept = activity.message_user_daily(m, "inner").groupBy("event_date").agg(
        F.sum("messages_sent").alias("messages_kept"),
        F.count_distinct("user_id").alias("senders_kept"))
    return (totals.join(kept, "event_date", "left")
            .select("event_date", "messages_total",
                    F.coalesce("messages_kept", F.lit(0)).cast("long").alias("messages_kept"),
                    "senders_total",
                    F.coalesce("senders_kept", F.lit(0)).cast("long").alias("senders_kept")))


def reconcile_summaries(segment: DataFrame, dimension: DataFrame, days: DataFrame) -> DataFrame:
    """Per day and metric: totals of the wide summary and of each long block.

    ``consistent`` holds when the gender and age blocks agree and the os block
    equals the wide summary (both leave out NULL os). Each ``event_date`` of ``days`` has
    its rows, with totals of 0 where neither summary has any.
    """
    metrics = list(schemas.METRICS)
    seg = (segment.groupBy("event_date").agg(*[F.sum(m).alias(m) for m in metrics])
           .unpivot(["event_date"], metrics, "metric_name", "segment_total"))
    blocks = (dimension.groupBy("event_date")
              .pivot("metric", list(schemas.DIMS))
              .agg(*[F.sum(m).alias(m) for m in metrics]))
    # One row per day and metric with the three block totals side by side.
    per_metric = blocks.select("event_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric_name"),
                 *[F.col(f"{d}_{m}").alias(f"{d}_total") for d in schemas.DIMS])
        for m in metrics])).alias("t")).select("event_date", "t.*")
    zero = F.lit(0).cast("long")
    key = ["event_date", "metric_name"]
    every = days.select("event_date").distinct().withColumn("metric_name", F.explode(F.array(*map(F.lit, metrics))))
    out = every.join(seg, key, "left").join(per_metric, key, "left").select(
        "event_date", "metric_name",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("segment_total", "gender_total", "os_total", "age_total")])
    return out.withColumn("consistent", (F.col("gender_total") == F.col("age_total"))
                          & (F.col("os_total") == F.col("segment_total")))
