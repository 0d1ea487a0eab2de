"""Per-user daily activity.

All operators take events that already carry ``event_date`` (see
:func:`pulseroll.sources.day_slice`) and key every grouping and join by it, so
one call can cover one day or a whole range without mixing days.

Aggregation always happens before the joins, which the results depend on: both sides
of each join hold at most a handful of rows per user and day, so a heavy
account never fans a join out. Heavy keys in the aggregations are absorbed by
map-side partial aggregation; exact distinct counts are planned by Spark as an
aggregation on (key, peer) first, which spreads a heavy sender or recipient
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.functions.labels import age_band, gender_label, settle

LIKE, VIEW = "like", "view"

_PROFILE = list(schemas.PROFILE)


def feed_user_daily(feed: DataFrame, like: str = LIKE, view: str = VIEW) -> DataFrame:
    """Likes and views per day, user and logged profile.

    NULL is a value of its own in every grouping column, actions are compared
    exactly, and a group with only other actions still appears with zeros.
    """
    return (
        feed.groupBy("event_date", "user_id", *_PROFILE)
        .agg(F.count_if(F.col("action") == like).alias("likes"),
             F.count_if(F.col("action") == view).alias("views"))
        .select(*schemas.FEED_USER_DAILY.fieldNames())
    )


def _distinct_count(col: str, approx_rsd: float | None):
    if approx_rsd is None:
        return F.count_distinct(col)
    # These sketches stay small for the many users with few peers.
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / approx_rsd))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, registers))


def messages_sent_daily(messages: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Sender side: messages sent and distinct recipients per day, sender and profile.

    Only rows with a sender count; messages without a recipient count nowhere
    (``COUNT(reciever_id)``). ``approx_rsd`` switches the distinct count to
    HyperLogLog++ with that relative standard deviation.
    """
    sent = F.count("reciever_id").alias("messages_sent")
    peers = _distinct_count("reciever_id", approx_rsd)
    if approx_rsd is not None:
        peers = F.least(peers, F.count("reciever_id"))
    return (
        messages.where(F.col("user_id").isNotNull())
        .groupBy("event_date", "user_id", *_PROFILE)
        .agg(sent, peers.alias("users_sent"))
        .select("event_date", "user_id", *_PROFILE, "messages_sent", "users_sent")
    )


def messages_received_daily(messages: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Recipient side: messages received and distinct senders per day and recipient."""
    peers = _distinct_count("user_id", approx_rsd)
    if approx_rsd is not None:
        peers = F.least(peers, F.count("user_id"))
    return (
        messages.where(F.col("reciever_id").isNotNull())
        .groupBy("event_date", F.col("reciever_id").alias("user_id"))
        .agg(F.count("user_id").alias("messages_received"), peers.alias("users_received"))
    )


def message_user_daily(messages: DataFrame, how: str = "inner",
                       approx_rsd: float | None = None) -> DataFrame:
    """Messenger metrics per day, user and sender profile.

    ``how='inner'`` is the default rule: only users who both sent and received
    that day survive. ``how='full'`` keeps senders who received nothing and
    recipients who sent nothing (those get NULL profile and sent metrics).
    A user with two sender profiles gets the received counts on both rows.
    """
    return sent_and_received(messages_sent_daily(messages, approx_rsd),
                             messages_received_daily(messages, approx_rsd), how)


def sent_and_received(sent: DataFrame, received: DataFrame, how: str = "inner") -> DataFrame:
    """Both directions of :func:`message_user_daily` in one row per user and profile."""
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    return (
        sent.join(received, ["event_date", "user_id"], how)
        .select(*schemas.MESSAGE_USER_DAILY.fieldNames())
    )


def message_pairs_daily(messages: DataFrame) -> DataFrame:
    """Messages per day, sender, profile and recipient, NULL ids included.

    Counts of several tables of messages add up to those of all, and hold all that
    :func:`message_user_daily_of_pairs` needs.
    """
    return (messages.groupBy("event_date", "user_id", *_PROFILE, "reciever_id")
            .agg(F.count(F.lit(1)).alias("messages")))


def message_user_daily_of_pairs(pairs: DataFrame, how: str = "inner") -> DataFrame:
    """:func:`message_user_daily` from summed :func:`message_pairs_daily`."""
    def total(known: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(known).isNotNull(), F.col("messages"))), F.lit(0))

    sent = (pairs.where(F.col("user_id").isNotNull()).groupBy("event_date", "user_id", *_PROFILE)
            .agg(total("reciever_id").alias("messages_sent"), F.count("reciever_id").alias("users_sent")))
    received = (pairs.where(F.col("reciever_id").isNotNull())
                .groupBy("event_date", F.col("reciever_id").alias("user_id"))
                .agg(total("user_id").alias("messages_received"), F.count_distinct("user_id").alias("users_received")))
    return sent_and_received(sent, received, how)


def message_edges_daily(messages: DataFrame) -> DataFrame:
    """Directed sender-to-recipient edges per day with their message counts."""
    return (
        messages.where(F.col("user_id").isNotNull() & F.col("reciever_id").isNotNull())
        .groupBy("event_date", "user_id", "reciever_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def user_activity_daily(feed_daily: DataFrame, message_daily: DataFrame,
                        unknown_gender: str | None = None,
                        unknown_age: str | None = None) -> DataFrame:
    """Both services per user, with one settled and labelled profile.

    A full outer match on (event_date, user_id): every feed row pairs with every
    messenger row of the same user and day, and unmatched rows stay alone (a
    NULL user id never matches). The feed's profile wins column by column. The
    user id is dropped; the result is a multiset of labelled rows.
    """
    m = message_daily.select(
        "event_date", "user_id",
        *[F.col(c).alias(f"m_{c}") for c in _PROFILE],
        *schemas.MESSAGE_METRICS,
    )
    joined = feed_daily.join(m, ["event_date", "user_id"], "full")
    gender = settle(F.col("gender"), F.col("m_gender"))
    os_ = settle(F.col("os"), F.col("m_os"))
    age = settle(F.col("age"), F.col("m_age"))
    return joined.select(
        "event_date",
        gender_label(gender, unknown_gender).alias("gender"),
        os_.alias("os"),
        age_band(age, unknown=unknown_age).alias("age"),
        *schemas.METRICS,
    )
