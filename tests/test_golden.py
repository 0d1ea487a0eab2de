"""Hand-derived edge cases of the default rules on one report day."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import feed_rows, message_rows, rows_of

from pulseroll.operators import activity, summaries
from pulseroll.plans.activity import ActivityOptions, segment_base, user_activity

DAY = dt.date(2022, 4, 20)

# Made-up events for the test: each user pins one rule (midnights, profile
# conflicts, one-sided messengers, unknown actions, NULL profile values).
FEED = [
    (1, "view", "2022-04-19 23:59:59", 1, 17, "iOS"),
    (1, "view", "2022-04-20 00:00:00", 1, 17, "iOS"),
    (1, "view", "2022-04-20 10:00:00", 1, 17, "iOS"),
    (1, "like", "2022-04-20 23:59:59", 1, 17, "iOS"),
    (1, "view", "2022-04-21 00:00:00", 1, 17, "iOS"),
    (2, "view", "2022-04-20 09:00:00", 0, 18, "Android"),
    (3, "view", "2022-04-20 09:10:00", 1, 60, "Android"),
    (3, "like", "2022-04-20 09:11:00", 1, 60, "Android"),
    (4, "share", "2022-04-20 09:20:00", 0, 61, "iOS"),
    (5, "view", "2022-04-20 09:30:00", 2, 30, "iOS"),
    (5, "view", "2022-04-20 09:40:00", 2, 30, "Android"),
    (5, "like", "2022-04-20 09:41:00", 2, 30, "Android"),
    (8, "view", "2022-04-20 09:50:00", 1, 45, None),
    (9, "like", "2022-04-20 09:55:00", None, None, "Android"),
]
MESSAGES = [
    (1, 2, "2022-04-20 11:00:00", 1, 17, "iOS"),
    (1, 2, "2022-04-20 11:01:00", 1, 17, "iOS"),
    (1, 5, "2022-04-20 11:02:00", 1, 17, "iOS"),
    (1, 3, "2022-04-21 00:00:00", 1, 17, "iOS"),
    (2, 1, "2022-04-20 12:00:00", 1, 25, "iOS"),
    (3, 1, "2022-04-20 13:00:00", 1, 60, "Android"),
    (5, 6, "2022-04-20 14:00:00", 2, 30, "iOS"),
    (6, 6, "2022-04-20 15:00:00", 1, 31, "Android"),
    (6, 7, "2022-04-20 15:01:00", 1, 31, "Android"),
]

SEGMENT = [
    (DAY, "female", "Android", "18-24", 0, 1, 1, 1, 2, 1),
    (DAY, "female", "Android", "25-30", 1, 1, 1, 1, 1, 1),
    (DAY, "female", "Android", "60+", 1, 0, 0, 0, 0, 0),
    (DAY, "female", "iOS", "25-30", 0, 1, 1, 1, 1, 1),
    (DAY, "female", "iOS", "60+", 0, 0, 0, 0, 0, 0),
    (DAY, "male", "Android", "31-45", 0, 0, 2, 2, 2, 2),
    (DAY, "male", "Android", "46-60", 1, 1, 0, 0, 0, 0),
    (DAY, "male", "iOS", "0-17", 1, 2, 3, 2, 2, 2),
]

DIMENSION = [
    (DAY, "gender", "female", 2, 3, 3, 3, 4, 3),
    (DAY, "gender", "male", 2, 4, 5, 4, 4, 4),
    (DAY, "os", "Android", 3, 3, 4, 4, 5, 4),
    (DAY, "os", "iOS", 1, 3, 4, 3, 3, 3),
    (DAY, "age", "0-17", 1, 2, 3, 2, 2, 2),
    (DAY, "age", "18-24", 0, 1, 1, 1, 2, 1),
    (DAY, "age", "25-30", 1, 2, 2, 2, 2, 2),
    (DAY, "age", "31-45", 0, 1, 2, 2, 2, 2),
    (DAY, "age", "46-60", 1, 1, 0, 0, 0, 0),
    (DAY, "age", "60+", 1, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def events(spark):
    return feed_rows(spark, FEED), message_rows(spark, MESSAGES)


def test_segment_daily(events):
    base = segment_base(*events, DAY)
    assert rows_of(summaries.segment_daily(base)) == sorted(SEGMENT, key=repr)


def test_dimension_daily(events):
    base = segment_base(*events, DAY)
    assert rows_of(summaries.dimension_daily(base)) == sorted(DIMENSION, key=repr)


def test_blocks_match_dimension(events):
    base = segment_base(*events, DAY)
    stacked = (summaries.summary_by_dimension(base, "gender")
               .unionByName(summaries.summary_by_dimension(base, "os"))
               .unionByName(summaries.summary_by_dimension(base, "age")))
    assert rows_of(stacked) == sorted(DIMENSION, key=repr)


def test_ordered_positions(events):
    ordered = summaries.dimension_daily_ordered(summaries.dimension_daily(segment_base(*events, DAY)))
    got = [(r["metric"], r["metric_value"], r["position"])
           for r in ordered.orderBy("position").collect()]
    assert [p for _, _, p in got] == list(range(1, 11))
    assert [(m, v) for m, v, _ in got] == [(r[1], r[2]) for r in DIMENSION]


def test_message_user_daily_keeps_only_two_way_users(events):
    feed, messages = events
    from pulseroll.sources.tables import day_slice
    rows = rows_of(activity.message_user_daily(day_slice(messages, DAY)))
    assert [r[1] for r in rows] == [1, 2, 5, 6]
    user1 = next(r for r in rows if r[1] == 1)
    assert user1[5:] == (3, 2, 2, 2)


def test_full_messages_keep_one_sided_users(events):
    feed, messages = events
    from pulseroll.sources.tables import day_slice
    rows = rows_of(activity.message_user_daily(day_slice(messages, DAY), "full"))
    assert sorted(r[1] for r in rows) == [1, 2, 3, 5, 6, 7]
    user7 = next(r for r in rows if r[1] == 7)
    assert user7[2:7] == (None, None, None, None, None)


def test_unknown_labels_keep_totals(events):
    options = ActivityOptions(unknown_gender="unknown", unknown_age="unknown")
    base = segment_base(*events, DAY, options=options)
    labelled = rows_of(summaries.segment_daily(base))
    assert any(r[1] == "unknown" for r in labelled)
    assert any(r[3] == "unknown" for r in labelled)
    totals = [sum(r[i] for r in labelled) for i in range(4, 10)]
    assert totals == [sum(r[i] for r in SEGMENT) for i in range(4, 10)]


def test_user_activity_has_no_user_id(events):
    df = user_activity(*events, DAY)
    assert "user_id" not in df.columns
    assert df.count() == 9
