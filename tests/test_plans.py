"""Physical plans: pushed day filter, no Python on the data path, one Expand."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from pulseroll.operators import activity, summaries
from pulseroll.plans.activity import segment_base, user_activity
from pulseroll.plans.activity import ActivityOptions
from pulseroll.plans.landing import land_by_user, land_events, landed_path
from pulseroll.reports import daily
from pulseroll.sources.tables import day_slice, read_feed_actions, read_message_actions
from pulseroll.storage import fresh_database

DAY = dt.date(2025, 3, 15)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark, small):
    text = plan_text(daily.feed_user_daily(spark, small, DAY))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(time" in text and "LessThan(time" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(daily.feed_user_daily(spark, small, DAY))
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "post_id" not in scan and "loaded_at" not in scan


def test_no_python_evaluation(spark, small):
    feed, messages = daily.events(spark, small)
    text = plan_text(summaries.dimension_daily(segment_base(feed, messages, DAY)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def test_long_summary_has_a_single_expand(spark, small):
    feed, messages = daily.events(spark, small)
    text = plan_text(summaries.dimension_daily(segment_base(feed, messages, DAY)))
    assert text.count("Expand (") == 1


@pytest.mark.parametrize("zone, dates", [("UTC", "15 15"), ("America/Los_Angeles", "14 16")])
def test_landed_tables_are_read_by_day(spark, small, scratch, zone, dates):
    land_events(*daily.events(spark, small), scratch)
    landed = (read_feed_actions(spark, landed_path(scratch, "feed")),
              read_message_actions(spark, landed_path(scratch, "message")))
    options = ActivityOptions(zone=zone)
    base = segment_base(*landed, DAY, options=options)
    scans = [line for line in plan_text(base).splitlines() if line.startswith("PartitionFilters")]
    first, last = dates.split()
    assert len(scans) == 3
    for scan in scans:
        assert re.search(rf"event_date#\d+ >= 2025-03-{first}", scan), scan
        assert re.search(rf"event_date#\d+ <= 2025-03-{last}", scan), scan
    plain = segment_base(*daily.events(spark, small), DAY, options=options)
    assert base.count() > 0 and base.exceptAll(plain).isEmpty() and plain.exceptAll(base).isEmpty()


def test_tables_by_user_need_no_exchange_of_events(spark, small):
    feed, messages = daily.events(spark, small)
    table = f"{fresh_database(spark, 'by_user')}.feed_actions"
    land_by_user(feed, table, "feed", buckets=4)
    by_user = read_feed_actions(spark, table)
    users = user_activity(by_user, messages, DAY)
    text = plan_text(activity.feed_user_daily(day_slice(by_user, DAY)))
    assert "Exchange" not in text and "Bucketed: true" in text and "event_date" in text
    # The feed's scan reaches its complete aggregate before the first exchange.
    tree = plan_text(users).split("\n\n")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line and "by_user" in line)
    above = [line for line in reversed(tree[:scan]) if "Aggregate" in line or "Exchange" in line]
    assert "Aggregate" in above[0] and "Aggregate" in above[1]
    plain = user_activity(feed, messages, DAY)
    assert users.exceptAll(plain).isEmpty() and plain.exceptAll(users).isEmpty()
