"""Audit queries checked against plain pandas computations on the odd sample."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
import regex
from helpers import feed_rows, message_rows, plain, rows_of

from pulseroll.operators import active_users, quality
from pulseroll.reports import daily
from pulseroll.reports import quality as reports


@pytest.fixture(scope="module")
def frames(odd):
    feed = pd.read_parquet(os.path.join(odd, "feed_actions.parquet"))
    messages = pd.read_parquet(os.path.join(odd, "message_actions.parquet"))
    for df in (feed, messages):
        df["event_date"] = df["time"].dt.tz_convert("UTC").dt.date
    return feed, messages


@pytest.fixture(scope="module")
def events(spark, odd):
    return daily.events(spark, odd)


def _key(v):
    return "<NULL>" if v is None or (isinstance(v, float) and v != v) or v is pd.NA else str(v)


def test_duplicates_by_day(events, frames):
    got = {(r["service"], r["event_date"]): (r["rows"], r["distinct_rows"], r["repeated_rows"])
           for r in quality.duplicate_events_by_day(*events).collect()}
    for service, df in zip(("feed", "message"), frames):
        cols = [c for c in df.columns if c != "event_date"]
        for day, part in df.groupby("event_date"):
            distinct = len({tuple(_key(v) for v in row) for row in part[cols].itertuples(index=False)})
            assert got[(service, day)] == (len(part), distinct, len(part) - distinct)


def test_late_arrivals(events, frames):
    got = {(r["service"], r["event_date"]): (r["rows"], r["late_rows"], r["max_lateness_seconds"])
           for r in quality.late_arrivals_by_day(*events).collect()}
    for service, df in zip(("feed", "message"), frames):
        for day, part in df.groupby("event_date"):
            run = pd.Timestamp(day, tz="UTC") + pd.Timedelta(days=1)
            late = part[part["loaded_at"] >= run]
            worst = None if late.empty else int((late["loaded_at"] - run).max().total_seconds() // 1)
            assert got[(service, day)] == (len(part), len(late), worst)


def test_profile_conflicts(events, frames):
    got = {(r["service"], r["event_date"], r["user_id"]): r["profiles"]
           for r in quality.profile_conflicts_daily(*events).collect()}
    expected = {}
    for service, df in zip(("feed", "message"), frames):
        known = df[df["user_id"].notna()]
        for (day, user), part in known.groupby(["event_date", "user_id"]):
            n = len({tuple(_key(v) for v in t)
                     for t in part[["gender", "os", "age"]].itertuples(index=False)})
            if n >= 2:
                expected[(service, day, int(user))] = n
    assert got == expected


def test_daily_active_users(events, frames):
    feed, messages = frames
    got = {r["event_date"]: tuple(r)[1:] for r in active_users.daily_active_users(*events).collect()}
    days = set(feed["event_date"]) | set(messages["event_date"])
    for day in days:
        f = set(feed.loc[feed["event_date"] == day, "user_id"].dropna())
        s = set(messages.loc[messages["event_date"] == day, "user_id"].dropna())
        r = set(messages.loc[messages["event_date"] == day, "reciever_id"].dropna())
        assert got[day] == (len(f), len(s), len(r), len(f | s | r))


def test_approx_active_users_within_bound(events):
    exact = {r["event_date"]: tuple(r)[1:] for r in active_users.daily_active_users(*events).collect()}
    approx = {r["event_date"]: tuple(r)[1:]
              for r in active_users.approx_daily_active_users(*events).collect()}
    assert approx.keys() == exact.keys()
    for day, values in exact.items():
        for e, a in zip(values, approx[day]):
            assert abs(a - e) <= -(-5 * e // 100)


@pytest.fixture(scope="module")
def rows(odd):
    tables = [pq.read_table(os.path.join(odd, f"{name}_actions.parquet")).to_pylist() for name in ("feed", "message")]
    return [[{k: plain(v) for k, v in row.items()} for row in table] for table in tables]


def test_inner_join_loss(events, rows):
    got = {tuple(r) for r in quality.inner_join_message_loss(events[1]).select(
        "event_date", "messages_total", "messages_kept", "senders_total", "senders_kept").collect()}
    expected = set()
    for day in {r["time"].date() for r in rows[1]}:
        pairs = [(r["user_id"], r["reciever_id"]) for r in rows[1] if r["time"].date() == day]
        senders, both = {a for a, _ in pairs} - {None}, {a for a, _ in pairs} & {b for _, b in pairs} - {None}
        whole = [a for a, b in pairs if a is not None and b is not None]
        expected.add((day, len(whole), sum(a in both for a in whole), len(senders), len(both)))
    assert got == expected and any(0 < kept < total for _, total, kept, _, _ in got)


def first_reason(row):
    """The first rule that an event breaks, or None."""
    peer, ahead = "post_id" if "post_id" in row else "reciever_id", row["time"] - row["loaded_at"]
    checks = {
        "null_user_id": row["user_id"] is None,
        f"null_{peer}": row[peer] is None,
        "bad_time": ahead > dt.timedelta(days=1) or ahead < dt.timedelta(days=-30),
        "bad_action": "action" in row and row["action"] not in ("like", "view"),
        "bad_gender": row["gender"] not in (0, 1),
        "bad_age": row["age"] is None or not 0 <= row["age"] <= 120,
        "bad_os": not row["os"] or bool(regex.search(r"^\p{White_Space}|\p{White_Space}\Z", row["os"])),
    }
    return next((name for name, broken in checks.items() if broken), None)


@pytest.mark.parametrize("table", [0, 1])
def test_validation_lists_first_failures(events, rows, table):
    check = (quality.validate_feed_actions, quality.validate_message_actions)[table]
    expected = [(*row.values(), first_reason(row)) for row in rows[table] if first_reason(row)]
    got = check(events[table]).select(*rows[table][0], "reason")
    assert rows_of(got) == sorted(expected, key=repr) and len({reason for *_, reason in expected}) >= 5


def test_deduplicate_is_idempotent(events):
    feed, _ = events
    once = quality.deduplicate(feed)
    assert rows_of(quality.deduplicate(once)) == rows_of(once)
    assert once.count() == feed.distinct().count()


def test_approximate_summary_is_near_the_exact_one(spark, odd):
    exact = {tuple(r)[:3]: tuple(r)[3:] for r in daily.dimension_daily(spark, odd).collect()}
    near = {tuple(r)[:3]: tuple(r)[3:] for r in daily.approx_dimension_daily(spark, odd).collect()}
    assert exact and exact.keys() == near.keys()
    for key, row in exact.items():
        assert all(abs(a - b) <= 0.05 * a for a, b in zip(row, near[key]))


def test_days_with_one_way_messages_are_reconciled(spark, scratch):
    day = "2025-03-10 08:00:00"
    feed_rows(spark, []).write.parquet(f"{scratch}/feed_actions.parquet")
    message_rows(spark, [(1, 2, day, 1, 30, "iOS")]).write.parquet(f"{scratch}/message_actions.parquet")
    rows = reports.reconcile_summaries(spark, scratch).collect()
    assert len(rows) == 6 and all(r.consistent and r.segment_total == r.gender_total == 0 for r in rows)
