"""Reports over many days against plain Python on the odd sample."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import feed_rows, message_rows, plain, ts

from pulseroll import schemas
from pulseroll.operators import active_users, profiles
from pulseroll.operators.habits import user_sessions
from pulseroll.reports import daily, trends

BANDS = [(18, "0-17"), (25, "18-24"), (31, "25-30"), (46, "31-45"), (61, "46-60")]


@pytest.fixture(scope="module")
def tables(odd):
    read = lambda name: pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist()
    feed, messages, earlier = read("feed_actions"), read("message_actions"), read("active_days")
    for row in feed + messages:
        row["event_date"] = row["time"].astimezone(dt.timezone.utc).date()
    return feed, messages, earlier


def test_os_variants(spark, odd, tables):
    feed, messages, _ = tables
    counts = [Counter((r["event_date"], r["os"]) for r in rows) for rows in (feed, messages)]
    total = counts[0] + counts[1]
    by_day = defaultdict(list)
    for (day, _), n in total.items():
        by_day[day].append(n)
    expected = {(d, o, counts[0][d, o], counts[1][d, o], n, 1 + sum(m > n for m in by_day[d])) for (d, o), n in total.items()}
    rows = [tuple(r) for r in trends.top_os_variants(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_retention(spark, odd, tables):
    feed, messages, earlier = tables
    first, last = dt.date(2025, 1, 4), dt.date(2025, 3, 28)
    seen = [defaultdict(set) for _ in tables]
    for shown, rows in zip(seen, tables):
        for r in rows:
            if r["user_id"] is not None and first <= r["event_date"] <= last:
                shown[r["event_date"], r["user_id"]].add((r["gender"], r["os"], r["age"]))
    segments, active = defaultdict(set), set().union(*seen)
    for day, user in active:
        nothing = {(None, None, None)}
        pairs = set()
        if (day, user) in seen[0] or (day, user) in seen[1]:
            pairs = {tuple(x if x is not None else y for x, y in zip(a, b))
                     for a in seen[0].get((day, user), nothing) for b in seen[1].get((day, user), nothing)}
        for gender, system, age in pairs | seen[2].get((day, user), set()):
            if system is not None:
                band = next((label for bound, label in BANDS if age is not None and age < bound), "60+")
                segments[day, "male" if gender == 1 else "female", system, band].add(user)
    expected = {}
    for key, users in segments.items():
        later = [key[0] + dt.timedelta(days=n) for n in (1, 7, 28)]
        expected[key] = (len(users), *[sum((d, u) in active for u in users) / len(users) if d <= last else None for d in later])
    rows = trends.retention_by_segment(spark, odd).collect()
    assert len(rows) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in rows} == expected


def test_unusual_days(spark, odd):
    figures = {(r.event_date, r.metric, r.metric_value, m): r[m]
               for r in daily.dimension_daily_range(spark, odd).collect() for m in schemas.METRICS}
    expected = {}
    for day in (dt.date(2025, 3, 8) + dt.timedelta(days=i) for i in range(21)):
        for series in {key[1:] for key in figures}:
            days = [(day - dt.timedelta(days=i), *series) for i in range(8)]
            if any(d in figures for d in days):
                value, before = figures.get(days[0], 0), sum(figures.get(d, 0) for d in days[1:])
                apart = abs(7 * value - before)
                expected[days[0]] = (value, before / 7, 2 * apart > before and apart >= 70)
    rows = trends.flag_unusual_days(spark, odd).collect()
    assert len(rows) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in rows} == expected


def test_weeks_add_up_days(spark, odd, tables):
    days = sorted({r["event_date"] for r in tables[0] + tables[1]})
    expected = defaultdict(lambda: [0] * 6)
    for r in daily.dimension_daily_range(spark, odd, days[0], days[-1]).collect():
        week = r.event_date - dt.timedelta(days=r.event_date.weekday())
        sums = expected[week, r.metric, r.metric_value]
        sums[:] = [a + r[m] for a, m in zip(sums, schemas.METRICS)]
    rows = trends.weekly_segment_rollup(spark, odd).collect()
    long = {(r.week_start, r.metric, r.metric_value): [r[m] for m in schemas.METRICS] for r in rows if r.summary == "long"}
    assert long == dict(expected)
    wide = [r for r in rows if r.summary == "wide"]
    assert len({tuple(r)[:5] for r in wide}) == len(wide)
    assert sum(r.likes for r in wide) == sum(v[0] for (_, metric, _), v in long.items() if metric == "os")


def _labels(gender, system, age):
    band = next((label for bound, label in BANDS if age is not None and age < bound), "60+")
    return "male" if gender == 1 else "female", system, band


def test_rolling_active_users(spark, odd, tables):
    active = defaultdict(set)
    for row in (row for table in tables for row in table):
        if row["user_id"] is not None:
            shown = zip(("gender", "os", "age", "all"), (*_labels(row["gender"], row["os"], row["age"]), "all"))
            for label in shown:
                if label[1] is not None:
                    active[label, row["event_date"]].add(row["user_id"])
    expected = set()
    for label in {label for label, _ in active}:
        for day in (dt.date(2025, 3, n) for n in range(1, 29)):
            counts = [len(set().union(*[active.get((label, day - dt.timedelta(days=back)), set()) for back in range(n)])) for n in (1, 7, 28)]
            if counts[-1]:
                expected.add((day, *label, *counts))
    rows = [tuple(row) for row in trends.rolling_active_users(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_users_are_compared_in_parts_that_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(active_users, "ROWS_A_TASK", 10)
    shown = spark.range(300).selectExpr("date_add(DATE '2025-03-01', int(id % 5)) AS event_date", "id % 150 AS user_id", "1 AS gender", "'iOS' AS os", "30 AS age")
    users = active_users.users_by_label(shown)
    assert users.rdd.getNumPartitions() == 31
    assert users.count() == 4 * 150


@pytest.fixture(scope="module")
def history(tables):
    """Spans of each user's profile, from one row after the other."""
    logged = defaultdict(lambda: defaultdict(list))
    for rank, rows in enumerate(tables[:2]):
        for row in rows:
            if row["user_id"] is not None:
                logged[row["user_id"]][row["time"].replace(tzinfo=None)].append((1 - rank, row))
    spans = {}
    for user, times in logged.items():
        profile, spans[user] = {"gender": None, "os": None, "age": None}, []
        for time in sorted(times):
            for name in profile:
                values = [(rank, row[name]) for rank, row in times[time] if row[name] is not None]
                profile[name] = max(values)[1] if values else profile[name]
            now = tuple(profile.values())
            if not spans[user] or spans[user][-1][1] != now:
                spans[user].append((time, now))
    return spans


def test_profile_history(spark, odd, history):
    expected = {(user, start, end, gender, system, age) for user, spans in history.items()
                for (start, (gender, system, age)), (end, _) in zip(spans, [*spans[1:], (None, None)])}
    rows = [tuple(plain(v) for v in row) for row in trends.profile_history(spark, odd)
            .select("user_id", "valid_from", "valid_to", "gender", "os", "age").collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_one_profile_a_day(spark, odd, tables, history):
    feed, messages, _ = tables
    likes, sent, received, users = Counter(), defaultdict(list), defaultdict(list), set()
    for row in feed:
        if row["user_id"] is not None:
            users.add((row["event_date"], row["user_id"]))
            likes[row["event_date"], row["user_id"], row["action"]] += 1
    for row in messages:
        if row["user_id"] is not None:
            sent[row["event_date"], row["user_id"]].append(row["reciever_id"])
        if row["reciever_id"] is not None:
            received[row["event_date"], row["reciever_id"]].append(row["user_id"])
    both = sent.keys() & received.keys()
    expected = defaultdict(lambda: [0] * 6)
    for day, user in users | both:
        if not dt.date(2025, 3, 1) <= day <= dt.date(2025, 3, 28):
            continue
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        profile = [profile for start, profile in history[user] if start < end][-1]
        if profile[1] is None:
            continue
        figures = [likes[day, user, "like"], likes[day, user, "view"], 0, 0, 0, 0]
        if (day, user) in both:
            figures[2:] = [f(x for x in peers[day, user] if x is not None) for peers in (sent, received)
                           for f in (lambda ids: len(list(ids)), lambda ids: len(set(ids)))]
        total = expected[(day, *_labels(*profile))]
        total[:] = [a + b for a, b in zip(total, figures)]
    rows = [tuple(row) for row in trends.segment_daily_one_profile(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == {(*key, *figures) for key, figures in expected.items()}


def test_user_sessions(spark, odd, tables):
    moments = defaultdict(list)
    for kind, rows in enumerate(tables[:2]):
        for row in rows:
            if row["user_id"] is not None:
                counts = (row["action"] == "like", row["action"] == "view", 0) if kind == 0 else (0, 0, row["reciever_id"] is not None)
                moments[row["user_id"]].append((row["time"].replace(tzinfo=None), counts))
    expected = set()
    for user, rows in moments.items():
        visits = []
        for time, counts in sorted(rows):
            if not visits or time - visits[-1][1] > dt.timedelta(minutes=30):
                visits.append([time, time, 0, 0, 0])
            visits[-1][1:] = time, *[a + b for a, b in zip(visits[-1][2:], counts)]
        expected |= {(user, *visit) for visit in visits}
    rows = [tuple(plain(v) for v in row) for row in trends.user_sessions(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_visits_over_midnight_and_exact_pauses(spark):
    """Made-up views: a pause of exactly half an hour continues a visit, a longer one ends it."""
    times = ["2025-03-01 23:20:00", "2025-03-01 23:50:00", "2025-03-02 00:20:00", "2025-03-02 00:50:01"]
    feed = feed_rows(spark, [(1, "view", t, 1, 20, "iOS") for t in times])
    got = {(plain(r["started_at"]), plain(r["ended_at"]), r["views"]) for r in user_sessions(feed, spark.createDataFrame([], schemas.MESSAGE_ACTIONS)).collect()}
    assert got == {(plain(ts(times[0])), plain(ts(times[2])), 3), (plain(ts(times[3])), plain(ts(times[3])), 1)}


def test_weekly_user_growth(spark, odd, tables):
    weeks = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(11)]
    active = {week: {r["user_id"] for rows in tables for r in rows if r["user_id"] is not None and 0 <= (r["event_date"] - week).days < 7} for week in weeks}
    expected, seen, last = set(), set(), set()
    for week in weeks:
        now = active[week]
        expected.add((week, len(now), len(now - seen), len(now & last), len((now & seen) - last), len(last - now)))
        seen, last = seen | now, now
    rows = [tuple(row) for row in trends.weekly_user_growth(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_post_engagement(spark, odd, tables):
    posts = defaultdict(lambda: ([], []))
    for row in tables[0]:
        if row["post_id"] is not None:
            views, likes = posts[row["event_date"], row["post_id"]]
            {"view": views, "like": likes}.get(row["action"], []).append(row["user_id"])
    reach = {key: len(set(views) - {None}) for key, (views, _) in posts.items()}
    by_day = defaultdict(list)
    for (day, _), viewers in reach.items():
        by_day[day].append(viewers)
    expected = {(*key, len(views), len(likes), reach[key], len(set(likes) - {None}), 1 + sum(n > reach[key] for n in by_day[key[0]]))
                for key, (views, likes) in posts.items()}
    rows = [tuple(row) for row in trends.post_engagement_daily(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _sorts_and_tables(rows) -> tuple[int, int]:
    """Sorts and hash tables of the last task, which follows the last exchange, in a plan."""
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    return plan.count(" Sort ["), plan.count("HashAggregate")


def test_visits_are_joined_in_one_sort(spark):
    feed = feed_rows(spark, [(1, "like", "2025-03-01 10:00:00", 1, 20, "iOS")])
    messages = message_rows(spark, [(1, 2, "2025-03-01 10:10:00", 1, 20, "iOS")])
    assert _sorts_and_tables(user_sessions(feed, messages)) == (1, 0)


def test_profile_spans_take_one_sort_by_day_and_one_by_user(spark):
    feed = feed_rows(spark, [(1, "like", "2025-03-01 10:00:00", 1, 20, "iOS")])
    messages = message_rows(spark, [(1, 2, "2025-03-01 10:10:00", 1, 20, "iOS")])
    history = profiles.profile_history(feed, messages)
    assert history._jdf.queryExecution().executedPlan().toString().count(" Sort [") == 2
