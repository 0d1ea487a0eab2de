"""Landing-line parsing against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from helpers import feed_rows, plain, rows_of
from landing_model import classify
from pyspark.sql import functions as F

from pulseroll import schemas
from pulseroll.plans.ingest import compact_events, ingest_files, read_all_events, read_ledger, read_quarantine, stored_days
from pulseroll.plans.landing import land, read_landed
from pulseroll.sources import landing

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up payloads for the test, each probing one rule.
CRAFTED = [
    '{"service":"feed","user_id":1,"post_id":2,"action":"like","time":"2025-03-01 10:00:00","gender":1,"age":20,"os":"iOS"}',
    '  {"service":"message","user_id":1,"reciever_id":3,"time":"2025-03-01T10:00:00Z"}\r\n',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00"} trailing',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00"}{"a":1}',
    '[{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00"}]',
    '{"service":"feed","user_id":"1","time":"2025-03-01 10:00:00"}',
    '{"service":"feed","user_id":1.5,"time":"2025-03-01 10:00:00"}',
    '{"service":"feed","user_id":1,"time":"2025-02-30 10:00:00"}',
    '{"service":"feed","user_id":1,"time":"01/03/2025 10:00"}',
    '{"service":"feed","user_id":1,"time":1740823200}',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00","age":"20"}',
    '{"service":"message","user_id":1,"time":"2025-03-01 10:00:00","action":5}',
    '{"service":"Feed","user_id":1,"time":"2025-03-01 10:00:00"}',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00","os":"\\u0041ndroid"}',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00","os":"Android"}',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00","extra":{"nested":[1,2]}}',
    '   ',
    '{"service":"feed","user_id":1,',
    '{"service":"feed","user_id":1,"time":"2025-03-01 10:00:00","gender":null,"age":99999999999}',
    '{"service":"feed","user_id":7,"time":"2025-03-01 10:00:00","note":1,"note":"two","more":{"a":1,"a":2}}',
    '{"service":"feed","user_id":8,"time":"2025-03-01 10:00:00","user_id":9,"age":"20","age":20}',
    '{"service":"feed","user_id":7,"time":"2025-03-01 10:00:00","note":1,"note":2} trailing',
    '{"service":"feed","user_id":7,"time":"2025-03-01 10:00:00","note":1,"note":2},"b":{}',
    '{"service":"feed","user_id":"7","time":"2025-03-01 10:00:00","note":1,"note":2}',
]


def _lines(spark, payloads):
    rows = [(f"landing/feed/dt=2025-03-01/part-{i}.jsonl", i + 1, T0 + dt.timedelta(seconds=i), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.LANDED_EVENTS)


def _check(spark, lines_df):
    rows = lines_df.collect()
    parsed = landing.parse_lines(lines_df).collect()
    by_key = {(r["file_name"], r["line_no"]): r for r in parsed}
    for line in rows:
        reason, event = classify(line["payload"])
        got = by_key[(line["file_name"], line["line_no"])]
        assert got["reason"] == reason, line["payload"]
        if event:
            for col in landing.EVENT_COLUMNS:
                assert plain(got[col]) == plain(event[col]), (col, line["payload"])


def test_crafted_lines(spark):
    _check(spark, _lines(spark, CRAFTED))


def test_escaped_and_raw_unicode_are_one_event(spark):
    events, _ = landing.ingest(_lines(spark, CRAFTED))
    androids = [r for r in events.collect() if r["os"] == "Android"]
    assert len(androids) == 1
    assert plain(androids[0]["received_at"]) == plain(T0 + dt.timedelta(seconds=13))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sample_lines(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "landed_events.parquet")
    _check(spark, spark.read.parquet(path))


def test_every_line_is_parsed_or_quarantined(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "landed_events.parquet"))
    parsed = landing.parse_lines(lines)
    total = lines.count()
    valid = parsed.where("reason IS NULL").count()
    _, quarantined = landing.ingest(lines)
    assert valid + quarantined.count() == total
    assert pq.read_metadata(os.path.join(odd, "landed_events.parquet")).num_rows == total


def _file(spark, name, minute, payloads):
    """Made-up lines of one file, all received in one minute."""
    return spark.createDataFrame([(name, i, T0 + dt.timedelta(minutes=minute), p)
                                  for i, p in enumerate(payloads)], schemas.LANDED_EVENTS)


def test_second_ingest_keeps_the_first(spark, scratch):
    """Both files have events and a broken line of one day, and share an event."""
    event = '{{"service":"feed","user_id":{},"time":"2025-03-01 10:00:00"}}'.format
    assert ingest_files(spark, _file(spark, "feed/dt=2025-03-01/a", 5, [event(1), event(2), "{"]), scratch) == 1
    before = {(r.file_name, r.received_at) for r in read_all_events(spark, scratch).select("received_at", F.input_file_name().alias("file_name")).collect()}
    for taken in (1, 0):
        assert ingest_files(spark, _file(spark, "feed/dt=2025-03-01/b", 0, [event(2), event(3), "}"]), scratch) == taken
    got = {r["user_id"]: plain(r["received_at"]).minute for r in read_all_events(spark, scratch).collect()}
    assert read_all_events(spark, scratch).count() == 3 and got == {1: 5, 2: 0, 3: 0}
    assert all(os.path.exists(unquote(urlparse(name).path)) for name, _ in before)
    ingest_files(spark, _file(spark, "no-date", 0, ["{"]), scratch)
    assert sorted(r["file_name"][-1] for r in read_quarantine(spark, scratch).collect()) == ["a", "b", "e"]


def plain_ledger(lines, cutoffs):
    """What each run takes and each file brings, one line at a time."""
    files = {}
    for line in lines:
        files.setdefault(line["file_name"], []).append(line)
    arrival = {name: min(line["received_at"] for line in of) for name, of in files.items()}
    taken, seen, ledger = set(), set(), []
    for run, cutoff in enumerate(cutoffs, 1):
        for name in sorted((n for n in files if n not in taken and (cutoff is None or arrival[n] < cutoff)), key=lambda n: (arrival[n], n)):
            results = [classify(line["payload"]) for line in files[name]]
            events = {tuple(sorted(event.items(), key=lambda i: i[0])) for _, event in results if event}
            ledger.append((name, run, len(results), sum(reason is not None for reason, _ in results), len(events - seen), len(events & seen)))
            seen |= events
            taken.add(name)
    return sorted(ledger)


def test_three_runs_keep_the_ledger(spark, odd, scratch):
    lines = spark.read.parquet(os.path.join(odd, "landed_events.parquet"))
    cutoffs = [dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc), None]
    for cutoff in cutoffs:
        ingest_files(spark, lines, scratch, cutoff)
    columns = ["file_name", "run", "lines", "invalid_lines", "new_events", "known_events"]
    rows = [{**r.asDict(), "received_at": plain(r["received_at"]).replace(tzinfo=dt.timezone.utc)} for r in lines.collect()]
    assert sorted(tuple(r) for r in read_ledger(spark, scratch).select(*columns).collect()) == plain_ledger(rows, cutoffs)
    expected = {}
    for row in rows:
        _, event = classify(row["payload"])
        if event:
            key = tuple(plain(event[c]) for c in landing.EVENT_COLUMNS)
            expected[key] = min(plain(row["received_at"]), expected.get(key, dt.datetime.max))
    assert rows_of(read_all_events(spark, scratch)) == sorted(((*key, at) for key, at in expected.items()), key=repr)
    assert ingest_files(spark, lines, scratch) == 0


def test_compaction_changes_files_only(spark, scratch):
    """Made-up files that bring events of two days one after the other, with a copy that was
    received earlier."""
    event = '{{"service":"{}","user_id":{},"time":"2025-03-0{} 10:00:00"}}'.format
    files = [(5, [event("feed", 1, 1), event("feed", 2, 1), event("message", 1, 2)]), (6, [event("feed", 3, 1), event("feed", 4, 1)]),
             (0, [event("feed", 1, 1), event("feed", 5, 2)]), (7, [event("feed", 6, 1)])]
    for i, (minute, payloads) in enumerate(files):
        ingest_files(spark, _file(spark, f"{i}", minute, payloads), scratch)
    began, before = read_all_events(spark, scratch), rows_of(read_all_events(spark, scratch))
    assert len(before) == 7

    def days():
        return {(r["service"], r["event_date"].day): (r["events"], r["files"]) for r in stored_days(spark, scratch).collect()}

    assert days() == {("feed", 1): (5, 4), ("feed", 2): (1, 1), ("message", 2): (1, 1)}
    assert compact_events(spark, scratch, events_per_file=4) == 1 and compact_events(spark, scratch, events_per_file=4) == 0
    after = days()
    assert after.pop(("feed", 1)) in {(5, 1), (5, 2)} and after == {("feed", 2): (1, 1), ("message", 2): (1, 1)}
    assert rows_of(read_all_events(spark, scratch)) == rows_of(began) == before
    ingest_files(spark, _file(spark, "later", 9, [event("feed", 1, 1), event("feed", 7, 1)]), scratch)
    assert len(rows_of(read_all_events(spark, scratch))) == 8
    assert compact_events(spark, scratch) == 1 and days()["feed", 1] == (6, 1)
    assert set(before) < set(rows_of(read_all_events(spark, scratch)))


def test_unfinished_run_is_not_read(spark, scratch, monkeypatch):
    event = '{{"service":"feed","user_id":{},"time":"2025-03-01 10:00:00"}}'.format
    ingest_files(spark, _file(spark, "a", 0, [event(1)]), scratch)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1)), "coalesce", lambda *_: pytest.fail("stopped before the ledger"))
        with pytest.raises(pytest.fail.Exception):
            ingest_files(spark, _file(spark, "b", 1, [event(1), event(2), "{"]), scratch)
    assert read_all_events(spark, scratch).count() == 1 and read_quarantine(spark, scratch).isEmpty()
    ingest_files(spark, _file(spark, "b", 1, [event(1), event(2), "{"]), scratch)
    assert read_all_events(spark, scratch).count() == 2 and read_quarantine(spark, scratch).count() == 1


def test_landing_named_days_leaves_the_others(spark, scratch):
    def events(*times):
        return feed_rows(spark, [(i, "like", f"2025-03-0{t} 10:00:00", 1, 20, "iOS") for i, t in enumerate(times)])

    def landed():
        return sorted(r["event_date"].day for r in read_landed(spark, scratch, "feed").collect())

    land(events(1, 1, 2, 3), scratch, "feed")
    land(events(1, 1, 1, 3, 3), scratch, "feed", [dt.date(2025, 3, 1), dt.date(2025, 3, 2)])
    assert landed() == [1, 1, 1, 3]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        land(events(1), scratch, "feed")
    assert landed() == [1, 1, 1, 3]
