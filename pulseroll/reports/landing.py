"""Reports over the raw landing lines. Each stores what it reads in a folder of its own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseroll.plans.daily import backfill_days
from pulseroll.plans.ingest import compact_events, ingest_files, read_actions, read_all_events, read_ledger, read_quarantine, stored_days
from pulseroll.reports.daily import FIRST_DAY, LAST_DAY
from pulseroll.sources.tables import read_landed_events, table_path
from pulseroll.storage import fresh_location, fresh_summary_tables

CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
WEEKS = tuple(dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in (8, 15, 22))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed_events(spark, table_path(source_dir, "landed_events"))


def ingest_landed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the landing lines into feed and message event tables and a quarantine.

    Returns the distinct valid events as stored in the two event tables.
    """
    root = fresh_location(spark, "ingest")
    ingest_files(spark, _lines(spark, source_dir), root)
    return read_all_events(spark, root)


def quarantine_landed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing line that fails validation, with its reason, as stored in quarantine."""
    root = fresh_location(spark, "ingest")
    ingest_files(spark, _lines(spark, source_dir), root)
    return read_quarantine(spark, root)


def ingest_new_files(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Ingest in two runs, the first of the files that arrived before ``cutoff``, the second
    of all others. Returns the ledger: what each file brought, and in which run."""
    root, lines = fresh_location(spark, "ingest"), _lines(spark, source_dir)
    ingest_files(spark, lines, root, cutoff)
    ingest_files(spark, lines, root)
    return read_ledger(spark, root).select("file_name", "run", "lines", "invalid_lines", "new_events", "known_events")


def compact_stored_events(spark: SparkSession, source_dir: str, cutoffs: Sequence[dt.datetime] = WEEKS) -> DataFrame:
    """Ingest in several runs, then merge the small files that they left. Returns the stored
    days with their events and files."""
    root, lines = fresh_location(spark, "ingest"), _lines(spark, source_dir)
    for cutoff in (*cutoffs, None):
        ingest_files(spark, lines, root, cutoff)
    compact_events(spark, root)
    return stored_days(spark, root).select("service", "event_date", "events", "files")


def landing_to_summaries(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                         last: dt.date = LAST_DAY) -> DataFrame:
    """From landing lines to both summary tables: ingest the lines, then report each day of
    the range from its own stored events. Returns the wide rows of the range."""
    root = fresh_location(spark, "ingest")
    ingest_files(spark, _lines(spark, source_dir), root)
    wide, long = fresh_summary_tables(spark, "landing")
    return backfill_days(spark, *read_actions(spark, root), wide, long, first, last)
