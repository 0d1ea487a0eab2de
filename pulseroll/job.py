"""Command-line entry point of the daily job (one Spark application per run).

    python -m pulseroll.job --feed PATH_OR_TABLE --messages PATH_OR_TABLE \
        --wide analytics.segment_daily --long analytics.dimension_daily \
        [--as-of YYYY-MM-DD] [--mode replace_day|append] [--backfill FIRST LAST]

Without ``--as-of`` the run reports on yesterday (UTC). ``--backfill`` replaces
every report day from FIRST to LAST instead of running one day.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pulseroll.plans.daily import MODES, REPLACE_DAY, backfill_days, run_daily
from pulseroll.sinks.tables import long_table, wide_table
from pulseroll.sources.tables import read_feed_actions, read_message_actions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--feed", required=True, help="feed events: Parquet path or table")
    parser.add_argument("--messages", required=True, help="message events: path or table")
    parser.add_argument("--wide", default="segment_daily", help="wide summary table")
    parser.add_argument("--long", default="dimension_daily", help="long summary table")
    parser.add_argument("--as-of", help="logical run date; the report day is the day before")
    parser.add_argument("--mode", choices=MODES, default=REPLACE_DAY)
    parser.add_argument("--backfill", nargs=2, metavar=("FIRST", "LAST"))
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName("pulseroll-daily")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .getOrCreate())
    feed = read_feed_actions(spark, args.feed)
    messages = read_message_actions(spark, args.messages)
    wide, long = wide_table(args.wide), long_table(args.long)
    if args.backfill:
        rows = backfill_days(spark, feed, messages, wide, long, *args.backfill)
    else:
        rows = run_daily(spark, feed, messages, wide, long, args.as_of, args.mode)
    print(f"wide rows stored: {rows.count()}")


if __name__ == "__main__":
    main()
