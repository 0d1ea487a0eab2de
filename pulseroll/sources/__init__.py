"""Sources: event tables, landing lines, run requests and relational databases."""

from pulseroll.sources.tables import (all_days, day_slice, on_days, read_feed_actions,
                                      read_landed_events, read_message_actions,
                                      read_run_requests, read_source, table_path,
                                      with_event_date)

__all__ = [
    "all_days", "day_slice", "on_days", "read_feed_actions", "read_landed_events",
    "read_message_actions", "read_run_requests", "read_source", "table_path",
    "with_event_date",
]
