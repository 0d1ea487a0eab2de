"""Sinks: day-partitioned output tables and relational databases."""
