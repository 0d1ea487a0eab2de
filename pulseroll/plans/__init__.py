"""Composed plans: per-user activity, summaries and the daily job."""
