"""DataFrame-to-DataFrame operators of the daily activity pipeline."""
