"""Ready-made reports over a source folder.

Each report is a function ``(spark, source_dir, **parameters) -> DataFrame``
that reads the event tables from ``source_dir`` (one ``<table>.parquet`` per
table), runs one job of the library and returns its result. Parameters default
to the reports' example settings (report day 2025-03-15, run date 2025-03-16,
range 2025-03-01 to 2025-03-28); pass them explicitly for production runs.
"""
