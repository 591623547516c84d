"""tillroll: DataFrame jobs for cleaning, reshaping and reporting on retail sales exports with PySpark.

The package is organised by role:

- ``sources``: readers for the raw exports (Parquet tables, CSV text, JSON Lines feeds) and
  descriptive scans (schema report, file inventory).
- ``functions``: column expressions (number parsing, label lookups, dates, text splitting, the
  user-defined square).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (typing and validation, deduplication,
  joins, aggregates, pivots, distributed global windows, sorts, unions, as-of lookups).
- ``sinks``: writes with explicit modes, safe overwrite, CSV round trips, catalog tables, batch
  appends with a commit log and keyed merges.
- ``streaming``: Structured Streaming ingest, late-row routing, resend removal and running totals.
- ``plans``: the named jobs, each a function of ``(spark, base_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
