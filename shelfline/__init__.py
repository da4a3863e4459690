"""shelfline: daily retail ingestion and rental reporting as Spark DataFrame jobs.

The package lands source tables and a dated out-of-stock feed as raw daily
snapshots (bronze), deduplicates and validates them into Parquet (silver),
publishes dimension and fact tables to a warehouse (gold), and answers
ranking and audit reports built from joins, grouped aggregates and top-k.

Subpackages:

* ``sources``   - readers for the source tables, lossless CSV snapshots, the
  out-of-stock feed replies, JDBC and the dated REST API.
* ``functions`` - column expressions shared by the jobs (UTC dates, names,
  JSON value typing).
* ``operators`` - reusable DataFrame steps: deduplication, validation gates,
  lookup joins, top-k ranking and dated snapshot storage.
* ``plans``     - the jobs themselves: bronze/silver ingestion, the gold
  warehouse, retail and rental reports, audits and the daily run.
* ``streaming`` - incremental ingestion of feed replies with Structured
  Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
