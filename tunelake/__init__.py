"""Spark library that turns a lake of small JSON activity-log and song-catalog
files into an analytics-ready star schema, and the reports built on it.

Subpackages:

* ``sources``   - JSON and Parquet readers and writers, file listing, compaction
* ``functions`` - column expressions (UTC calendar parts, keys, name keys)
* ``operators`` - reusable DataFrame operators (dedup, lookup join, top-k,
  sessions, graph and sketch operators)
* ``plans``     - the star schema, the ETL job, incremental loads and reports
* ``streaming`` - Structured Streaming ingestion and aggregations
"""

__version__ = "0.1.0"
