"""clickpulse: clickstream analytics on Spark DataFrames.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans the whole job: filters reach the
Parquet scan, aggregations combine map-side and joins pick their strategy at
run time under adaptive execution.

Sub-packages:

* ``sources``   - reading the raw tables with explicit schemas; result sinks.
* ``functions`` - column expressions: text parsing, ratios, labels, salts.
* ``operators`` - the jobs: ingest, sessions, sampling, categories, pages,
  products, user activity, skew-aware joins and sketches.
* ``plans``     - task parameters and the four task reports, task runner.
* ``streaming`` - incremental versions of ingest and the session, hour, area
  and page-pair jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
