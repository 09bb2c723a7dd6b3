"""starmart: star-schema loads for a consultation and content app, on Spark.

The library turns a snapshot of operational tables (users, doctors, content,
reactions, consultations, payments, ratings, moods) into dimension and fact
tables, and ships the analytics, audits, streaming jobs and publishing steps
that a data team runs around that daily load.

Layout:

* ``starmart.functions``  column expressions (text cleansing, dates, casts)
* ``starmart.operators``  reusable DataFrame operators (filters, joins,
  aggregates, latest-row-per-key, history unions)
* ``starmart.sources``    table discovery and reading (Parquet folders, JDBC,
  catalog) with declared schemas
* ``starmart.sinks``      overwrite / append / per-run replace publishing
* ``starmart.plans``      the dimension and fact builders, the daily load and
  the analytic jobs
* ``starmart.streaming``  Structured Streaming jobs over the reaction and
  payment feeds
"""

__version__ = "0.1.0"
