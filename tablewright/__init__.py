"""tablewright: clean, ingest and query warehouse tables with Spark.

The package is organised by the kind of work:

* ``functions``  - column expressions (trimming, ID and phone patterns, lenient
  dates, device times, coordinates) shared by every job;
* ``sources``    - delimited text, catalog and JDBC snapshots, table profiles;
* ``operators``  - the cleaning rules, the rule chain with its report, and
  skew-safe helpers for ordered per-key work;
* ``plans``      - the jobs and analytics built from those parts;
* ``streaming``  - Structured Streaming versions of the cleaning and
  bookkeeping jobs.
"""

__version__ = "0.1.0"
