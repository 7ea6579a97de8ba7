"""starforge: a Spark-native warehouse builder for city service requests.

It takes raw, messy service-request records (staging tables, CSV exports or a
relational database), cleans and deduplicates them, categorizes them by keyword
rules, builds a star schema (one fact, three dimensions) with reproducible
surrogate keys, checks its integrity, publishes it with report views and a flat
extract, and reports on it.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``starforge.functions``  column expressions (text, parsing, lookups, calendar)
* ``starforge.operators``  DataFrame -> DataFrame steps (cleaning, keys, dimensions,
  fact, reports, quality checks, update feed, analytics)
* ``starforge.sources``    readers and writers (Parquet tables, CSV files, JDBC)
* ``starforge.plans``      multi-step runs (star refresh, upserts, layout, export, views)
* ``starforge.streaming``  Structured Streaming jobs
* ``starforge.jobs``       ready-made jobs of ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
