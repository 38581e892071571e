"""placeflow: recruitment-firm analytics as lazy Spark DataFrame jobs.

The package turns applicant-tracking extracts (jobs, submissions, pipeline
activities, invoices, forecasts, contracts, org charts, candidates), landed
cost files and uploaded workbooks into revenue, contribution, receivables,
cash-flow, funnel, bonus, statement and data-quality reports.

Layout:

* ``sources``   - typed table access, extract loading, profiling, API pages.
* ``functions`` - column expressions and business rule ladders.
* ``operators`` - reusable relational building blocks (as-of join,
  substring-key join, tree flattening, fill-down, exact medians).
* ``plans``     - the reports themselves, each a ``Tables -> DataFrame``
  function plus a ``(spark, path)`` job wrapper.
* ``streaming`` - incremental file ingestion with Structured Streaming.
"""

from placeflow.settings import Settings

__all__ = ["Settings"]
