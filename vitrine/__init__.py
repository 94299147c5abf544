"""Marketplace analytics on Spark.

Reports over orders, items, payments, reviews, products, customers, sellers and
postcode samples of an online marketplace, written as DataFrame functions that
Catalyst plans and Spark executes in parallel.

Layout:

* ``sources``   - declared schemas, table loading, typed ingest, versioned table store, CSV sinks
* ``functions`` - column helpers: exact half-up ratios, dates, checked broadcasts
* ``operators`` - reusable relational building blocks: range lookup, route pairing, quantiles,
  heavy hitters
* ``plans``     - the reports themselves, one module per subject
* ``streaming`` - incremental and Structured Streaming versions of reports
* ``jobs``      - every report as a function of ``(spark, root)`` reading the tables under ``root``
"""

from vitrine.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
