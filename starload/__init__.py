"""Spark-native loader for a sales data warehouse.

The package turns an ERP extract of orders, order lines, returns and their
master data into a star schema (six dimensions and two facts), keeps that
warehouse up to date incrementally, and audits both sides.

Layout:

* ``functions`` - column expressions: composite keys, null/NaN handling, flags.
* ``sources``   - readers that apply the declared source schemas (Parquet, JDBC).
* ``operators`` - reusable DataFrame operators: de-duplication, upsert and
  change detection, quarantine of constraint breakers, constraint checks.
* ``plans``     - the dimension and fact builders, reports, audits and the
  whole-warehouse pipeline with its versioned Parquet storage.
* ``streaming`` - Structured Streaming variants of the loads.
"""

from starload.rules import LoadRules

__all__ = ["LoadRules"]
