"""ledgerlens: bookkeeping analytics for a produce farm, built on PySpark.

The package turns raw spreadsheet exports (costs, sales, deposits,
withdrawals, the customer book and harvest forms) into typed ledgers,
validates new entries in batches and computes the report tables behind
the costs, sales, customers, harvests and cash pages.

Layout:

* ``functions`` -- column expressions: text cleaning, day-first dates,
  amounts, labels, calendar columns and display formatting.
* ``sources`` -- raw schemas, scans, the ledger loaders and the sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks: filters,
  intake rules, aggregates, numbering, identity resolution, sketches.
* ``plans`` -- the named jobs, each reading raw tables from a folder.
* ``streaming`` -- Structured Streaming versions of the ledger jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
