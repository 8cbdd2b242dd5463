"""feedstage: incremental loading of custodial position and transaction feeds into staging tables, on Spark.

Subpackages:

* ``functions`` — lenient parsers for amounts, dates, timestamps and integers as
  native Spark expressions.
* ``sources`` — the feed store's listing and raw-line tables.
* ``operators`` — cleaning and mapping, schema conformance, the load ledger and
  the reports built over cleaned lines.
* ``sinks`` — staging-table writers (catalog table or JDBC).
* ``plans`` — the load runs and the ready-to-run jobs over a store folder.
* ``streaming`` — listing-driven streams with checkpoints.
"""
