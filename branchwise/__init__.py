"""branchwise: retail-bank branch analytics on Apache Spark.

Raw (bronze) tables are typed and stamped into silver, split into
dimensions and rolled up into branch KPIs (gold). Every transform is a
DataFrame-to-DataFrame function built from Spark built-ins; I/O happens
only at the edges (``branchwise.sources``).

Sub-packages:

* ``functions``  column expressions: date/number parsing, safe division, labels
* ``operators``  generic table operators: keep-first, null-safe joins,
                 distributed row positions, window helpers
* ``sources``    layer storage (Parquet), CSV exports and seeds, JDBC
* ``plans``      the bank jobs: silver typing, dimensions, KPIs, audits, runs
* ``streaming``  Structured Streaming and incremental loads of transactions
"""

DEFAULT_RUN_TS = "2025-01-01 00:00:00"
