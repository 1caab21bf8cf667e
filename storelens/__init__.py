"""storelens: retail, app-catalogue and candy-tally analytics on Apache Spark.

Every report is a composition of Spark DataFrame operations, so the same code
runs on a laptop (``local[*]``) and on a cluster.  The package is organised as

* ``storelens.functions`` - column expressions (money rounding, strict parsing),
* ``storelens.sources``   - table readers, file readers and writers,
* ``storelens.operators`` - ``DataFrame -> DataFrame`` building blocks,
* ``storelens.plans``     - jobs that read a folder of tables and return a report,
* ``storelens.streaming`` - Structured Streaming jobs over the same tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
