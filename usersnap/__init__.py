"""usersnap: clean, store and summarise daily user-record snapshots with Spark.

The package is organised the way a Spark job is built:

* ``functions``  column expressions (country title-case, date parsing, IP
  validity, e-mail domain, integer ids), all JVM-side built-ins.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning,
  frequencies, extremes, change detection, connected components, ...).
* ``sources``    readers and writers: landed JSON files, parquet tables,
  JDBC, catalog tables.
* ``plans``      the jobs: each takes ``(spark, tables_dir)`` and returns a
  DataFrame, reading the project tables from ``tables_dir``.
* ``streaming``  Structured Streaming jobs over a landing folder.
* ``session``    the Spark settings the jobs are written for.
* ``workspace``  where jobs write: the session's shared checkpoint folder.
"""

__version__ = "0.1.0"
