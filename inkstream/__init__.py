"""inkstream: Spark-native ingestion and querying of JSON news-article streams.

The package is organised by role:

* ``functions`` -- column expressions (strict JSON parsing, byte codecs,
  keyword predicates, display formatting).  They compile to built-in Spark
  expressions, so they run inside whole-stage codegen on the executors.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations that work the
  same on batch tables and inside streaming micro-batches.
* ``sources`` -- readers and writers for the storage forms the jobs use: the
  landing folder of feed lines, archive files, the partitioned topic log, the
  keyed article table and the cell store.
* ``streaming`` -- Structured Streaming jobs (filter-and-store, headlines,
  relay, fan-out, per-rule tables) built from the pieces above.
* ``plans`` -- batch jobs and the named queries over a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
