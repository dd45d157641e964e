"""crossrate: compare how different sources rate the same things, on Spark.

The package ingests raw rating inputs into typed tables, links records across
ID systems with provenance and verification, builds a long rating fact,
normalises scores within each source, measures pairwise divergence, drift over
time and segment effects under explicit controls, profiles coverage and data
quality, and publishes a gated snapshot.  Every step is a lazy
``DataFrame -> DataFrame`` function; Spark plans and executes the work.

Layout:

* ``sources``   -- raw readers with declared schemas, delimited and JSONL
  readers, versioned Parquet sinks.
* ``functions`` -- column expressions (ID cleaning, bands, labels, rounding).
* ``operators`` -- generic operators that take DataFrames, column names and
  thresholds (identity resolution, facts, normalisation, coverage, profiling,
  quality rules).
* ``plans``     -- the film-lake configuration: one function per named job.
* ``streaming`` -- incremental versions of the request-log parse and of the
  yearly rating rollup.
"""

__all__ = ["session"]
