"""Profile tables that describe the same thing in different ways and merge them into one.

The package is organised by what the code does:

* ``sources``   – declared schemas, table readers, CSV files and delivered extract lines.
* ``functions`` – column expressions: code lookups, date assembly, text checks.
* ``operators`` – DataFrame-in, DataFrame-out building blocks: profiles, comparisons,
  quality checks, cleaning, stacking and upserts.
* ``plans``     – the named jobs a user runs over a folder of source tables.
* ``streaming`` – the same ingestion as continuously running Structured Streaming jobs.

Every operator is lazy and uses built-in Spark expressions only, so Catalyst can prune
columns, push filters to the scan and keep the work inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
