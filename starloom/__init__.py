"""starloom: dimensional ETL and analytics on Spark DataFrames.

The package ingests raw listening logs, song catalogues and travel arrival
extracts, reshapes them into star schemas and query-shaped tables, loads them
in full or incrementally, checks their quality and answers analytical
questions.  Every step is a DataFrame transformation that Catalyst plans and
the cluster executes; nothing row-shaped passes through the Spark driver.

Layout:

* ``sources``   -- readers for raw JSON, CSV, Parquet and text code files.
* ``functions`` -- Column expressions (time decoding, keys, text cleanup).
* ``operators`` -- reusable DataFrame operators (joins, upserts, dense IDs,
  ordered scans, quality checks, sinks, sketches, graph iterations).
* ``plans``     -- the music and travel models built from those operators.
* ``streaming`` -- Structured Streaming loads and monitors.
* ``jobs``      -- entry points taking ``(spark, tables_dir)`` that read a
  folder of Parquet tables and return a result DataFrame.
"""

__version__ = "0.1.0"
