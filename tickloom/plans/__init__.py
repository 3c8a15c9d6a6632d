"""Predefined queries over a market data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or run a stream use a new directory under ``spark.checkpoint.dir`` and return
the data they wrote. To keep those tables, call the job in :mod:`tickloom.jobs` or
:mod:`tickloom.streaming` with your own output path.

Where a query can be expressed in plain SQL, an adjacent ``<NAME>_SQL`` constant provides a DuckDB reference
implementation that is not designed to scale. The tests validate the query against it.
"""
