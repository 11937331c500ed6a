"""Named queries over a data directory. Each function takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a write job passes it a new scratch directory and returns the output written there. Where a
query can be expressed in plain SQL, a ``<QUERY>_SQL`` constant next to the function holds the DuckDB equivalent,
over views named after the tables. The tests assert that both return the same result.
"""
