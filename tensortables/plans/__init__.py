"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query applies operators or a job to the tables in a data directory. Queries that run a job write
to a new path in the shared directory; call the job directly to choose the output path.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent,
over views named after the tables. Tests compare the query's output against this reference.
"""
