"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is an archive of the raw tables (see ``emotally.sources.archive``). A query that runs a
job points it at a scratch directory and returns the output written there. Most queries have an
equivalent DuckDB ``.sql`` file alongside them, which the tests use to verify the result.
"""
