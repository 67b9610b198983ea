"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that wraps a table-writing job runs it against a scratch warehouse in the cluster's shared directory
and returns the output. To persist the tables, call the job in ``jobs`` or ``streaming`` with your own root path.

Each module has a matching ``_sql`` module with equivalent DuckDB reference queries for the tests.
"""
