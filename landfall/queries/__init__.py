"""Prebuilt jobs and reports over a folder of landing tables.

Each is a function that takes `(spark, landing)` and returns a DataFrame. Queries that write use a
new warehouse in the cluster's shared folder and return the data read back from it. Each module has
a companion `_sql` module with equivalent DuckDB queries, and the tests compare their results.
"""
