"""Predefined queries over a directory containing the five standard tables (see `tables`).

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write their output to
a new directory in the shared workspace and return the data read back from it.

Most queries have a matching `*_SQL` constant: a simple reference implementation in DuckDB SQL that
is not designed to scale. The tests compare each query's output with its reference SQL.
"""
