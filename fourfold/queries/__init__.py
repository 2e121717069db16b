"""Predefined queries over a directory of stored tables.

Each takes (spark, data_dir) and returns a DataFrame. Queries that run a job write to a new temporary
directory in the shared scratch space; call the job directly to keep its output. The `*_sql` modules
provide reference implementations in DuckDB SQL, which the tests compare against.
"""
