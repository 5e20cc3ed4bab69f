"""Predefined queries. Each takes a SparkSession and the directory that contains the input tables.

Queries that write output use a new folder in the session's shared workspace. To choose the output location, call
the underlying job directly. Each module has a `*_sql` counterpart with reference queries in plain DuckDB SQL.
"""
