"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write files also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Reusing an `out_dir` resumes or overwrites the previous run.

A query module's `<name>_sql` counterpart is an independent reference implementation in DuckDB SQL.
"""
