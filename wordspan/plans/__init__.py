"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the jobs directly to choose the
location. If a query's result can be expressed in SQL, its package includes a DuckDB SQL file of the same name.
"""
