"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries that persist their output write it to a new directory under ``spark.checkpoint.dir``, then
read it back and return it. To set the output paths, call the underlying job or use the CLI. The
``*_sql`` modules compute the same results in DuckDB SQL as an independent cross-check.
"""
