"""Runnable jobs: each reads tables from a directory, processes them and returns the result.

Every job has the signature ``job(spark, data_dir, *, options...)``. Jobs that write output take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB reference queries for the default options. The
tests compare each job with its query, and the queries document what each job computes.
"""
