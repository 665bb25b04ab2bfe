"""Batch jobs. Each takes ``(spark, data_dir)``, reads its input tables from that directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each group of jobs has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
