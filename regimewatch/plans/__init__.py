"""Batch jobs. Each takes ``(spark, data_dir)``, reads its input tables and returns a DataFrame.

A job that writes results also takes ``out_dir``, which defaults to a new directory under the cluster's
shared directory. The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
