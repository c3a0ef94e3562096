"""Predefined queries that take ``(spark, data_dir)`` and read a directory of ``<table>.parquet`` inputs.

A query that wraps a job runs it to completion in a scratch directory and returns the job's stored
output. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
