"""Batch jobs. Each takes a SparkSession and a data location, and returns its result as a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under the session's shared
checkpoint directory. Each module has a companion ``*_sql`` module of DuckDB reference queries, which the tests
use to verify the job results.
"""
