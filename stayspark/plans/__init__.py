"""Predefined batch jobs. Each takes a SparkSession and a table directory, and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB reference queries for testing the
exact (non-approximate) jobs.
"""
