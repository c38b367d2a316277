"""Predefined queries. Each takes a SparkSession and an extract folder and returns a DataFrame.

The run timestamp and the policy are keyword arguments. Queries that write take an ``output_dir``,
which defaults to a new folder under ``spark.checkpoint.dir``.
"""
