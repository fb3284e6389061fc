"""Batch jobs for bibliographic records.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that also write tables take an `output_dir`. Each `<name>_sql` module provides DuckDB reference
queries that the tests use to validate the results of `<name>`.
"""
