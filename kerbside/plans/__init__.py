"""Predefined queries over a capture. Each takes a SparkSession and the capture directory.

Queries that run a job write to a new path under ``spark.checkpoint.dir`` and return the job's output.
Each ``<name>_sql`` module defines the expected results of ``<name>`` in DuckDB SQL, for use in tests.
"""
