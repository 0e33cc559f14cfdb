"""Batch jobs and reports.

Each module defines functions on DataFrames or paths that take all their settings as arguments.
These are followed by named queries, which take ``(spark, data_dir)`` and run a job with default
settings on the tables in a data directory. Named queries write any output to the shared
checkpoint directory.
"""
