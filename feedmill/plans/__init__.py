"""Batch jobs for the club feed.

Each module implements a job as functions that take DataFrames and paths. Its ``(spark, data_dir)`` entry points run the
job on a directory of input tables and write to a new working directory.
"""
