"""Batch jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also accept ``out_dir``,
the store directory, which defaults to a new subdirectory of the shared directory. Each job's
transformations take and return DataFrames, so they can be reused with any data source.
"""
