"""Batch jobs.

A job is a function that takes `(spark, data_dir)`, reads the tables in the data directory and
returns a DataFrame. Jobs that write results also take an `output` directory. Each job is defined
alongside its underlying transformation, which accepts DataFrames from any source.
"""
