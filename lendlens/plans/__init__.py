"""Runnable queries and jobs.

Each query takes ``(spark, data_dir)``: a session and a folder holding the
tables as ``<name>.parquet``.  It returns a DataFrame and collects nothing.
"""
