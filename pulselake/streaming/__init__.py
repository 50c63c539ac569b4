"""Structured Streaming jobs.

Each module has a ``start_*`` function that takes any streaming DataFrame and returns the running query, and a job
that takes ``(spark, data_dir)``, runs the query over all available landing data and returns the stored result.
"""
