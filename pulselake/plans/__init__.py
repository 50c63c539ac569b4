"""Batch jobs.

Each module contains pure ``DataFrame -> DataFrame`` transformations and the ``(spark, data_dir)`` jobs that connect
them to storage. An accompanying ``.sql`` file provides the equivalent DuckDB SQL for the tests.
"""
