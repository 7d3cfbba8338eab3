"""Runnable jobs: each binds operators to the tables stored under a root folder.

Every job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet``, and returns the result DataFrame (lazy unless the job
writes a table).
"""
