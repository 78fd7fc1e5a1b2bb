"""Runnable jobs: each takes a Spark session and a dataset folder and returns a DataFrame.

The dataset folder holds one Parquet table per name (``raw_events.parquet``,
``silver_events.parquet``, ...).  Jobs that keep state write it under the
shared folder named by ``spark.checkpoint.dir``.
"""
