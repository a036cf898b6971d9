"""Whole jobs and named queries.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` is a
folder holding one Parquet table per name (``flow_log.parquet`` and so on),
and returns a DataFrame. Jobs with side effects run them before returning and
hand back a DataFrame read from what they wrote.
"""
