"""Structured Streaming jobs that read a directory of incoming Parquet files.

By default a job processes the available data and returns, which suits scheduled runs; with
``every_seconds`` it keeps running. Progress is checkpointed under its ``output`` directory and
every write is idempotent, so a restarted job resumes without losing or duplicating rows.
"""
