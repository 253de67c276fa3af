"""Structured Streaming jobs over the customer change feed.

Every job reads arriving Parquet files of the feed with a fixed schema, drops redelivered
changes with a watermark-bounded de-duplication, and writes each micro-batch under its
batch id, so that a batch replayed after a restart overwrites itself instead of adding rows.
"""
