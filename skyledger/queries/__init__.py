"""Expose every job as a function of ``(spark, data_dir)`` over a directory of input tables.

Use these to inspect a snapshot of the tables or to dry-run a job before it touches a real store.
Jobs that modify a table run against a copy in a scratch store, leaving the input directory
unchanged. Timestamps are returned as timezone-naive UTC, independent of the session time zone.
"""
