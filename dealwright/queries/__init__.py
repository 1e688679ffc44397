"""Queries that run directly against an export directory, as functions of `(spark, export_dir)`.

Each query computes only the data it needs. Most have an independent SQL reference implementation in `sql/`,
which the tests use to verify their results.
"""
