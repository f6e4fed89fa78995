"""Batch jobs that run against a data directory.

Each function taking ``(spark, data_dir)`` is a standalone job that returns its result. Jobs that
also write output use a scratch directory, delegating to a helper that accepts explicit paths.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
