"""Analytical queries that do not modify the source tables.

Each function of ``(spark, data_dir)`` reads a data directory or a lake and returns its result.
"""
