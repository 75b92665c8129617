"""Batch jobs and reports.

Each module provides functions over DataFrames or paths, and predefined queries that take a
SparkSession and the data directory containing the tables.
"""
