"""Predefined queries: each takes a SparkSession and the log directory, and returns a DataFrame.

A plan that runs a job uses a new temporary directory and returns the output that the job wrote. The
``*_SQL`` constant next to each plan is the equivalent DuckDB query, and the tests compare their
results.
"""
