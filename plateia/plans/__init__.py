"""Runnable jobs: each reads stored tables from a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)`` plus keyword parameters with the dashboard's
defaults.  SQL constants beside a job state the same result in portable SQL
over the same tables; the test-suite runs them in DuckDB as an independent check.
"""
