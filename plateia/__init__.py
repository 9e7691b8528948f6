"""plateia: cinema-attendance analytics on Apache Spark.

The library turns raw screening-session feeds (CSV, JSON, XLSX and Parquet
drops, loose or zipped) into one session table and answers the questions of an
attendance dashboard over it: rankings, daily series, moving averages,
regional breakdowns, data-quality reports and film-catalogue enrichment.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job and nothing is collected on the driver.
"""

__all__ = ["session"]
