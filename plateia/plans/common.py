"""Shared pieces of the jobs: default parameters, the canonical read and SQL fragments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.operators.facets import most_shown_title
from plateia.operators.filters import as_date, filter_period
from plateia.sources.exhibitions import read_canonical, read_raw

# Default period of the dashboard panels and of the whole-table per-title panels.
PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2023, 12, 31)
FULL_START = dt.date(2018, 1, 1)
FULL_END = dt.date(2024, 12, 31)
DEFAULT_STATES = ("SP", "RJ")
DEFAULT_TODAY = dt.date(2030, 1, 1)

# Canonical projection of the raw master in SQL (DuckDB dialect); every
# SQL statement of the library starts from it.
CANONICAL_CTE = """
canonical AS (
  SELECT TITULO_BRASIL AS title,
         CAST(substr(DT_INICIO_EXIBICAO, 1, 10) AS DATE) AS day,
         UF_SALA_COMPLEXO AS state,
         MUNICIPIO_SALA_COMPLEXO AS city,
         CAST(round_even(PUBLICO, 0) AS BIGINT) AS audience
  FROM exhibitions
)"""

PERIOD_CTE = CANONICAL_CTE + """,
period AS (
  SELECT * FROM canonical WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
)"""


def canonical_rows(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Canonical rows of the whole raw master."""
    return read_canonical(spark, data_dir, extra)


def period_rows(spark: SparkSession, data_dir: str, start, end, extra: list[str] | None = None) -> DataFrame:
    """Canonical rows with day in the inclusive period."""
    lo, hi = as_date(start), as_date(end if end is not None else start)
    return filter_period(read_canonical(spark, data_dir, extra, period=(lo, hi)), lo, hi)


def rows_of_title(df: DataFrame, title: str | None, catalogue: DataFrame | None = None) -> DataFrame:
    """Rows of one title; without a title, rows of the title shown most often.

    The most shown title is counted over ``catalogue`` (a ``title`` column of
    the whole table) when given, else over ``df``.  It is a one-row frame
    joined by broadcast (its size is one row by construction), so no value
    travels through the driver.
    """
    if title is not None:
        return df.where(F.col("title") == F.lit(title))
    counted = df if catalogue is None else catalogue
    return df.join(F.broadcast(most_shown_title(counted)), "title", "left_semi")


def all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title of every session row of the whole table."""
    return read_raw(spark, data_dir).select(F.col("TITULO_BRASIL").alias("title"))
