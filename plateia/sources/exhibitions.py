"""The session table: raw master rows and their canonical projection.

The raw master keeps the feed's own column names.  Analytic operators work on
the five canonical columns ``title, day, state, city, audience``; the
projection is done once, here, so that every query reads only the columns it
needs (Parquet column pruning) and converts them the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.functions.columns import session_day, whole_audience
from plateia.session import table_path

# Raw feed columns, in the order the master table stores them.
RAW_COLUMNS = [
    "DT_INICIO_EXIBICAO", "TITULO_ORIGINAL", "TITULO_BRASIL", "CPB_ROE", "PAIS_OBRA",
    "REGISTRO_SALA", "NOME_SALA", "REGISTRO_COMPLEXO", "NOME_COMPLEXO",
    "RAZAO_SOCIAL_EXIBIDORA", "MUNICIPIO_SALA_COMPLEXO", "UF_SALA_COMPLEXO",
    "PUBLICO", "DT_REGISTRO",
]

START = "DT_INICIO_EXIBICAO"
TITLE = "TITULO_BRASIL"
STATE = "UF_SALA_COMPLEXO"
CITY = "MUNICIPIO_SALA_COMPLEXO"
AUDIENCE = "PUBLICO"
EXHIBITOR = "RAZAO_SOCIAL_EXIBIDORA"
REPORTED = "DT_REGISTRO"
CODE = "CPB_ROE"

# Stored schema of the session master (given explicitly so that no job is
# spent inferring it from file footers).
RAW_SCHEMA = ("DT_INICIO_EXIBICAO string, TITULO_ORIGINAL string, TITULO_BRASIL string, CPB_ROE string, "
              "PAIS_OBRA string, REGISTRO_SALA bigint, NOME_SALA string, REGISTRO_COMPLEXO bigint, "
              "NOME_COMPLEXO string, RAZAO_SOCIAL_EXIBIDORA string, MUNICIPIO_SALA_COMPLEXO string, "
              "UF_SALA_COMPLEXO string, PUBLICO double, DT_REGISTRO timestamp_ntz")

CANONICAL_COLUMNS = ["title", "day", "state", "city", "audience"]
CANONICAL_SCHEMA = "title string, day date, state string, city string, audience bigint"


def read_raw(spark: SparkSession, data_dir: str, name: str = "exhibitions") -> DataFrame:
    """The raw session master as stored (Parquet), all columns of :data:`RAW_SCHEMA`."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, name))


def canonical(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project raw rows to ``title, day, state, city, audience``.

    ``day`` is the calendar date of the session start (time of day dropped;
    unreadable text fails the job), ``audience`` the admissions rounded half to
    even.  Text columns are kept exactly as stored.  ``extra`` raw columns are
    carried along unchanged after the canonical five.
    """
    cols = [
        F.col(TITLE).alias("title"),
        session_day(START).alias("day"),
        F.col(STATE).alias("state"),
        F.col(CITY).alias("city"),
        whole_audience(AUDIENCE).alias("audience"),
    ]
    return raw.select(*cols, *[F.col(c) for c in (extra or [])])


def read_canonical(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
                   period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Canonical rows of the raw master found in ``data_dir``.

    With ``period``, only sessions of its days.  Every start text is converted
    first, so an unreadable one fails the job for any period.  A stored canonical
    table (:func:`read_canonical_table`) skips the months outside a period.
    """
    rows = canonical(read_raw(spark, data_dir), extra)
    return rows if period is None else rows.where(F.col("day").between(*map(F.lit, period)))


def read_canonical_table(spark: SparkSession, path: str,
                         period: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """A canonical table written by :func:`write_canonical` (partitioned by month).

    With ``period``, the month folders outside it are pruned and the day range
    is pushed into the Parquet scan.
    """
    df = spark.read.schema(CANONICAL_SCHEMA + ", month string").parquet(path)
    if period is not None:
        lo, hi = period
        df = df.where(F.col("month").between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m"))
                      & F.col("day").between(F.lit(lo), F.lit(hi)))
    return df.select(*CANONICAL_COLUMNS)


def write_canonical(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store canonical rows partitioned by calendar month of ``day``.

    Rows are range-partitioned by day before the write, so each task covers a
    short run of days and writes into one or two month folders; a busy month is
    spread over many tasks instead of landing in one.  The month column is
    derived, so period filters prune folders.
    """
    (df.withColumn("month", F.date_format("day", "yyyy-MM"))
       .repartitionByRange("day")
       .sortWithinPartitions("day")
       .write.mode(mode).partitionBy("month").parquet(path))
