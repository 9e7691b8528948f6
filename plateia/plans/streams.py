"""Streaming jobs over the stored tables of a data folder.

The data folder serves as the landing folder: each job streams the files of
one table (``exhibitions``, ``payload_fetches`` or ``drop_files``) and leaves
its checkpoint and snapshot tables in a fresh folder under the shared
checkpoint folder (or ``work`` when given), where a later run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateia.plans.ingest import read_manifest
from plateia.session import work_path
from plateia.streaming import payloads, reports
from plateia.streaming.drops import run_drop_stream
from plateia.sources.tables import read_table, stream_files


# The stream's final totals equal these batch aggregations over the whole table.
STREAM_DAILY_AUDIENCE_SQL = """
SELECT CAST(substr(DT_INICIO_EXIBICAO, 1, 10) AS DATE) AS day,
       CAST(sum(CAST(round_even(PUBLICO, 0) AS BIGINT)) AS BIGINT) AS audience, count(*) AS sessions
FROM exhibitions WHERE DT_INICIO_EXIBICAO IS NOT NULL GROUP BY 1"""

STREAM_TITLE_TOTALS_SQL = """
SELECT TITULO_BRASIL AS title, CAST(sum(CAST(round_even(PUBLICO, 0) AS BIGINT)) AS BIGINT) AS audience,
       count(*) AS sessions, max(DT_REGISTRO) AS last_report
FROM exhibitions GROUP BY 1"""


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or work_path(spark, name)


def stream_daily_audience_job(spark: SparkSession, data_dir: str, work: str | None = None,
                              glob: str = "exhibitions.parquet") -> DataFrame:
    """Daily audience totals kept up to date from the stream of session reports."""
    work = _work(spark, "stream_daily_audience", work)
    stream = reports.report_stream(spark, data_dir, glob)
    reports.run_upserting(reports.daily_totals(stream), ["day"], reports.DAY_TOTALS_SCHEMA,
                          f"{work}/table", f"{work}/checkpoint")
    return reports.latest_totals(spark, f"{work}/table", reports.DAY_TOTALS_SCHEMA)


def stream_title_totals_job(spark: SparkSession, data_dir: str, work: str | None = None,
                            glob: str = "exhibitions.parquet") -> DataFrame:
    """Per-title running totals from the stream of session reports."""
    work = _work(spark, "stream_title_totals", work)
    stream = reports.report_stream(spark, data_dir, glob)
    reports.run_upserting(reports.title_totals(stream), ["title"], reports.TITLE_TOTALS_SCHEMA,
                          f"{work}/table", f"{work}/checkpoint")
    return reports.latest_totals(spark, f"{work}/table", reports.TITLE_TOTALS_SCHEMA)


def stream_payload_cache_upsert_job(spark: SparkSession, data_dir: str, work: str | None = None,
                                    glob: str = "payload_fetches.parquet") -> DataFrame:
    """The payload cache kept at the latest valid payload per film as fetches stream in."""
    work = _work(spark, "stream_payload_cache", work)
    cache = read_table(spark, data_dir, "payload_cache")
    return payloads.run_cache_upsert(spark, cache, data_dir, f"{work}/table", f"{work}/checkpoint", glob)


def ingest_drops_stream_job(spark: SparkSession, data_dir: str, work: str | None = None,
                            glob: str = "drop_files.parquet") -> DataFrame:
    """Continuous ingestion of delivered files, restartable without loading a source twice."""
    work = _work(spark, "ingest_stream", work)
    schema = read_table(spark, data_dir, "drop_files").schema
    stream = stream_files(spark, data_dir, glob, schema)
    return run_drop_stream(spark, stream, read_manifest(spark, data_dir), work, f"{work}/checkpoint")
