"""Feed-quality jobs: defect profile, copies, namesakes, title variants,
validation of the master, and film identity through registry codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.operators import components, quality
from plateia.session import work_path
from plateia.sources.exhibitions import RAW_COLUMNS, read_raw, write_canonical

DATA_QUALITY_PROFILE_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM exhibitions GROUP BY ALL),
d AS (SELECT *, CASE WHEN regexp_full_match(DT_INICIO_EXIBICAO, '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
                     THEN try_cast(substr(DT_INICIO_EXIBICAO, 1, 10) AS DATE) END AS day FROM g)
SELECT sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (WHERE DT_INICIO_EXIBICAO IS NULL), 0)::BIGINT AS null_day,
  coalesce(sum(n) FILTER (WHERE regexp_full_match(DT_INICIO_EXIBICAO, '\\d{4}-\\d{2}-\\d{2}')), 0)::BIGINT AS date_only_day,
  coalesce(sum(n) FILTER (WHERE DT_INICIO_EXIBICAO IS NOT NULL AND day IS NULL), 0)::BIGINT AS bad_day,
  coalesce(sum(n) FILTER (WHERE TITULO_BRASIL IS NULL), 0)::BIGINT AS null_title,
  coalesce(sum(n) FILTER (WHERE regexp_matches(TITULO_BRASIL, '^\\s|\\s$')), 0)::BIGINT AS padded_title,
  coalesce(sum(n) FILTER (WHERE UF_SALA_COMPLEXO IS NULL), 0)::BIGINT AS null_state,
  coalesce(sum(n) FILTER (WHERE MUNICIPIO_SALA_COMPLEXO IS NULL), 0)::BIGINT AS null_city,
  coalesce(sum(n) FILTER (WHERE PUBLICO IS NULL OR isnan(PUBLICO)), 0)::BIGINT AS null_audience,
  coalesce(sum(n) FILTER (WHERE PUBLICO = 0), 0)::BIGINT AS zero_audience,
  coalesce(sum(n) FILTER (WHERE isfinite(PUBLICO) AND PUBLICO <> floor(PUBLICO)), 0)::BIGINT AS fractional_audience,
  coalesce(sum(n) FILTER (WHERE PUBLICO < 0), 0)::BIGINT AS negative_audience,
  coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows,
  coalesce(sum(n) FILTER (WHERE DT_REGISTRO > CAST(day AS TIMESTAMP) + INTERVAL 30 DAY), 0)::BIGINT AS late_reports
FROM d"""


def data_quality_profile_job(spark: SparkSession, data_dir: str, lateness_days: int = 30) -> DataFrame:
    """One row of defect counts over the whole session master."""
    return quality.quality_profile(read_raw(spark, data_dir), lateness_days)


DUPLICATE_SESSIONS_SQL = """
SELECT *, count(*) AS copies FROM exhibitions GROUP BY ALL HAVING count(*) >= 2"""


def duplicate_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows reported more than once, with their number of copies."""
    return quality.duplicate_sessions(read_raw(spark, data_dir).select(*RAW_COLUMNS))


CITY_NAMESAKES_SQL = """
SELECT MUNICIPIO_SALA_COMPLEXO AS city,
       CAST(count(DISTINCT UF_SALA_COMPLEXO) AS INTEGER) AS n_states,
       list_sort(list_distinct(list(UF_SALA_COMPLEXO) FILTER (WHERE UF_SALA_COMPLEXO IS NOT NULL))) AS states,
       count(*) AS sessions
FROM exhibitions WHERE MUNICIPIO_SALA_COMPLEXO IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT UF_SALA_COMPLEXO) >= 2"""


def city_namesakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used in more than one state."""
    return quality.city_namesakes(read_raw(spark, data_dir))


TITLE_VARIANTS_SQL = """
WITH t AS (SELECT TITULO_BRASIL AS title,
                  upper(regexp_replace(trim(regexp_replace(TITULO_BRASIL, '\\s+', ' ', 'g')), '^ | $', '', 'g')) AS norm
           FROM exhibitions WHERE TITULO_BRASIL IS NOT NULL)
SELECT norm, list_sort(list_distinct(list(title))) AS variants, count(*) AS sessions
FROM t GROUP BY norm HAVING count(DISTINCT title) >= 2"""


def title_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that differ only in letter case or white space."""
    return quality.title_variants(read_raw(spark, data_dir))


VALIDATE_MASTER_SQL = """
SELECT reason, DT_INICIO_EXIBICAO, TITULO_BRASIL, PUBLICO FROM (
  SELECT *, CASE
    WHEN DT_INICIO_EXIBICAO IS NOT NULL AND NOT coalesce(
         regexp_full_match(DT_INICIO_EXIBICAO, '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
         AND try_cast(substr(DT_INICIO_EXIBICAO, 1, 10) AS DATE) IS NOT NULL, false) THEN 'day'
    WHEN PUBLICO IS NOT NULL AND (isnan(PUBLICO) OR isinf(PUBLICO) OR PUBLICO < 0) THEN 'audience'
  END AS reason FROM exhibitions) WHERE reason IS NOT NULL"""


def validate_master_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Split the master into a canonical table and a quarantine of unreadable rows.

    Passing rows are written, converted, as the canonical table (partitioned
    by month) under ``out/canonical``; rejected rows with their reason under
    ``out/quarantine``.  Every input row lands in exactly one of the two,
    because both sides are selected by the same reason expression.  Returns the
    stored quarantine.
    """
    out = out or work_path(spark, "validate_master")
    raw = read_raw(spark, data_dir)
    write_canonical(quality.passing_canonical(raw), f"{out}/canonical")
    quality.quarantined(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def film_identity_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group local titles into films through shared registry codes."""
    raw = read_raw(spark, data_dir)
    titles = raw.where(F.col("TITULO_BRASIL").isNotNull()).select(F.col("TITULO_BRASIL").alias("title"))
    return components.title_components(titles, components.title_code_edges(raw))
