"""Whole-table and per-title analytics jobs: the drill-down for every title at once,
regional and calendar views, exhibitor shares and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.operators import calendar, rankings, titles
from plateia.plans.common import (
    CANONICAL_CTE, FULL_END, FULL_START, PERIOD_CTE, PERIOD_END, PERIOD_START,
    canonical_rows, period_rows,
)
from plateia.sources.exhibitions import EXHIBITOR, REPORTED

TITLE_SUMMARY_ALL_SQL = "WITH" + CANONICAL_CTE + """
SELECT title, min(day) AS first_day, max(day) AS last_day, CAST(sum(audience) AS BIGINT) AS audience,
       count(*) AS sessions, CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience,
       count(DISTINCT day) AS days, count(DISTINCT state) AS states,
       count(DISTINCT CASE WHEN state IS NOT NULL AND city IS NOT NULL THEN (state, city) END) AS cities
FROM canonical GROUP BY title"""


def title_summary_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per title over the whole table."""
    return titles.title_summary(canonical_rows(spark, data_dir))


TITLE_DAILY_SERIES_ALL_SQL = "WITH" + CANONICAL_CTE + """
SELECT title, day, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions
FROM canonical WHERE day IS NOT NULL GROUP BY title, day"""


def title_daily_series_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily audience and sessions of every title over the whole table."""
    return titles.title_daily_series_all(canonical_rows(spark, data_dir).drop("state", "city"))


_FULL_PERIOD_CTE = PERIOD_CTE.replace("2023-01-01", "2018-01-01").replace("2023-12-31", "2024-12-31")


def _top_places_sql(place: str) -> str:
    return "WITH" + _FULL_PERIOD_CTE + f""",
agg AS (SELECT title, {place}, CAST(sum(audience) AS BIGINT) AS audience FROM period GROUP BY title, {place})
SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY audience DESC NULLS LAST, {place} ASC NULLS LAST) AS INTEGER) AS rank,
       {place}, audience
FROM agg QUALIFY rank <= 7"""


TITLE_TOP_STATES_ALL_SQL = _top_places_sql("state")
TITLE_TOP_CITIES_ALL_SQL = _top_places_sql("city")


def title_top_states_all_job(spark: SparkSession, data_dir: str, start=FULL_START, end=FULL_END,
                             k: int = 7) -> DataFrame:
    """Every title's seven states with the largest audience in the period."""
    return titles.title_top_places_all(period_rows(spark, data_dir, start, end), "state", k)


def title_top_cities_all_job(spark: SparkSession, data_dir: str, start=FULL_START, end=FULL_END,
                             k: int = 7) -> DataFrame:
    """Every title's seven cities (by name alone) with the largest audience in the period."""
    return titles.title_top_places_all(period_rows(spark, data_dir, start, end), "city", k)


TITLE_MOVING_AVERAGE_ALL_SQL = "WITH d AS (" + TITLE_DAILY_SERIES_ALL_SQL + """)
SELECT title, day, audience,
  CASE WHEN count(*) OVER w = 7 AND count(audience) OVER w = 7
       THEN CAST(sum(audience) OVER w AS DOUBLE) / 7 END AS moving_avg
FROM d WINDOW w AS (PARTITION BY title ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def title_moving_average_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row trailing moving average of every title's daily audience."""
    return titles.title_moving_average_all(title_daily_series_all_job(spark, data_dir))


CUMULATIVE_TITLE_AUDIENCE_SQL = "WITH d AS (" + TITLE_DAILY_SERIES_ALL_SQL + """)
SELECT title, day, audience,
  CAST(coalesce(sum(audience) OVER (PARTITION BY title ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS cumulative,
  CAST(day - min(day) OVER (PARTITION BY title) AS INTEGER) AS day_number
FROM d"""


def cumulative_title_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each title's audience by day since its first day."""
    return titles.cumulative_title_audience(title_daily_series_all_job(spark, data_dir))


TITLE_OPENING_WEEK_SQL = "WITH" + CANONICAL_CTE + """,
k AS (SELECT * FROM canonical WHERE title IS NOT NULL AND day IS NOT NULL),
f AS (SELECT title, min(day) AS first_day FROM k GROUP BY title)
SELECT k.title, f.first_day, CAST(sum(audience) AS BIGINT) AS opening_audience,
       count(*) AS opening_sessions, count(DISTINCT state) AS opening_states
FROM k JOIN f USING (title) WHERE k.day <= f.first_day + 6 GROUP BY k.title, f.first_day"""


def title_opening_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's audience, sessions and states in its first seven days."""
    return titles.title_opening_week(canonical_rows(spark, data_dir).drop("city"))


TITLE_RELEASE_CURVE_SQL = "WITH" + CANONICAL_CTE + """,
k AS (SELECT * FROM canonical WHERE title IS NOT NULL AND day IS NOT NULL),
f AS (SELECT title, min(day) AS first_day FROM k GROUP BY title)
SELECT k.title, CAST(floor((k.day - f.first_day) / 7) AS INTEGER) AS week,
       CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions
FROM k JOIN f USING (title) GROUP BY 1, 2"""


def title_release_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience and sessions per week since each title's first day."""
    return titles.title_release_curve(canonical_rows(spark, data_dir).drop("state", "city"))


STATE_DAILY_AUDIENCE_SQL = "WITH" + CANONICAL_CTE + """
SELECT state, day, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions
FROM canonical WHERE day IS NOT NULL GROUP BY state, day"""


def state_daily_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience and sessions per state and day over the whole table."""
    return calendar.state_daily_audience(canonical_rows(spark, data_dir).drop("title", "city"))


MONTHLY_AUDIENCE_BY_STATE_SQL = "WITH" + CANONICAL_CTE + """
SELECT state, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(audience) AS BIGINT) AS audience,
       count(*) AS sessions, count(DISTINCT title) AS titles
FROM canonical WHERE day IS NOT NULL GROUP BY 1, 2"""


def monthly_audience_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience, sessions and distinct titles per state and calendar month."""
    return calendar.monthly_audience_by_state(canonical_rows(spark, data_dir).drop("city"))


AUDIENCE_ROLLUP_STATE_CITY_SQL = "WITH" + PERIOD_CTE + """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions
FROM period GROUP BY ROLLUP (state, city)"""


def audience_rollup_state_city_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                                   end=PERIOD_END) -> DataFrame:
    """Audience and sessions per state and city, per state and overall, in the period."""
    return calendar.audience_rollup_state_city(period_rows(spark, data_dir, start, end).drop("title"))


MONTHLY_TOP_TITLES_SQL = "WITH" + CANONICAL_CTE + """,
agg AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, title, CAST(sum(audience) AS BIGINT) AS audience,
               count(*) AS sessions FROM canonical WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY audience DESC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, audience, sessions
FROM agg QUALIFY rank <= 10"""


def monthly_top_titles_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top titles by audience of every calendar month."""
    return calendar.monthly_top_titles(canonical_rows(spark, data_dir).drop("state", "city"), k)


WEEKDAY_PROFILE_SQL = "WITH" + CANONICAL_CTE + """
SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS sessions, CAST(sum(audience) AS BIGINT) AS audience,
       CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience
FROM canonical WHERE day IS NOT NULL GROUP BY 1"""


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, audience and audience per session by day of the week."""
    return calendar.weekday_profile(canonical_rows(spark, data_dir).select("day", "audience"))


YEAR_OVER_YEAR_MONTHLY_SQL = "WITH" + CANONICAL_CTE + """,
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(audience) AS BIGINT) AS audience
      FROM canonical WHERE day IS NOT NULL GROUP BY 1)
SELECT m.month, m.audience, p.audience AS prior_audience,
       CAST(m.audience AS DOUBLE) / nullif(p.audience, 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)"""


def year_over_year_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly audience beside the same month of the previous year."""
    return calendar.year_over_year_monthly(canonical_rows(spark, data_dir).select("day", "audience"))


EXHIBITOR_STATE_SHARE_SQL = "WITH" + CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,", "MUNICIPIO_SALA_COMPLEXO AS city, RAZAO_SOCIAL_EXIBIDORA AS exhibitor,") + """,
period AS (SELECT * FROM canonical WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
agg AS (SELECT state, exhibitor, CAST(sum(audience) AS BIGINT) AS audience FROM period GROUP BY 1, 2)
SELECT state, exhibitor, audience,
       CAST(audience AS DOUBLE) / nullif(sum(audience) OVER (PARTITION BY state), 0) AS share
FROM agg"""


def exhibitor_state_share_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                              end=PERIOD_END) -> DataFrame:
    """Each exhibitor company's share of every state's audience in the period."""
    rows = (period_rows(spark, data_dir, start, end, [EXHIBITOR])
            .select("state", F.col(EXHIBITOR).alias("exhibitor"), "audience"))
    return rankings.share_within(rows, "state", "exhibitor")


LATE_REPORTS_SQL = "WITH" + CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,", "MUNICIPIO_SALA_COMPLEXO AS city, DT_REGISTRO AS reported,") + """,
d AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month,
             epoch(reported) - epoch(CAST(day AS TIMESTAMP)) AS delay FROM canonical WHERE day IS NOT NULL)
SELECT month, count(*) AS sessions, count(*) FILTER (WHERE delay > 30 * 86400) AS late,
       CAST(count(*) FILTER (WHERE delay > 30 * 86400) AS DOUBLE) / count(*) AS late_share,
       CAST(floor(max(delay) / 86400) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1"""


def late_reports_job(spark: SparkSession, data_dir: str, lateness_days: int = 30) -> DataFrame:
    """Per month, how many sessions were reported late and the largest delay in days."""
    rows = canonical_rows(spark, data_dir, [REPORTED]).select("day", F.col(REPORTED).alias("reported"))
    return calendar.late_reports(rows, lateness_days)


NATIONAL_SHARE_BY_YEAR_SQL = "WITH" + CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,", "MUNICIPIO_SALA_COMPLEXO AS city, PAIS_OBRA AS country,") + """
SELECT CAST(year(day) AS INTEGER) AS year, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions,
       CAST(coalesce(sum(audience) FILTER (WHERE country = 'BRASIL'), 0) AS BIGINT) AS home_audience,
       CAST(coalesce(sum(audience) FILTER (WHERE country = 'BRASIL'), 0) AS DOUBLE) / nullif(sum(audience), 0) AS home_share
FROM canonical WHERE day IS NOT NULL GROUP BY 1"""


def national_share_by_year_job(spark: SparkSession, data_dir: str, home_country: str = "BRASIL") -> DataFrame:
    """Per year, the audience share of home-country films: the market share of national cinema."""
    rows = canonical_rows(spark, data_dir, ["PAIS_OBRA"]).select("day", "audience", F.col("PAIS_OBRA").alias("country"))
    return calendar.national_share_by_year(rows, home_country)


TOP_COMPLEXES_SQL = "WITH" + CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,",
    "MUNICIPIO_SALA_COMPLEXO AS city, REGISTRO_COMPLEXO AS complex_id, NOME_COMPLEXO AS complex,") + """,
period AS (SELECT * FROM canonical WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
agg AS (SELECT complex_id, max(complex) AS complex, max(state) AS state, max(city) AS city,
               CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions
        FROM period WHERE complex_id IS NOT NULL GROUP BY complex_id)
SELECT CAST(row_number() OVER (ORDER BY audience DESC NULLS LAST, complex_id ASC) AS INTEGER) AS rank, *
FROM agg QUALIFY rank <= 10"""


def top_complexes_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                      k: int = 10) -> DataFrame:
    """Cinemas (complexes) with the largest audience in the period."""
    rows = (period_rows(spark, data_dir, start, end, ["REGISTRO_COMPLEXO", "NOME_COMPLEXO"])
            .select(F.col("REGISTRO_COMPLEXO").alias("complex_id"), F.col("NOME_COMPLEXO").alias("complex"),
                    "state", "city", "audience"))
    return rankings.top_complexes(rows, k)


SESSION_TIME_PROFILE_SQL = """
WITH t AS (SELECT UF_SALA_COMPLEXO AS state, CAST(round_even(PUBLICO, 0) AS BIGINT) AS audience,
                  CASE WHEN length(DT_INICIO_EXIBICAO) = 19 THEN TRY_CAST(substr(DT_INICIO_EXIBICAO, 12, 2) AS INTEGER) END AS hour
           FROM exhibitions)
SELECT state, hour, count(*) AS sessions, CAST(sum(audience) AS BIGINT) AS audience,
       CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience
FROM t WHERE hour IS NOT NULL GROUP BY 1, 2"""


def session_time_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When people go to the cinema: sessions and audience by state and hour of the day."""
    rows = canonical_rows(spark, data_dir, ["DT_INICIO_EXIBICAO"]).select(
        "state", "audience", F.col("DT_INICIO_EXIBICAO").alias("start"))
    return calendar.session_time_profile(rows)


EXHIBITOR_TITLE_MIX_SQL = "WITH" + CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,",
    "MUNICIPIO_SALA_COMPLEXO AS city, RAZAO_SOCIAL_EXIBIDORA AS exhibitor, PAIS_OBRA AS country,") + """,
period AS (SELECT * FROM canonical WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
SELECT exhibitor, CAST(sum(audience) AS BIGINT) AS audience,
       CAST(coalesce(sum(audience) FILTER (WHERE country = 'BRASIL'), 0) AS BIGINT) AS home_audience,
       CAST(coalesce(sum(audience) FILTER (WHERE country = 'BRASIL'), 0) AS DOUBLE) / nullif(sum(audience), 0) AS home_share,
       count(DISTINCT title) AS titles, count(*) AS sessions
FROM period GROUP BY exhibitor"""


def exhibitor_title_mix_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                            home_country: str = "BRASIL") -> DataFrame:
    """Each exhibitor's audience split between national and foreign films, and its title count."""
    rows = (period_rows(spark, data_dir, start, end, ["RAZAO_SOCIAL_EXIBIDORA", "PAIS_OBRA"])
            .select(F.col("RAZAO_SOCIAL_EXIBIDORA").alias("exhibitor"), "title",
                    F.col("PAIS_OBRA").alias("country"), "audience"))
    return rankings.exhibitor_title_mix(rows, home_country)
