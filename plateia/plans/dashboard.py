"""Dashboard jobs: canonical rows, filters, pickers, rankings, series and the map.

Each job reads the raw session master of ``data_dir`` (only the columns it
needs reach the scan), applies the dashboard's filter context and returns the
panel's rows.  Parameters default to the dashboard's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.operators import facets, geo, rankings, series
from plateia.operators.filters import FilterContext
from plateia.plans.common import (
    CANONICAL_CTE, DEFAULT_STATES, DEFAULT_TODAY, PERIOD_CTE, PERIOD_END, PERIOD_START,
    all_titles, canonical_rows, period_rows, rows_of_title,
)
from plateia.session import work_path
from plateia.sources.exhibitions import EXHIBITOR, canonical, read_canonical_table, read_raw, write_canonical
from plateia.sources.tables import read_table


def _period_rows(spark, data_dir, start, end, extra=None) -> DataFrame:
    return period_rows(spark, data_dir, start, end, extra)


# --- canonical rows and filters -------------------------------------------------

CANONICAL_EXHIBITIONS_SQL = "WITH" + CANONICAL_CTE + "\nSELECT * FROM canonical"


def canonical_exhibitions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Canonical rows of the whole table, stored partitioned by month of ``day``.

    The table goes to ``out`` (default: a fresh folder under the shared
    checkpoint folder) and is returned as stored; later queries can read it
    with :func:`read_canonical_table`, where period filters prune months.
    """
    out = out or work_path(spark, "canonical")
    write_canonical(canonical(read_raw(spark, data_dir)), out)
    return read_canonical_table(spark, out)


FILTER_PERIOD_SQL = "WITH" + PERIOD_CTE + "\nSELECT * FROM period"


def filter_period_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Canonical rows whose day lies in the inclusive period."""
    return _period_rows(spark, data_dir, start, end)


FILTER_COMBINED_SQL = "WITH" + PERIOD_CTE + """
SELECT * FROM period WHERE state IN ('SP', 'RJ')"""


def filter_combined_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                        title: str | None = None, states=DEFAULT_STATES, cities=()) -> DataFrame:
    """Canonical rows matching the whole filter context (period, title, states, cities)."""
    ctx = FilterContext(start, end, title, tuple(states or ()), tuple(cities or ()))
    return ctx.apply(_period_rows(spark, data_dir, start, end))


# --- pickers and bounds ---------------------------------------------------------

DISTINCT_TITLES_SQL = """
SELECT title, row_number() OVER (ORDER BY title ASC NULLS LAST) AS position
FROM (SELECT DISTINCT TITULO_BRASIL AS title FROM exhibitions)"""


def distinct_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct titles of the whole table."""
    return facets.distinct_titles(read_raw(spark, data_dir).select(F.col("TITULO_BRASIL").alias("title")))


def refresh_title_dictionary_job(spark: SparkSession, data_dir: str, refresh: bool = True,
                                 out: str | None = None) -> DataFrame:
    """The stored sorted title list: rebuilt when ``refresh`` is set or none is stored,
    otherwise returned unchanged (even if the sessions changed since)."""
    out = out or work_path(spark, "title_dictionary")
    if refresh or not facets.has_title_dictionary(spark, out):
        facets.store_title_dictionary(distinct_titles_job(spark, data_dir), out)
    return facets.read_title_dictionary(spark, out)


DISTINCT_STATES_SQL = """
SELECT state, row_number() OVER (ORDER BY state ASC NULLS LAST) AS position
FROM (SELECT DISTINCT UF_SALA_COMPLEXO AS state FROM exhibitions)"""


def distinct_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct state codes of the whole table."""
    return facets.distinct_states(read_raw(spark, data_dir).select(F.col("UF_SALA_COMPLEXO").alias("state")))


CITIES_FOR_STATES_SQL = """
SELECT city, row_number() OVER (ORDER BY city ASC NULLS LAST) AS position
FROM (SELECT DISTINCT MUNICIPIO_SALA_COMPLEXO AS city FROM exhibitions
      WHERE UF_SALA_COMPLEXO IN ('SP', 'RJ'))"""


def cities_for_states_job(spark: SparkSession, data_dir: str, states=DEFAULT_STATES) -> DataFrame:
    """Sorted distinct cities of the chosen states, whatever the period."""
    raw = read_raw(spark, data_dir).select(F.col("UF_SALA_COMPLEXO").alias("state"),
                                           F.col("MUNICIPIO_SALA_COMPLEXO").alias("city"))
    return facets.cities_for_states(raw, tuple(states or ()))


DATE_BOUNDS_SQL = "WITH" + CANONICAL_CTE + """
SELECT min(day) AS min_date, max(day) AS max_date FROM canonical"""


def date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last session day of the whole table."""
    return facets.date_bounds(canonical_rows(spark, data_dir).select("day"))


DEFAULT_PERIOD_SQL = "WITH" + CANONICAL_CTE + """
SELECT date_trunc('month', least(DATE '2030-01-01', max(day)))::DATE AS start,
       least(DATE '2030-01-01', max(day)) AS "end" FROM canonical"""


def default_period_job(spark: SparkSession, data_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Default period: first of the month up to the earlier of today and the last day."""
    return facets.default_period(date_bounds_job(spark, data_dir), today)


TITLE_RUN_PERIODS_SQL = "WITH" + CANONICAL_CTE + """
SELECT title, min(day) AS min_date, max(day) AS max_date,
       strftime(min(day), '%d/%m/%Y') || ' - ' || strftime(max(day), '%d/%m/%Y') AS label
FROM canonical GROUP BY title"""


def title_run_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's first and last session day with its period label."""
    return facets.title_run_periods(canonical_rows(spark, data_dir).select("title", "day"))


# --- rankings --------------------------------------------------------------------

def _ranked_sql(select_agg: str, key: str, measure: str, k: int, asc: bool = False,
                cte: str = PERIOD_CTE, source: str = "period") -> str:
    direction = "ASC" if asc else "DESC"
    return ("WITH" + cte + f"""
SELECT CAST(row_number() OVER (ORDER BY {measure} {direction} NULLS LAST, {key} ASC NULLS LAST) AS INTEGER) AS rank, *
FROM (SELECT {select_agg} FROM {source} GROUP BY {key})
QUALIFY rank <= {k}""")


TOP_TITLES_BY_AUDIENCE_SQL = _ranked_sql("title, CAST(sum(audience) AS BIGINT) AS audience",
                                         "title", "audience", 10)


def top_titles_by_audience_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                               end=PERIOD_END, k: int = 10) -> DataFrame:
    """The flagship panel: titles with the largest audience in the period."""
    return rankings.top_titles_by_audience(_period_rows(spark, data_dir, start, end), k)


TOP_TITLES_BY_SESSIONS_SQL = _ranked_sql("title, count(*) AS sessions", "title", "sessions", 10)


def top_titles_by_sessions_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                               end=PERIOD_END, k: int = 10) -> DataFrame:
    """Titles with the most sessions in the period."""
    return rankings.top_titles_by_sessions(_period_rows(spark, data_dir, start, end), k)


AUDIENCE_PER_SESSION_SQL = "WITH" + PERIOD_CTE + """
SELECT title, count(*) AS sessions, CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience
FROM period GROUP BY title"""


def audience_per_session_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                             end=PERIOD_END) -> DataFrame:
    """Sessions and audience per session of every title in the period."""
    return rankings.audience_per_session(_period_rows(spark, data_dir, start, end))


TOP_TITLES_BY_AVERAGE_SQL = ("WITH" + PERIOD_CTE + """
SELECT rank, title, round_even(avg_audience * 100, 0) / 100 AS avg_audience FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_audience DESC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM (SELECT title, CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience FROM period GROUP BY title)
  QUALIFY rank <= 10)""")


def top_titles_by_average_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                              end=PERIOD_END, k: int = 10) -> DataFrame:
    """Titles with the highest audience per session, shown rounded to two decimals."""
    return rankings.top_titles_by_average(_period_rows(spark, data_dir, start, end), k)


BOTTOM_TITLES_BY_AVERAGE_SQL = _ranked_sql(
    "title, count(*) AS sessions, CAST(sum(audience) AS DOUBLE) / count(*) AS avg_audience",
    "title", "avg_audience", 5, asc=True)


def bottom_titles_by_average_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                                 end=PERIOD_END, k: int = 5) -> DataFrame:
    """The least-watched titles by audience per session, with their sessions."""
    return rankings.bottom_titles_by_average(_period_rows(spark, data_dir, start, end), k)


TOP_CITIES_SQL = _ranked_sql("city, CAST(sum(audience) AS BIGINT) AS audience", "city", "audience", 5)


def top_cities_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                   k: int = 5) -> DataFrame:
    """Cities with the largest audience, namesakes in different states merged."""
    return rankings.top_cities(_period_rows(spark, data_dir, start, end), k)


TOP_CITIES_SHARE_SQL = ("SELECT *, CAST(audience AS DOUBLE) / nullif(sum(audience) OVER (), 0) AS share FROM ("
                        + TOP_CITIES_SQL + ")")


def top_cities_share_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                         k: int = 5) -> DataFrame:
    """Top cities with each one's share of the top cities' combined audience."""
    return rankings.with_share(top_cities_job(spark, data_dir, start, end, k))


TOP_EXHIBITORS_SQL = CANONICAL_CTE.replace(
    "MUNICIPIO_SALA_COMPLEXO AS city,", "MUNICIPIO_SALA_COMPLEXO AS city, RAZAO_SOCIAL_EXIBIDORA AS exhibitor,")
TOP_EXHIBITORS_SQL = _ranked_sql(
    "exhibitor, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions", "exhibitor",
    "audience", 10,
    cte=TOP_EXHIBITORS_SQL + ",\nperiod AS (SELECT * FROM canonical WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')")


def top_exhibitors_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END,
                       k: int = 10) -> DataFrame:
    """Exhibitor companies by total audience in the period."""
    rows = _period_rows(spark, data_dir, start, end, [EXHIBITOR]).withColumnRenamed(EXHIBITOR, "exhibitor")
    return rankings.top_exhibitors(rows, k)


_TOP_TITLE_CTE = PERIOD_CTE + """,
chosen AS (
  SELECT TITULO_BRASIL AS title FROM exhibitions WHERE TITULO_BRASIL IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, title ASC LIMIT 1
),
title_rows AS (SELECT * FROM period WHERE title = (SELECT title FROM chosen))"""

TITLE_TOP_STATES_SQL = _ranked_sql("state, CAST(sum(audience) AS BIGINT) AS audience", "state",
                                   "audience", 7, cte=_TOP_TITLE_CTE, source="title_rows")
TITLE_TOP_CITIES_SQL = _ranked_sql("city, CAST(sum(audience) AS BIGINT) AS audience", "city",
                                   "audience", 7, cte=_TOP_TITLE_CTE, source="title_rows")


def title_top_states_job(spark: SparkSession, data_dir: str, title: str | None = None,
                         start=PERIOD_START, end=PERIOD_END, k: int = 7) -> DataFrame:
    """For one title, the states where it drew the largest audience in the period."""
    rows = rows_of_title(_period_rows(spark, data_dir, start, end), title, all_titles(spark, data_dir))
    return rankings.top_states(rows, k)


def title_top_cities_job(spark: SparkSession, data_dir: str, title: str | None = None,
                         start=PERIOD_START, end=PERIOD_END, k: int = 7) -> DataFrame:
    """For one title, the cities where it drew the largest audience in the period."""
    rows = rows_of_title(_period_rows(spark, data_dir, start, end), title, all_titles(spark, data_dir))
    return rankings.top_cities(rows, k)


# --- daily series ------------------------------------------------------------------

TITLE_DAILY_SERIES_SQL = "WITH" + _TOP_TITLE_CTE + """
SELECT day, CAST(sum(audience) AS BIGINT) AS audience, count(*) AS sessions,
       strftime(day, '%d/%m/%Y') AS day_label
FROM title_rows GROUP BY day"""


def title_daily_series_job(spark: SparkSession, data_dir: str, title: str | None = None,
                           start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """For one title, audience and sessions per day in the period, with its label."""
    rows = rows_of_title(_period_rows(spark, data_dir, start, end), title, all_titles(spark, data_dir))
    return series.title_daily_series(rows)


DAILY_AUDIENCE_SQL = "WITH" + PERIOD_CTE + """
SELECT day, CAST(sum(audience) AS BIGINT) AS audience FROM period GROUP BY day"""


def daily_audience_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Total audience per day with sessions in the period."""
    return series.daily_audience(_period_rows(spark, data_dir, start, end))


MOVING_AVERAGE_7_SQL = "WITH" + PERIOD_CTE + """,
daily AS (SELECT day, CAST(sum(audience) AS BIGINT) AS audience FROM period GROUP BY day)
SELECT day, audience,
  CASE WHEN count(*) OVER w = 7 AND count(audience) OVER w = 7
       THEN CAST(sum(audience) OVER w AS DOUBLE) / 7 END AS moving_avg
FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def moving_average_7_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Seven-row trailing moving average of the daily audience in the period."""
    return series.moving_average(daily_audience_job(spark, data_dir, start, end), 7)


MOVING_AVERAGE_EXTREMA_SQL = "WITH ma AS (" + MOVING_AVERAGE_7_SQL + """)
SELECT min(moving_avg) AS low, arg_min(day, (moving_avg, day)) AS low_day,
       max(moving_avg) AS high, arg_min(day, (-moving_avg, day)) AS high_day
FROM ma WHERE moving_avg IS NOT NULL HAVING count(*) > 0"""


def moving_average_extrema_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                               end=PERIOD_END) -> DataFrame:
    """Lowest and highest moving average of the period and their days."""
    return series.moving_average_extrema(moving_average_7_job(spark, data_dir, start, end))


MOVING_AVERAGE_PANEL_SQL = "WITH ma AS (" + MOVING_AVERAGE_7_SQL + "), ext AS (" + MOVING_AVERAGE_EXTREMA_SQL.replace(
    "WITH ma AS (" + MOVING_AVERAGE_7_SQL + ")", "") + """)
SELECT ma.day, ma.audience, ma.moving_avg,
       coalesce(ma.day = ext.low_day, false) AS is_low,
       coalesce(ma.day = ext.high_day, false) AS is_high,
       CASE WHEN ma.day = ext.low_day THEN 'Mín ' || CAST(CAST(round_even(ma.moving_avg, 0) AS BIGINT) AS VARCHAR)
            WHEN ma.day = ext.high_day THEN 'Máx ' || CAST(CAST(round_even(ma.moving_avg, 0) AS BIGINT) AS VARCHAR)
       END AS label
FROM ma LEFT JOIN ext ON true"""


def moving_average_panel_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                             end=PERIOD_END) -> DataFrame:
    """Daily series, its moving average and the marked lowest and highest days."""
    return series.moving_average_panel(moving_average_7_job(spark, data_dir, start, end))


# --- state map ---------------------------------------------------------------------

AUDIENCE_BY_STATE_SQL = "WITH" + PERIOD_CTE + """
SELECT state, CAST(sum(audience) AS BIGINT) AS audience FROM period GROUP BY state"""


def audience_by_state_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Total audience per state in the period."""
    return geo.audience_by_state(_period_rows(spark, data_dir, start, end))


STATE_AUDIENCE_RANGE_SQL = "WITH s AS (" + AUDIENCE_BY_STATE_SQL + """)
SELECT min(audience) AS low, quantile_cont(audience, 0.9) AS p90 FROM s"""


def state_audience_range_job(spark: SparkSession, data_dir: str, start=PERIOD_START,
                             end=PERIOD_END) -> DataFrame:
    """Colour range of the state map: smallest total and exact 90th percentile."""
    return geo.state_audience_range(audience_by_state_job(spark, data_dir, start, end))


STATE_CHOROPLETH_SQL = "WITH s AS (" + AUDIENCE_BY_STATE_SQL + """),
r AS (SELECT min(audience) AS range_low, quantile_cont(audience, 0.9) AS range_high FROM s)
SELECT s.state, s.audience, g.geometry, r.range_low, r.range_high
FROM s JOIN state_shapes g ON s.state = g.sigla CROSS JOIN r"""


def state_choropleth_job(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Each mapped state's audience with its shape and the map's colour range."""
    shapes = read_table(spark, data_dir, "state_shapes")
    return geo.state_choropleth(audience_by_state_job(spark, data_dir, start, end), shapes)


def scan_state_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per map feature with its geometry type, polygons, rings and points."""
    return geo.scan_state_shapes(read_table(spark, data_dir, "state_shapes"))
