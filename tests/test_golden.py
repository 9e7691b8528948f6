"""Hand-checked results on a twelve-row session table built here.

The rows are made up for the test.  They cover a session just before the
period, a first and a last day, exact copies, unknown and zero audiences, a
NULL title, state and city, city namesakes in two states, an apostrophe in a
name, a calendar gap and ties.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plateia.functions.columns import round2_half_even, session_day, whole_audience
from plateia.operators import facets, geo, rankings, series
from plateia.operators.filters import FilterContext, filter_period
from plateia.sources.exhibitions import canonical

ROWS = [
    ("AÇÃO TOTAL", "2024-02-29 23:59:59", "SP", "SÃO PAULO", 999.0),
    ("AÇÃO TOTAL", "2024-03-01 14:00:00", "SP", "SÃO PAULO", 100.0),
    ("AÇÃO TOTAL", "2024-03-01 14:00:00", "SP", "SÃO PAULO", 100.0),
    ("AÇÃO TOTAL", "2024-03-02 20:00:00", "RJ", "NITERÓI", None),
    ("AÇÃO TOTAL", "2024-03-03 20:00:00", "RJ", "NITERÓI", 40.0),
    ("D'ÁGUA", "2024-03-02 18:00:00", "SP", "SANTA BÁRBARA D'OESTE", 30.0),
    ("D'ÁGUA", "2024-03-04 18:00:00", "PI", "BOM JESUS", 20.0),
    ("D'ÁGUA", "2024-03-05 18:00:00", "RS", "BOM JESUS", 25.0),
    ("ZEBRA", "2024-03-07 21:00:00", "SP", "SÃO PAULO", 75.0),
    ("ZEBRA", "2024-03-08 21:00:00", "RJ", "NITERÓI", 0.0),
    (None, "2024-03-09 10:00:00", None, None, 10.0),
    ("VAZIO", "2024-03-10 23:59:59", "SP", "SÃO PAULO", None),
]
START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 10)


@pytest.fixture(scope="module")
def rows(spark):
    raw = spark.createDataFrame(
        ROWS, "TITULO_BRASIL string, DT_INICIO_EXIBICAO string, UF_SALA_COMPLEXO string, "
              "MUNICIPIO_SALA_COMPLEXO string, PUBLICO double")
    return filter_period(canonical(raw), START, END)


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_titles_by_audience(rows):
    got = pairs(rankings.top_titles_by_audience(rows), "title", "audience")
    assert got == [("AÇÃO TOTAL", 240), ("D'ÁGUA", 75), ("ZEBRA", 75), (None, 10), ("VAZIO", None)]


def test_top_titles_by_sessions(rows):
    got = pairs(rankings.top_titles_by_sessions(rows), "title", "sessions")
    assert got == [("AÇÃO TOTAL", 4), ("D'ÁGUA", 3), ("ZEBRA", 2), ("VAZIO", 1), (None, 1)]


def test_top_titles_by_average(rows):
    got = pairs(rankings.top_titles_by_average(rows), "title", "avg_audience")
    assert got == [("AÇÃO TOTAL", 60.0), ("ZEBRA", 37.5), ("D'ÁGUA", 25.0), (None, 10.0), ("VAZIO", None)]


def test_bottom_titles_by_average(rows):
    got = pairs(rankings.bottom_titles_by_average(rows), "title", "avg_audience")
    assert got == [(None, 10.0), ("D'ÁGUA", 25.0), ("ZEBRA", 37.5), ("AÇÃO TOTAL", 60.0), ("VAZIO", None)]


def test_top_cities_and_share(rows):
    got = pairs(rankings.top_cities(rows), "city", "audience")
    assert got == [("SÃO PAULO", 275), ("BOM JESUS", 45), ("NITERÓI", 40),
                   ("SANTA BÁRBARA D'OESTE", 30), (None, 10)]
    shares = pairs(rankings.with_share(rankings.top_cities(rows, 2)), "city", "share")
    assert shares == [("SÃO PAULO", 0.859375), ("BOM JESUS", 0.140625)]


def test_distinct_titles_puts_null_last(rows):
    got = [r["title"] for r in facets.distinct_titles(rows).orderBy("position").collect()]
    assert got == ["AÇÃO TOTAL", "D'ÁGUA", "VAZIO", "ZEBRA", None]


def test_audience_by_state_and_range(rows):
    by_state = geo.audience_by_state(rows)
    got = {r["state"]: r["audience"] for r in by_state.collect()}
    assert got == {"SP": 305, "RJ": 40, "RS": 25, "PI": 20, None: 10}
    rng = geo.state_audience_range(by_state).first()
    assert rng["low"] == 10 and math.isclose(rng["p90"], 199.0)


def test_daily_series_skips_empty_days(rows):
    daily = series.daily_audience(rows).orderBy("day").collect()
    assert [r["audience"] for r in daily] == [200, 30, 40, 20, 25, 75, 0, 10, None]
    assert dt.date(2024, 3, 6) not in [r["day"] for r in daily]


def test_moving_average_counts_rows_not_days(rows):
    ma = series.moving_average(series.daily_audience(rows), 7).orderBy("day").collect()
    values = [r["moving_avg"] for r in ma]
    assert values[:6] == [None] * 6
    assert math.isclose(values[6], 390 / 7) and math.isclose(values[7], 200 / 7)
    assert values[8] is None


def test_moving_average_extrema(rows):
    ext = series.moving_average_extrema(series.moving_average(series.daily_audience(rows), 7)).first()
    assert math.isclose(ext["low"], 200 / 7) and ext["low_day"] == dt.date(2024, 3, 9)
    assert math.isclose(ext["high"], 390 / 7) and ext["high_day"] == dt.date(2024, 3, 8)


def test_moving_average_panel_marks_days(rows):
    panel = series.moving_average_panel(series.moving_average(series.daily_audience(rows), 7))
    marked = {r["day"]: (r["is_low"], r["is_high"], r["label"]) for r in panel.collect()}
    assert marked[dt.date(2024, 3, 9)] == (True, False, "Mín 29")
    assert marked[dt.date(2024, 3, 8)] == (False, True, "Máx 56")
    assert marked[dt.date(2024, 3, 1)] == (False, False, None)


def test_title_daily_series(rows):
    one = FilterContext(START, END, title="AÇÃO TOTAL").apply(rows)
    got = [(r["day"].day, r["audience"], r["sessions"], r["day_label"])
           for r in series.title_daily_series(one).orderBy("day").collect()]
    assert got == [(1, 200, 2, "01/03/2024"), (2, None, 1, "02/03/2024"), (3, 40, 1, "03/03/2024")]


def test_filter_context_matches_apostrophes_exactly(rows):
    ctx = FilterContext(START, END, states=("SP",), cities=("SANTA BÁRBARA D'OESTE",))
    assert ctx.apply(rows).count() == 1
    assert FilterContext(START, END, states=()).apply(rows).count() == 11


def test_default_period(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2024, 3, 10))], "min_date date, max_date date")
    got = facets.default_period(bounds, dt.date(2030, 1, 1)).first()
    assert (got["start"], got["end"]) == (dt.date(2024, 3, 1), dt.date(2024, 3, 10))
    got = facets.default_period(bounds, dt.date(2024, 3, 5)).first()
    assert (got["start"], got["end"]) == (dt.date(2024, 3, 1), dt.date(2024, 3, 5))


def test_scalar_conversions(spark):
    df = spark.createDataFrame([(2.5, "2024-03-05 23:10:00"), (2.7, "2024-03-05"), (3.5, None)],
                               "p double, t string")
    got = df.select(whole_audience("p").alias("a"), session_day("t").alias("d")).collect()
    assert [r["a"] for r in got] == [2, 3, 4]
    assert [r["d"] for r in got] == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None]
    odd = spark.createDataFrame([(float("nan"),), (float("inf"),), (-0.5,)], "p double")
    assert [r[0] for r in odd.select(whole_audience("p")).collect()] == [None, None, 0]
    vals = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    assert [r[0] for r in vals.select(round2_half_even("x")).collect()] == [0.12, 0.55, 1.01]


def test_unreadable_day_fails_the_job(spark):
    df = spark.createDataFrame([("05/03/2024",)], "t string")
    with pytest.raises(Exception, match="unreadable session start"):
        df.select(session_day("t")).collect()
    bad_date = spark.createDataFrame([("2024-02-30",)], "t string")
    with pytest.raises(Exception):
        bad_date.select(session_day("t")).collect()


def test_null_day_is_never_in_a_period(spark):
    raw = spark.createDataFrame([("A", None, "SP", "X", 1.0)],
                                "TITULO_BRASIL string, DT_INICIO_EXIBICAO string, UF_SALA_COMPLEXO string, "
                                "MUNICIPIO_SALA_COMPLEXO string, PUBLICO double")
    assert filter_period(canonical(raw), START, END).count() == 0
    assert canonical(raw).where(F.col("day").isNull()).count() == 1


def test_title_dictionary_round_trip_and_reuse(spark):
    from plateia.operators import facets as fc
    from plateia.session import work_path
    # Made-up titles with quotes, separators, a line break, an empty title and NULL.
    titles = spark.createDataFrame([('O "GRANDE"',), ("A;B",), ("LINHA\nDUPLA",), ("",), (None,), ("Z",)],
                                   "title string")
    numbered = fc.sorted_distinct(titles, "title")
    path = work_path(spark, "test_dictionary")
    fc.store_title_dictionary(numbered, path)
    back = fc.read_title_dictionary(spark, path)
    assert sorted(back.collect(), key=lambda r: r["position"]) == sorted(numbered.collect(), key=lambda r: r["position"])
    assert [r["title"] for r in sorted(back.collect(), key=lambda r: r["position"])] == [
        "", "A;B", "LINHA\nDUPLA", 'O "GRANDE"', "Z", None]


def test_title_dictionary_is_kept_unless_refreshed(spark, sf001):
    import os

    from plateia.plans.dashboard import refresh_title_dictionary_job
    from plateia.session import work_path
    smaller = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = work_path(spark, "test_dictionary_job")
    def listed(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])

    first = listed(refresh_title_dictionary_job(spark, sf001, refresh=True, out=path))
    kept = listed(refresh_title_dictionary_job(spark, smaller, refresh=False, out=path))
    assert kept == first
    rebuilt = listed(refresh_title_dictionary_job(spark, smaller, refresh=True, out=path))
    assert rebuilt != first


def test_day_in_another_layout(spark):
    from plateia.functions.columns import parse_day
    df = spark.createDataFrame([("05/03/2024 20:30",), ("31/02/2024 10:00",)], "t string")
    got = [r[0] for r in df.select(parse_day("t", "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.date(2024, 3, 5), None]


def test_default_title_is_counted_over_the_whole_table(spark):
    from plateia.plans.common import rows_of_title
    # Made-up rows: "B" has most rows overall, "A" most inside the period.
    whole = spark.createDataFrame([("A",), ("B",), ("B",), ("B",)], "title string")
    period = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "title string, n int")
    assert [r["title"] for r in rows_of_title(period, None, whole).collect()] == ["B"]
    assert sorted(r["n"] for r in rows_of_title(period, None).collect()) == [1, 2]
