"""Small tables built here with odd rows: unreadable dates, impossible values,
padded and differently cased titles, namesake cities, late reports, empty or
stale searches and corrupt payloads.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from plateia.operators import calendar, enrich, quality

RAW = ("DT_INICIO_EXIBICAO string, TITULO_BRASIL string, UF_SALA_COMPLEXO string, "
       "MUNICIPIO_SALA_COMPLEXO string, PUBLICO double, DT_REGISTRO timestamp_ntz")
T0 = dt.datetime(2024, 3, 10, 12, 0)
ROWS = [
    ("2024-03-01 14:00:00", "FILME", "SP", "BOM JESUS", 10.0, T0),
    ("2024-03-01 14:00:00", "FILME", "SP", "BOM JESUS", 10.0, T0),          # exact copy
    ("2024-03-02", "filme ", "PI", "BOM JESUS", 2.5, dt.datetime(2024, 5, 1)),  # late, padded, half
    ("05/03/2024", "OUTRO", "RS", "BOM JESUS", 3.0, None),                  # other layout
    ("2024-02-30", "OUTRO", "RS", "PORTO", 4.0, None),                      # impossible date
    ("2024-03-05 25:00:00", "OUTRO", None, None, 5.0, None),                # impossible hour
    ("2024-03-06 10:00:00", None, "SP", "PORTO", float("nan"), None),
    ("2024-03-07 10:00:00", "  FILME", "SP", "PORTO", float("inf"), None),
    ("2024-03-08 10:00:00", "FI  LME", "SP", "PORTO", -1.0, None),
    (None, "FILME", "SP", "PORTO", None, None),
    ("2024-03-09 10:00:00", "FILME", "SP", "PORTO", 0.0, dt.datetime(2024, 3, 9, 9, 0)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW)


def test_validation_splits_every_row_once(raw):
    rejected = {(r["DT_INICIO_EXIBICAO"], r["reason"]) for r in quality.quarantined(raw).collect()}
    assert rejected == {("05/03/2024", "day"), ("2024-02-30", "day"), ("2024-03-05 25:00:00", "day"),
                        ("2024-03-06 10:00:00", "audience"), ("2024-03-07 10:00:00", "audience"),
                        ("2024-03-08 10:00:00", "audience")}
    passing = quality.passing_canonical(raw)
    assert passing.count() + len(rejected) == len(ROWS)
    assert {r["audience"] for r in passing.collect()} == {10, 2, None, 0}


def test_quality_profile_counts(raw):
    p = quality.quality_profile(raw).first().asDict()
    # The date-only count is about the text's shape: "2024-02-30" counts there and as bad.
    assert p["rows"] == 11 and p["null_day"] == 1 and p["date_only_day"] == 2
    assert p["bad_day"] == 3 and p["null_title"] == 1 and p["padded_title"] == 2
    assert p["null_state"] == 1 and p["null_city"] == 1
    assert p["null_audience"] == 2 and p["zero_audience"] == 1 and p["fractional_audience"] == 1
    assert p["negative_audience"] == 1 and p["duplicate_rows"] == 1 and p["late_reports"] == 1


def test_duplicates_namesakes_and_variants(raw):
    dups = quality.duplicate_sessions(raw).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 2
    names = {r["city"]: (r["n_states"], r["states"], r["sessions"]) for r in quality.city_namesakes(raw).collect()}
    assert names == {"BOM JESUS": (3, ["PI", "RS", "SP"], 4), "PORTO": (2, ["RS", "SP"], 6)}
    variants = {r["norm"]: (r["variants"], r["sessions"]) for r in quality.title_variants(raw).collect()}
    assert variants == {"FILME": (["  FILME", "FILME", "filme "], 6)}


def test_late_reports(spark):
    rows = spark.createDataFrame([
        (dt.date(2024, 3, 1), dt.datetime(2024, 3, 31, 0, 0)),      # 30 days: not late
        (dt.date(2024, 3, 1), dt.datetime(2024, 3, 31, 0, 0, 1)),   # just over
        (dt.date(2024, 3, 2), None),
        (dt.date(2024, 4, 1), dt.datetime(2024, 6, 30, 23, 0)),
    ], "day date, reported timestamp_ntz")
    got = {r["month"]: r for r in calendar.late_reports(rows).collect()}
    march = got[dt.date(2024, 3, 1)]
    assert (march["sessions"], march["late"], march["max_delay_days"]) == (3, 1, 30)
    assert math.isclose(march["late_share"], 1 / 3)
    assert got[dt.date(2024, 4, 1)]["max_delay_days"] == 90


def test_matching_takes_first_hit_of_latest_search(spark):
    titles = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "title string")
    searches = spark.createDataFrame([
        ("A", dt.datetime(2024, 1, 1), [(1, 9.0), (2, 8.0)]),
        ("A", dt.datetime(2024, 2, 1), [(3, 1.0)]),
        ("B", dt.datetime(2024, 1, 1), []),
    ], "title string, searched_at timestamp_ntz, results array<struct<id: bigint, popularity: double>>")
    got = {r["title"]: (r["movie_id"], r["searched_at"]) for r in enrich.match_titles(titles, searches).collect()}
    assert got == {"A": (3, dt.datetime(2024, 2, 1)), "B": (None, dt.datetime(2024, 1, 1)), "C": (None, None)}


def test_payload_merge_rules(spark):
    cache = spark.createDataFrame([
        (1, '{"title": "old"}', dt.datetime(2024, 1, 1)),
        (2, '{"title": "kept"}', dt.datetime(2024, 1, 1)),
        (3, '{"title": "broken"', dt.datetime(2024, 1, 1)),
        (4, "[1, 2]", dt.datetime(2024, 1, 1)),
    ], "movie_id bigint, json string, cached_at timestamp_ntz")
    fetches = spark.createDataFrame([
        (1, '{"title": "new"}', dt.datetime(2023, 1, 1)),        # a fetch beats the cache even if older
        (1, '{"title": "newer"}', dt.datetime(2023, 6, 1)),
        (2, '{"title": "cut', dt.datetime(2024, 6, 1)),          # invalid never replaces
        (5, "{}", dt.datetime(2024, 6, 1)),
    ], "movie_id bigint, json string, fetched_at timestamp_ntz")
    got = {r["movie_id"]: (r["json"], r["origin"]) for r in enrich.merge_payloads(cache, fetches).collect()}
    assert got == {1: ('{"title": "newer"}', "fetch"), 2: ('{"title": "kept"}', "cache"), 5: ("{}", "fetch")}
    work = enrich.payload_fetch_worklist(
        spark.createDataFrame([("A", 1), ("B", 3), ("C", 3), ("D", 6), ("E", None)], "title string, movie_id bigint"),
        cache)
    assert sorted(r["movie_id"] for r in work.collect()) == [3, 6]


def test_payload_text_after_the_object_and_repeated_keys(spark):
    cache = spark.createDataFrame([
        (1, '{"title": "A"}] xyz'), (2, '{"title": "B", "title": "C", "credits": {"id": 1, "id": 2}}'),
    ], "movie_id bigint, json string")
    got = {r["movie_id"]: (r["valid"], r["title"]) for r in enrich.parse_payloads(cache).collect()}
    assert got == {1: (False, None), 2: (True, "C")}
    matches = spark.createDataFrame([("x", 1), ("y", 2)], "title string, movie_id bigint")
    details = enrich.enrich_details(matches, cache)
    assert {r["title"]: r["json"] is None for r in details.collect()} == {"x": True, "y": False}
    assert {r["title"]: r["heading"] for r in enrich.film_cards(details).collect()} == {"x": "x ()", "y": "C ()"}
    assert [r["movie_id"] for r in enrich.payload_fetch_worklist(matches, cache).collect()] == [1]


def test_rollup_of_no_sessions_has_its_overall_row(spark):
    none = spark.createDataFrame([], "state string, city string, audience bigint")
    assert [tuple(r) for r in calendar.audience_rollup_state_city(none).collect()] == [("all", None, None, None, 0)]
    one = spark.createDataFrame([(None, None, 3)], none.schema)
    got = {tuple(r) for r in calendar.audience_rollup_state_city(one).collect()}
    assert got == {(level, None, None, 3, 1) for level in ("city", "state", "all")}


def test_film_card_defaults(spark):
    details = spark.createDataFrame([
        ("A", 1, '{"title": "Filme A", "release_date": "2020-05-01", "runtime": 101, "poster_path": "/a.jpg",'
                 ' "overview": "Sinopse", "vote_average": 7.5, "vote_count": 10}'),
        ("B", 2, '{"release_date": null, "poster_path": "", "title": 5}'),
        ("C", 3, None),
        ("D", None, None),
    ], "title string, movie_id bigint, json string")
    cards = {r["title"]: r for r in enrich.film_cards(details, "https://img/").collect()}
    assert set(cards) == {"A", "B", "C"}
    assert cards["A"]["heading"] == "Filme A (2020)" and cards["A"]["poster_url"] == "https://img//a.jpg"
    assert cards["A"]["runtime_label"] == "101 min" and cards["A"]["vote_count"] == 10
    assert cards["B"]["heading"] == "B ()" and cards["B"]["poster_url"] is None
    assert cards["C"]["overview"] == enrich.NO_SYNOPSIS and cards["C"]["runtime_label"] == "0 min"


def test_session_time_profile_skips_rows_without_time(spark):
    rows = spark.createDataFrame([("SP", 10, "2024-03-01 14:05:00"), ("SP", 20, "2024-03-02 14:59:00"),
                                  ("SP", 5, "2024-03-03")], "state string, audience bigint, start string")
    got = [(r["hour"], r["sessions"], r["audience"]) for r in calendar.session_time_profile(rows).collect()]
    assert got == [(14, 2, 30)]
