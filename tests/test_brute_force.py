"""Queries without a SQL statement, checked against straightforward Python over
the same tables: catalogue payloads, map shapes, archive listings, pending
sources, and the page jobs against the single-panel jobs."""

from __future__ import annotations

import io
import json
import math
import zipfile

import pandas as pd

from plateia.operators.enrich import DEFAULT_POSTER_BASE, NO_SYNOPSIS
from plateia.plans import catalogue, dashboard, ingest, overview
from plateia.session import table_path


def _object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _string(d, key):
    v = d.get(key) if d else None
    return v if isinstance(v, str) else None


def _number(d, key):
    v = d.get(key) if d else None
    return v if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def test_parse_payloads(spark, odd):
    cache = pd.read_parquet(table_path(odd, "payload_cache"))
    got = {r["movie_id"]: r for r in catalogue.parse_payloads_job(spark, odd).collect()}
    assert len(got) == len(cache)
    for movie_id, text in zip(cache.movie_id, cache.json):
        d = _object(text)
        row = got[movie_id]
        assert row["valid"] == (d is not None)
        for key in ("title", "release_date", "overview", "poster_path"):
            assert row[key] == _string(d, key), (movie_id, key)
        assert row["vote_count"] == _number(d, "vote_count")
        avg = _number(d, "vote_average")
        assert (row["vote_average"] is None and avg is None) or math.isclose(row["vote_average"], avg)


def test_film_cards(spark, odd):
    details = {r["title"]: r for r in catalogue.enrich_details_job(spark, odd).collect()}
    cards = {r["title"]: r for r in catalogue.film_cards_job(spark, odd).collect()}
    assert set(cards) == {t for t, r in details.items() if r["movie_id"] is not None}
    for title, card in cards.items():
        d = _object(details[title]["json"] or "{}")
        year = (_string(d, "release_date") or "")[:4]
        assert card["heading"] == f"{_string(d, 'title') or title} ({year})"
        assert card["overview"] == (_string(d, "overview") or NO_SYNOPSIS)
        runtime = _number(d, "runtime")
        assert card["runtime_label"] == f"{int(runtime) if runtime is not None else 0} min"
        poster = _string(d, "poster_path")
        assert card["poster_url"] == (DEFAULT_POSTER_BASE + poster if poster else None)


def test_scan_state_shapes(spark, odd):
    shapes = pd.read_parquet(table_path(odd, "state_shapes"))
    got = {r["sigla"]: r for r in dashboard.scan_state_shapes_job(spark, odd).collect()}
    for sigla, text in zip(shapes.sigla, shapes.geometry):
        g = _object(text)
        kind = g.get("type") if g else None
        row = got[sigla]
        if kind == "Polygon":
            polys = [g["coordinates"]]
        elif kind == "MultiPolygon":
            polys = g["coordinates"]
        else:
            assert row["geometry_type"] is None
            continue
        assert row["geometry_type"] == kind and row["polygons"] == len(polys)
        assert row["rings"] == sum(len(p) for p in polys)
        assert row["points"] == sum(len(r) for p in polys for r in p)


def _drops(data_dir):
    return pd.read_parquet(table_path(data_dir, "drop_files"))


def _members(content):
    try:
        return [i for i in zipfile.ZipFile(io.BytesIO(content)).infolist() if not i.is_dir()]
    except zipfile.BadZipFile:
        return None


def test_expand_and_discover(spark, odd):
    drops = _drops(odd)
    expected = {}
    listing = set()
    for path, content in zip(drops.path, drops.content):
        listing.add(path)
        if path.lower().endswith(".zip"):
            for info in _members(content) or []:
                expected[(path, info.filename)] = zipfile.ZipFile(io.BytesIO(content)).read(info)
                listing.add(f"{path}!{info.filename}")
    got = {(r["archive"], r["member"]): bytes(r["content"])
           for r in ingest.expand_zip_members_job(spark, odd).collect()}
    assert got == expected
    found = {r["source_id"]: r for r in ingest.discover_sources_job(spark, odd).collect()}
    assert set(found) == listing
    for sid, r in found.items():
        name = (r["member"] or r["path"]).rsplit("/", 1)[-1]
        stem, dot, ext = name.rpartition(".")
        assert r["name"] == name
        assert (r["stem"], r["extension"]) == ((stem, ext.lower()) if dot else (name, ""))


def test_pending_sources(spark, odd):
    found = ingest.discover_sources_job(spark, odd).toPandas()
    manifest = pd.read_parquet(table_path(odd, "ingest_manifest"))
    written = set(manifest[manifest.status == "written"].source_id)
    loose = found.member.isna() & (found.extension == "csv")
    member = found.member.notna() & found.extension.isin(["csv", "json", "xlsx", "parquet"])
    expected = set(found[(loose | member) & ~found.source_id.isin(written)].source_id)
    got = {r["source_id"] for r in ingest.pending_sources_job(spark, odd).collect()}
    assert got == expected


def test_overview_panels_equal_single_panels(spark, sf001):
    panels = overview.overview_panels_job(spark, sf001, states=()).toPandas()

    def panel(name):
        return panels[panels.panel == name].sort_values(["rank", "key"], na_position="last")

    top = dashboard.top_titles_by_audience_job(spark, sf001).toPandas()
    assert list(panel("top_audience").key) == list(top.title)
    assert list(panel("top_audience").value) == [float(x) for x in top.audience]
    avg = dashboard.top_titles_by_average_job(spark, sf001).toPandas()
    assert list(panel("top_average").value) == list(avg.avg_audience)
    share = dashboard.top_cities_share_job(spark, sf001).toPandas()
    assert [round(x, 9) for x in panel("top_cities").extra] == [round(x, 9) for x in share.share]
    daily = dashboard.moving_average_7_job(spark, sf001).toPandas().sort_values("day")
    got = panel("daily")
    assert list(got.key) == [d.isoformat() for d in daily.day]
    assert [None if pd.isna(x) else round(x, 9) for x in got.extra] == [
        None if pd.isna(x) else round(x, 9) for x in daily.moving_avg]
    states = dashboard.state_choropleth_job(spark, sf001).toPandas()
    assert set(panel("state_map").key) == set(states.state)
    ext = dashboard.moving_average_extrema_job(spark, sf001).toPandas()
    low = panel("ma_extrema")
    assert set(low.label) == {ext.low_day[0].isoformat(), ext.high_day[0].isoformat()}


def test_drilldown_matches_title_jobs(spark, sf001):
    from plateia.plans import analytics
    page = overview.title_drilldown_job(spark, sf001).toPandas()
    states = analytics.title_top_states_all_job(spark, sf001).toPandas()
    states = states[states.title.notna()]
    got = page[page.section == "top_states"]
    assert len(got) == len(states)
    runs = dashboard.title_run_periods_job(spark, sf001).toPandas()
    runs = runs[runs.title.notna() & runs.label.notna()]
    labels = dict(zip(page[page.section == "run"].title, page[page.section == "run"].label))
    assert labels == dict(zip(runs.title, runs.label))


def test_geojson_round_trip(spark, odd):
    from plateia.session import work_path
    from plateia.sources.shapes import read_feature_collection, write_feature_collection
    shapes = spark.read.parquet(table_path(odd, "state_shapes"))
    path = work_path(spark, "test_geojson")
    write_feature_collection(shapes, path)
    back = read_feature_collection(spark, path)
    normal = {r["sigla"]: json.loads(r["geometry"]) for r in shapes.collect()}
    assert {r["sigla"]: json.loads(r["geometry"]) for r in back.collect()} == normal


def _sources_with_bytes(data_dir):
    out = []
    for path, content in zip(_drops(data_dir).path, _drops(data_dir).content):
        out.append((path, None, content))
        if path.lower().endswith(".zip"):
            archive = None
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
            except zipfile.BadZipFile:
                continue
            for info in archive.infolist():
                if not info.is_dir():
                    out.append((path, info.filename, archive.read(info)))
    return out


def _ext(name):
    base = name.rsplit("/", 1)[-1]
    return base.rpartition(".")[2].lower() if "." in base else ""


def test_stem_collisions(spark, odd):
    stems: dict = {}
    for path, member, _ in _sources_with_bytes(odd):
        ext = _ext(member or path)
        if (member is None and ext == "csv") or (member is not None and ext in ("csv", "json", "xlsx", "parquet")):
            base = (member or path).rsplit("/", 1)[-1]
            stem = base.rpartition(".")[0] if "." in base else base
            stems.setdefault(stem, []).append(path if member is None else f"{path}!{member}")
    expected = {s: sorted(ids) for s, ids in stems.items() if len(ids) > 1}
    got = {r["stem"]: list(r["source_ids"]) for r in ingest.stem_collisions_job(spark, odd).collect()}
    assert got == expected


def test_decode_csv_drops_against_python_csv(spark, odd):
    import csv
    tokens = set(ingest.NULL_TOKENS)
    expected = {}
    for path, member, content in _sources_with_bytes(odd):
        if _ext(member or path) != "csv":
            continue
        sid = path if member is None else f"{path}!{member}"
        try:
            records = [r for r in csv.reader(io.StringIO(content.decode("iso-8859-1"), newline=""),
                                             delimiter=";", strict=True) if r]
        except csv.Error:
            continue
        header, body = records[0], records[1:]
        for n, rec in enumerate(body, start=1):
            row = dict(zip(header, rec))
            expected[(sid, n)] = tuple(None if row.get(c) is None or row.get(c) in tokens else row.get(c)
                                       for c in ingest.CSV_COLUMNS)
    got = {(r["source_id"], r["row_number"]): tuple(r[c] for c in ingest.CSV_COLUMNS)
           for r in ingest.decode_csv_drops_job(spark, odd).collect()}
    assert got == expected


def test_decode_parquet_members_against_pyarrow(spark, odd):
    import pyarrow.parquet as pq
    expected = []
    for path, member, content in _sources_with_bytes(odd):
        if member is None or _ext(member) != "parquet":
            continue
        table = pq.read_table(io.BytesIO(content)).to_pylist()
        for row in table:
            publico = row.get("PUBLICO")
            expected.append((f"{path}!{member}", row.get("TITULO_BRASIL"), row.get("UF_SALA_COMPLEXO"),
                             None if publico is None else float(publico), row.get("DT_INICIO_EXIBICAO")))
    got = [(r["source_id"], r["TITULO_BRASIL"], r["UF_SALA_COMPLEXO"], r["PUBLICO"], r["DT_INICIO_EXIBICAO"])
           for r in ingest.decode_parquet_members_job(spark, odd).collect()]
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_declared_schemas_match_stored_tables(spark, odd):
    from pyspark.sql.types import _parse_datatype_string

    from plateia.sources.exhibitions import RAW_SCHEMA
    from plateia.sources.tables import SCHEMAS
    declared = dict(SCHEMAS, exhibitions=RAW_SCHEMA)
    for name, ddl in declared.items():
        stored = spark.read.parquet(table_path(odd, name)).schema
        assert [(f.name, f.dataType) for f in stored] == [
            (f.name, f.dataType) for f in _parse_datatype_string(ddl)], name
